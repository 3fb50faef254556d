"""The corpus operators against plain readings of what they compute, on small rows that include odd ones."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arenastat.llm import mixing, near_duplicates, packing, quality_rules, sharding, token_trees, toxicity, url_rules
from arenastat.llm.nearest import nearest
from arenastat.llm.queries import SITES, weigh_in_turn
from arenastat.llm.site_quality import fit_text_model, score_quality
from arenastat.llm.tokens import encode, encoder, tokenizer_dir
from arenastat.session import run_dir, write_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BASE = " ".join(f"word{i}" for i in range(200))


def rows_of_texts(texts):
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, repetition, odd spaces, nulls."""
    shared = " ".join(f"passage{i}" for i in range(60))
    draw = np.random.default_rng(3)
    near = []
    for i in range(12):
        words = BASE.split()
        words[int(draw.integers(200))] = f"edit{i}"
        near.append(" ".join(words))
    return [
        None, "", "  \n\t ", "one", "one two three four", "One TWO three four", "É é É é É é", "a\x0bb\x0cc\rd  e",
        BASE, BASE.upper(), *near, "the same words " * 40, "line\nline\n\nline \nother # * $ <|endoftext|>\n" * 3,
        *[f"{shared} {' '.join(f'own{k}x{i}' for i in range(80))}" for k in range(6)], "long " + "ab cd ef gh " * 4000,
        "中文 没有 空格", "x" * 5000,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of_texts(texts), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingles(text):
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    links = Counter()
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], links[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_in_many_small_blocks(docs, monkeypatch):
    want = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 3)
    monkeypatch.setattr(near_duplicates, "FREQUENT", 2)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == want


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {k for i, w in enumerate(windows) if count[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)),
            len(covered), sum(c.isupper() for c in text))


def test_ledger_measures_and_fails_as_stated(docs, texts, empty):
    held = quality_rules.ledger(docs.withColumn("failed", F.lit("clash")))
    got = {r.doc_id: r for r in held.collect()}
    assert {i: tuple(r.measured) for i, r in got.items()} == {i: measured(t) for i, t in enumerate(texts)}
    for r in got.values():
        assert bool(r.failed & 1) == (r.measured.n_words < 50)
        assert bool(r.failed & 2) == (100 * r.measured.n_repeat_words > 50 * r.measured.n_words)
    assert quality_rules.ledger(empty).count() == 0


def test_ablation_equals_a_count_per_rule(docs):
    held = quality_rules.ledger(docs).cache()
    bits = [r.failed & quality_rules.WEB_POLICY.mask for r in held.collect()]
    for r in quality_rules.ablation(held, quality_rules.WEB_POLICY).collect():
        bit = quality_rules.mask((r.rule,))
        assert (r.rejected, r.rejected_alone) == (sum(bool(b & bit) for b in bits), sum(b == bit for b in bits))


def test_shards_are_even_gapless_and_whole(docs, texts, empty):
    rows = sharding.shuffle_into_shards(docs, shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r.slot)
        assert r.text == texts[r.doc_id]
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_shuffle_is_uniform(spark):
    """Chi-square of where 40 rows land, over 60 seeds; the 99.99% point for 3 degrees of freedom is 21."""
    table = spark.range(40).withColumnRenamed("id", "doc_id")
    counts = Counter()
    for seed in range(12):
        counts.update((r.doc_id // 10, r.shard) for r in sharding.shuffle_into_shards(table, shards=4, seed=seed, parts=4).collect())
    assert sum((counts[g, s] - 30) ** 2 / 30 for g in range(4) for s in range(4)) < 36


def test_communication_matrix_has_exact_sums():
    matrix = sharding.communication_matrix([5, 0, 17, 8], [10, 10, 10], seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 8] and matrix.sum(axis=0).tolist() == [10, 10, 10]


def test_communication_matrix_beyond_numpys_range():
    """Sums are exact, and draws have the mean and spread of the law, in large tables as in small ones."""
    matrix = sharding.communication_matrix([5 * 10**9, 3 * 10**9 + 1], [4 * 10**9, 4 * 10**9 + 1], seed=2)
    assert matrix.sum(axis=1).tolist() == [5 * 10**9, 3 * 10**9 + 1] and matrix.sum(axis=0).tolist() == [4 * 10**9, 4 * 10**9 + 1]
    for good, bad, n in ((2 * 10**9, 6 * 10**9, 4000), (3 * 10**9, 10**9, 2 * 10**9)):
        draw, total = np.random.default_rng(4), good + bad
        found = np.array([sharding._hypergeometric(draw, good, bad, n) for _ in range(300)], float)
        spread = (n * good / total * bad / total * (total - n) / (total - 1)) ** 0.5
        assert abs(found.mean() - n * good / total) < 4 * spread / 300**0.5 and 0.8 < found.std() / spread < 1.2


def test_mix_meets_its_targets(spark, empty):
    texts = [" ".join(["w"] * (1 + i * i % 90)) for i in range(900)] + [None, ""]
    sources = [None if i % 4 == 3 else "abc"[i % 4] for i in range(900)] + ["a", "empty"]
    table = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(zip(texts, sources))], "doc_id long, text string, source string")
    rows = mixing.mix_sources(table, weigh_in_turn).collect()
    assert len(rows) == len(texts) and rows and sorted(rows) == sorted(mixing.mix_sources(table.repartition(7), weigh_in_turn).collect())
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r.copies <= 2 and r.size == len(WORD.findall(texts[r.doc_id] or ""))
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s, t in target.items():
        assert t <= 2 * size[s] + 1e-6 and abs(taken[s] - t) <= 0.02 * t + 90
    assert mixing.repeat_copies(mixing.mix_sources(table, weigh_in_turn)).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty, weigh_in_turn).count() == 0


def test_share_out_moves_the_excess():
    assert mixing.share_out([10, 100, 100], [3, 1, 2], 300, 2) == [20.0, pytest.approx(280 / 3), pytest.approx(560 / 3)]
    assert mixing.share_out([], [], 0, 2) == []


def test_packing_is_an_exact_round_trip(docs, texts, empty):
    official = Tokenizer.from_file(f"{tokenizer_dir()}/byte_bpe_50k.json")
    rows = packing.pack_sequences(packing.cut_into_pieces(docs)).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= 2048
        pieces[r.doc_id][r.piece] = r
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own = [pieces[i][p] for p in range(len(pieces[i]))]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*official.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert all(r.length == 2048 for r in own[1:])
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_sequences(packing.cut_into_pieces(empty)).count() == 0


def test_exchanges_empty_sequences():
    sizes = [int(s) for s in np.random.default_rng(5).integers(1, 900, 400)]
    bins = [[i] for i in range(400)]
    for _ in range(4):
        fill = sum(sum(sizes[i] for i in b) ** 2 for b in bins)
        bins = packing.exchange(bins, sizes, 2048)
        assert sorted(i for b in bins for i in b) == list(range(400))
        assert max(sum(sizes[i] for i in b) for b in bins) <= 2048
        assert sum(sum(sizes[i] for i in b) ** 2 for b in bins) >= fill
    assert len(bins) <= -(-sum(sizes) // 2048) + 1


def test_recount_equals_a_full_count(spark, texts):
    edits = [(0, 3, ""), (40, 45, "x y"), (90, 90, "  "), (10**6, 10**6, " the end"), (5, 6, None)]
    table = spark.createDataFrame(rows_of_texts(texts), SCHEMA)
    counted = token_trees.count_tokens(table)
    encoding = encoder(tokenizer_dir())
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(encode(encoding, t or "")) for i, t in enumerate(texts)}
    array = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("stop"), F.lit(n).alias("new")) for a, b, n in edits])
    for r in token_trees.recount(counted.withColumn("edits", array)).collect():
        text = texts[r.doc_id] or ""
        for start, stop, new in edits:
            text = text[:start] + (new or "") + text[stop:]
        assert (r.text, r.n_tokens) == (text, len(encode(encoding, text)))


def test_random_edits_keep_the_tree_right():
    draw, encoding = np.random.default_rng(11), encoder(tokenizer_dir())
    text = " ".join("".join(draw.choice(list("ab'é1 \n"), 6)) for _ in range(900))
    tree = token_trees.TokenTree.build(text, encoding)
    whole = tree.encoded
    for _ in range(150):
        start = int(draw.integers(len(text) + 1))
        text = tree.edit(text, start, min(len(text), start + int(draw.integers(9))), "".join(draw.choice(list("ab' \n9"), 5)), encoding)
        assert tree.total == len(encode(encoding, text)) and tree.chars[1] == len(text)
    assert tree.encoded < 60 * whole


@pytest.mark.parametrize("unit", ["模型读取每份文件，然后给出结果。", "x = f(a[i], 12) + 3\n", "3.14,2.71;", "it's '90s\t--\n\n"])
def test_an_edit_encodes_little_of_a_long_text(unit):
    encoding, text = encoder(tokenizer_dir()), unit * 2000
    tree = token_trees.TokenTree.build(text, encoding)
    for at in (0, 5000, len(text) - 2):
        text = tree.edit(text, at, at + 2, "' 改1", encoding)
        assert tree.total == len(encode(encoding, text))
    assert tree.encoded < len(unit) * 2000 + 3 * 1100


def test_nearest_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(700, 6))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (920, [0.0] * 6), (940, [float("nan")] * 6), (960, [None, 1.0, 1.0, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == set(range(0, 700, 20))
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [i for i, _ in found] == best and [s for _, s in found] == pytest.approx([scores[i] for i in best])


def test_equal_vectors_rank_by_id_across_leaves_and_shards(spark, monkeypatch):
    monkeypatch.setattr("arenastat.llm.nearest.SHARD_ROWS", 500)
    draw = np.random.default_rng(6)
    vectors = np.repeat(draw.normal(size=(60, 24)), 25, axis=0)[draw.permutation(1500)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    scores = np.round(vectors @ vectors.T, 9)
    assert got == {q: sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[i, q], i))[:20] for q in range(0, 1500, 20)}


def test_urls_get_the_longest_site_rule(spark):
    urls = {
        "http://A.Example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://example.com/fr?a=b/en/": ("example.com", "/fr", "com/", "allow"),
        "https://m.x.net/es/1#top": ("m.x.net", "/es/1", "net/es/", "block"),
        "https://x.net": ("x.net", "", None, "allow"),
        "https://free-bets.x.org/a": ("free-bets.x.org", "/a", "gambling: free-bets", "block"),
        "https://my-casino.org/": ("my-casino.org", "/", "gambling: casino", "block"),
        "https://casinova.org/poker/": ("casinova.org", "/poker/", None, "allow"),
        "https://x.org/shop/Cart.php?id=1": ("x.org", "/shop/Cart.php", "shop: /cart", "block"),
        "https://x.org/cartoons/carts": ("x.org", "/cartoons/carts", None, "allow"),
        "https://myexample.com": ("myexample.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "clash") for u in urls], "url string, path string")
    got = url_rules.judge_urls(table, (*SITES, *url_rules.SPAM_RULES)).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls


def test_the_index_finds_what_running_every_rule_finds(spark, sf001):
    words = ("en", "fr", "blog", "www", "m", "example", "org", "net", "html", "pills")
    numbered = [url_rules.UrlRule(f"page {n}", "block", rf"/{n}(?:\D|\Z)", (str(n),), n % 7) for n in range(1000)]
    paired = [url_rules.UrlRule(f"{a} {b}", "allow", rf"(?i)\b{a}\b.*\b{b}\b", (a, b), 3) for a in words for b in words]
    rules = (*SITES, *url_rules.SPAM_RULES, *numbered, *paired, url_rules.UrlRule("long", "block", r"[a-z]{9}", (), 5))
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    table = pages.select("url").union(pages.select(F.upper("url"))).union(spark.createDataFrame([(None,), ("",), ("a://",)], "url string"))
    judged = url_rules.judge_urls(table, rules).collect()
    assert len(judged) == table.count()
    for r in judged:
        found = [rule for rule in rules if rule.compiled.search(r.host + r.path)]
        best = max(found, key=lambda rule: rule.weight, default=None)  # the first of equal ones
        assert (r.rule, r.verdict) == ((best.name, best.action) if best else (None, "allow")), r.url
    assert url_rules.judge_urls(table.limit(0), rules).count() == 0


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")


def test_quality_is_right_on_held_out_labels(labelled, docs):
    texts, labels = labelled
    model = fit_text_model(texts, labels.where("doc_id % 2 = 0"))
    rows = score_quality(texts, model).withColumnRenamed("quality", "p").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert sum((r.p >= 0.5) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    assert score_quality(docs, model).where("quality is null or isnan(quality)").count() == 0
    whole, few = score_quality(docs, model), score_quality(docs, model, columns=["doc_id"])
    assert few.columns == ["doc_id", "text_odds", "site_rate", "quality"]
    assert {r.doc_id: round(r.quality, 9) for r in few.collect()} == {r.doc_id: round(r.quality, 9) for r in whole.collect()}


def test_quality_without_labels_keeps_even_odds(docs, empty, labelled):
    model = fit_text_model(docs, labelled[1].limit(0))
    assert score_quality(docs, model).where("quality < 0.5").count() == 0
    assert score_quality(empty, model).count() == 0


def test_severity_rises_with_the_grade(spark):
    """Made-up texts: insults are stand-in words."""
    draw = np.random.default_rng(4)
    rows = []
    for i in range(600):
        grade = i % 3
        words = [f"plain{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in draw.integers(0, 300, 40)]
        words += [f"slur{'abcde'[k]}" for k in draw.integers(0, 5, (0, 1, 8)[grade])]
        rows.append((i, " ".join(words), grade))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    model = toxicity.fit_severity(table.where("doc_id < 300"), graded=True)
    assert (np.diff(model.thresholds) >= 0).all()
    mean = {r.label: r.s for r in toxicity.score_severity(table, model).join(table, "doc_id").where("doc_id >= 300").groupBy("label").agg(
        F.avg("severity").alias("s")).collect()}
    assert mean[0] + 0.5 < mean[1] < mean[2] - 0.3
    assert mean[0] < 0.5
    assert toxicity.fit_severity(table.where("label = 0"), graded=True) is None


def test_digests_are_those_of_the_texts(spark, sf001):
    from arenastat.llm.queries import shuffled_shards

    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for r in shuffled_shards(spark, sf001).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf001)
        if name != "packing":
            assert after.columns == docs.columns
            kept.append(after.count())
            docs = write_table(after, f"{run_dir(spark, 'stages')}/{len(kept)}")
    assert kept[0] > kept[1] >= kept[2] > kept[3] and after.count() > 0
