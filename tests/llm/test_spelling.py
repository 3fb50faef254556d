"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from arenastat.llm import spelling


def edits(a, b):
    """Whether two words are exactly one edit apart, by trying all edits."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(uses):
    counts = {w: n for w, n in Counter(w for w in uses if w is not None and len(w) >= 6).items() if n >= 5}
    near = {w: [v for v in counts if edits(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(out)


@pytest.fixture(scope="module")
def uses():
    """Made-up words, many of them one or two edits apart, one very long, with chains of forms and ties."""
    draw = np.random.default_rng(8)
    words = {"".join(draw.choice(list("aabé"), draw.integers(5, 9))) for _ in range(500)} | {"x" * 3000, "x" * 3001, "😀" * 7, "😀" * 6}
    out = [w for w in sorted(words) for _ in range(int(draw.choice([1, 5, 6, 25, 26, 140, 800], p=[0.1, 0.3, 0.3, 0.1, 0.1, 0.06, 0.04])))]
    return [*out, *["chained"] * 150, *["chainex"] * 30, *["chaixex"] * 6, None, "", "short", "short", "short", "short", "short"]


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 7])
def test_variants_equal_all_pairs(spark, uses, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    table = spark.createDataFrame([(w, "clash") for w in uses], "word string, form string").repartition(3)
    want = plain(uses)
    assert ("chaixex", "chainex", "chained", 6, 1, 30) in want
    assert sorted(map(tuple, spelling.spelling_variants(table).collect()), key=lambda r: r[0]) == want
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = ["Straße, ÉCOLE-école abcdef1ghijkl", None, "", "short", "x" * 9000 + " Again again"]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]{5,}", t or "")]
    assert sorted(map(tuple, spelling.letter_runs(table, least=5).collect())) == sorted(want)
