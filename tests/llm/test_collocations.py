"""Phrase mining against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from arenastat.llm import collocations

SCHEMA = "lang string, text string, word string, n long"


def plain(rows, least, reported):
    words, phrases = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            for k in range(1, 5):
                phrases[lang].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    out = []
    for lang, f in phrases.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        absorbed = {q for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1)
                    if 100 * f[p] >= 80 * f[q := p[i : i + k]]}
        scored = []
        for p in set(found) - absorbed:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with fixed phrases, breaks, odd spaces, other scripts, nulls and repeated rows."""
    draw = np.random.default_rng(1)
    vocabulary = ["New", "york", "CITY", "hall", "of", "the", "É", "中文", "a b", "x-y", "ein", "zwei"]
    rows = []
    for i in range(300):
        own = [str(w) for w in draw.choice(vocabulary, 25, p=np.arange(12, 0, -1) / 78)]
        if i % 3 == 0:
            own[4:8] = ["new", "york", "city", "hall"]
        gaps = draw.choice([" ", "  ", "\t", ", ", ".", "\n", "\x0b"], 25, p=[0.7, 0.05, 0.05, 0.1, 0.04, 0.03, 0.03])
        rows.append(([None, "und", "en", "de"][i % 4], "".join(w + str(g) for w, g in zip(own, gaps))))
    return [*rows, *rows[:40], ("en", None), ("en", ""), ("fr", " ., "), (None, "la la " * 3000)]


@pytest.mark.parametrize("reported", [5, 2000])
def test_phrases_equal_a_plain_count(spark, rows, reported):
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, collocations.collocations(table, reported=reported).collect()))
    want = plain(rows, 30, reported)
    assert len(want) > 12 and got == want
    assert collocations.collocations(table.limit(0)).count() == 0


def test_small_buffers_and_crowded_filters_change_nothing(spark, rows, monkeypatch):
    """Values that the workers read are set before their functions are made."""
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    want = sorted(collocations.collocations(table).collect())
    monkeypatch.setattr(collocations, "FILTER_BITS", 6)
    assert sorted(collocations.collocations(table).collect()) == want


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(2)
    for size, most in ((0, 5), (10, 5), (300_000, 700), (300_000, 10**6)):
        left = np.minimum(draw.geometric(5 / most, size), most).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        right = np.roll(left, 1)
        a, b, n = collocations.count_pairs(left, right)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
        assert len(a) == len(set(zip(a.tolist(), b.tolist())))
