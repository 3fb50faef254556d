"""Memory that a Python worker takes for texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from arenastat.llm import shingles


def test_hashing_texts_takes_bounded_memory():
    words = np.random.default_rng(5).integers(0, 10**6, (2000, 400)).astype(str)
    texts = pa.array([" ".join(row) for row in words])
    assert texts.nbytes > 5_000_000
    shingles._powers.cache_clear()
    tracemalloc.start()
    try:
        assert sum(len(own) for own in shingles.shingle_sets(texts)) == 2000 * 396
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
        shingles._powers.cache_clear()
