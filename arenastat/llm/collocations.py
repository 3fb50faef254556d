"""Phrases whose words occur together more often than apart, counted exactly over a whole corpus.

Phrases grow by one word at a time. Two phrases of k words that start at
neighbouring words make one of k + 1, so each length is a count of neighbouring
pairs over units that stand for the shorter phrases. Only frequent pairs become
units of the next count.

Within a task, the units of a buffer are numbered by frequency, and the pair
matrix is cut into square tiles. A tile with many pairs is counted by direct
address in a dense array. The pairs of all other tiles are counted by sorting
their coordinates. Spark adds up the counts of all buffers.

A unit is a 64-bit hash of its language and words, so two different phrases are
taken for one with a chance of 2**-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.llm.bitmaps import marked, marks
from arenastat.llm.shingles import hash_words, lower_ascii, mix, text_blocks
from arenastat.session import run_dir, write_table

LONGEST = 4
LEAST = 30
REPORTED = 2000
# A phrase is dropped if a longer one holds at least so many percent of its occurrences.
ABSORBED = 80
# Words counted together in a task, the side of a tile, and how many numbers can lie in dense tiles.
BUFFER = 1 << 21
SIDE = 9
HEAD = 1 << 13
# Frequent units are marked in a bitmap of this many bits. Units that share a bit are only counted needlessly.
FILTER_BITS = 26

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True


def _language_hash(lang: str) -> np.uint64:
    return np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)[0]


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The unit of a phrase that starts as ``left`` and ends as ``right``."""
    return mix(mix(left) + right)


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per block of texts: its bytes, where words begin and stop, their text, unit and piece."""
    langs, at = batch.column(0).to_pylist(), 0
    hashes = {lang: _language_hash(lang) for lang in set(langs)}
    for data, ends in text_blocks(batch.column(1)):
        own = langs[at : at + len(ends)]
        at += len(ends)
        if not len(data):
            continue
        low, breaks = lower_ascii(data), _BREAKS[data]
        begins, stops, words = hash_words(low, ends, breaks | (data == 32) | (data == 9))
        text = np.searchsorted(ends, begins, side="right")
        units = mix(words + np.array([hashes[lang] for lang in own], np.uint64)[text])
        yield low, begins, stops, text, units, np.cumsum(breaks)[begins] + text, own


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each block with their counts, and a row without a word for all words of a language."""
    names = ["unit", "lang", "word", "n"]
    for batch in batches:
        for low, begins, stops, text, units, _, langs in _words(batch):
            found, first, n = np.unique(units, return_index=True, return_counts=True)
            lengths = stops[first] - begins[first]
            edges = np.concatenate(([0], np.cumsum(lengths)))
            letters = low[np.arange(edges[-1]) + np.repeat(begins[first] - edges[:-1], lengths)]
            strings = pa.Array.from_buffers(
                pa.string(), len(found), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array([langs[k] for k in text[first]], pa.string()), strings, pa.array(n)], names=names)
            per_text = np.bincount(text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays(
                [pa.array([0] * len(langs), pa.int64()), pa.array(langs, pa.string()), pa.nulls(len(langs), pa.string()),
                 pa.array(per_text)], names=names)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ``left[i], right[i]`` and how often each occurs."""
    values, number = np.unique(np.concatenate((left, right)), return_inverse=True)
    by_count = np.argsort(-np.bincount(number), kind="stable")
    rank = np.empty(len(values), np.int64)
    rank[by_count] = np.arange(len(values))
    a, b = rank[number[: len(left)]], rank[number[len(left) :]]
    parts = []
    # Only frequent numbers can fill a tile.
    across = HEAD >> SIDE
    tile = np.where((a < HEAD) & (b < HEAD), (a >> SIDE) * across + (b >> SIDE), across * across)
    full = np.flatnonzero(np.bincount(tile, minlength=across * across)[: across * across] >= 1 << (2 * SIDE - 4))
    sparse = ~np.isin(tile, full)
    for t in full:
        here = tile == t
        cells = np.bincount(((a[here] & ((1 << SIDE) - 1)) << SIDE) | (b[here] & ((1 << SIDE) - 1)), minlength=1 << (2 * SIDE))
        hit = np.flatnonzero(cells)
        parts.append(((t // across << SIDE) + (hit >> SIDE), (t % across << SIDE) + (hit & ((1 << SIDE) - 1)), cells[hit]))
    keys, n = np.unique(a[sparse] * len(values) + b[sparse], return_counts=True)
    parts.append((keys // max(1, len(values)), keys % max(1, len(values)), n))
    a, b, n = (np.concatenate(side) for side in zip(*parts))
    return values[by_count[a]], values[by_count[b]], n


def _count_phrases(filters: list[Broadcast]):
    """Pairs of neighbouring units, one per filter of frequent units already counted."""

    def pairs(units: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(len(units))
        for level, held in enumerate(filters):
            if level:  # the units that start at a word and at the next one make a longer unit
                units, at = _join(units[both], units[both + 1]), at[both]
            frequent = marked(units, held.value)
            units, at = units[frequent], at[frequent]
            both = np.flatnonzero((at[1:] == at[:-1] + 1) & (pieces[at[1:]] == pieces[at[:-1]]))
        return units[both], units[both + 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            a, b, n = count_pairs(*(np.concatenate(side) for side in zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n)], names=["a", "b", "n"])

        for batch in batches:
            for _, _, _, _, units, pieces, _ in _words(batch):
                held.append(pairs(units, pieces))
                size += len(held[-1][0])
                if size >= BUFFER:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    return run


def _with_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(_join(a, b).view(np.int64)), *batch.columns], names=["unit", "a", "b", "n"])


def score(a: Column, left: Column, right: Column) -> Column:
    """2,000,000 a / (left + right), rounded down; at most 1,000,000."""
    wide = [c.cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide[0], wide[1] + wide[2])


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, longest: int = LONGEST,
                 reported: int = REPORTED, absorbed: int = ABSORBED) -> DataFrame:
    """The first ``reported`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has 2 to ``longest`` words within one piece of text and at least
    ``least`` occurrences (``a``), overlaps included. A-Z are lower-cased,
    pieces end at . , ; : ! ? and line ends, words at spaces and tabs. The cut
    into two parts with the lowest score gives ``l`` and ``r``, the occurrences
    of both parts, and the phrase's score. A phrase within a longer one that
    holds ``absorbed`` percent of its occurrences is dropped. ``n`` counts all
    words of the language.

    A null language counts as ``und``, a null text as empty. Repeated rows
    count each time, and other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(_count_words, "unit long, lang string, word string, n long").groupBy("unit", "lang", "word").agg(
        F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= least))
    counted = write_table(counted, f"{folder}/1")
    totals = counted.where("word is null").select("lang", F.col("n").alias("words"))
    # ``before`` and ``after`` count the first 1, 2, ... and the last 1, 2, ... words of a phrase.
    units = counted.where("word is not null").select(
        "unit", "lang", F.array("word").alias("words"), F.array("n").alias("before"), F.array("n").alias("after"), "n")

    filters, kept = [], []
    for length in range(2, longest + 1):
        filters.append(marks(units, "unit", FILTER_BITS))
        pairs = texts.mapInArrow(_count_phrases(list(filters)), "a long, b long, n long").groupBy("a", "b").agg(
            F.sum("n").alias("n")).where(F.col("n") >= least).mapInArrow(_with_unit, "unit long, a long, b long, n long")
        first = units.select(F.col("unit").alias("a"), "lang", "words", "before")
        last = units.select(F.col("unit").alias("b"), F.element_at("words", -1).alias("word"), "after")
        longer = write_table(pairs.join(first, "a").join(last, "b").select(
            "unit", "a", "b", "lang", F.array_append("words", F.col("word")).alias("words"),
            F.array_append("before", F.col("n")).alias("before"), F.array_append("after", F.col("n")).alias("after"), "n"), f"{folder}/{length}")
        if length > 2:
            # Phrases two or more words longer needn't be looked at: the one between holds no fewer occurrences.
            around = longer.select(F.explode(F.array("a", "b")).alias("unit"), F.col("n").alias("around")).groupBy("unit").agg(
                F.max("around").alias("around"))
            kept.append(units.join(around, "unit", "left").where(
                F.col("around").isNull() | (100 * F.col("around") < absorbed * F.col("n"))).select(units.columns))
        units = longer.drop("a", "b")
    kept.append(units)

    found = kept[0]
    for more in kept[1:]:
        found = found.unionByName(more)

    def cut(k: Column) -> Column:
        left, right = F.get("before", k - 1), F.get("after", F.size("words") - k - 1)
        return F.struct(score(F.col("n"), left, right).alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    best = F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut))
    scored = found.select("lang", F.concat_ws(" ", "words").alias("phrase"), F.col("n").alias("a"), best.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
