"""Spelling variants: words one edit apart, grouped under the form that is used most.

Two words are one inserted, deleted or replaced character apart exactly if their
common beginning and their common end together cover the longer one but for one
character. So one of the two covers at least half of it, and only words that
share a half need comparing. They meet in tiles of bounded size: a task holds
two blocks of words as padded matrices of code points and compares all of one
with all of the other, character by character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.session import run_dir, write_table

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
# A form is used at least so many times as often as its variant.
RATIO = 5
# Words, and characters, in a block of a tile.
BLOCK_WORDS = 512
BLOCK_CHARACTERS = 1 << 20


def letter_runs(docs: DataFrame, text_col: str = "text", least: int = MIN_LENGTH) -> DataFrame:
    """``docs`` without its text, once per run of at least ``least`` letters in it, as ``word``; only A-Z are lower-cased.

    Rows whose text is null, or has no such run, are left out.
    """
    upper = "".join(map(chr, range(65, 91)))
    found = F.regexp_extract_all(F.translate(text_col, upper, upper.lower()), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text_col, "word")], F.explode(found).alias("word"))


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points from the left and from the right, padded with 0, and the lengths."""
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max(initial=1))
    left = np.zeros((len(words), width), np.uint32)
    right = left.copy()
    for row, word in enumerate(words):
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        left[row, : len(codes)] = codes
        right[row, : len(codes)] = codes[::-1]
    return left, right, lengths


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and each of ``b``, how many columns agree before the first that doesn't."""
    alive = np.ones((len(a), len(b)), bool)
    total = np.zeros(alive.shape, np.int32)
    for k in range(min(a.shape[1], b.shape[1])):
        alive &= a[:, k, None] == b[None, :, k]
        if not alive.any():
            break
        total += alive
    return total


def one_edit_apart(a: list[str], b: list[str], by_end: bool) -> np.ndarray:
    """Which words of ``a`` and ``b`` are one edit apart and share half of the longer one.

    The half is the first one, or the second if ``by_end``; pairs that share
    both are only found by the first.
    """
    (left_a, right_a, len_a), (left_b, right_b, len_b) = _matrices(a), _matrices(b)
    short, long = np.minimum.outer(len_a, len_b), np.maximum.outer(len_a, len_b)
    start, end = np.minimum(_common(left_a, left_b), short), np.minimum(_common(right_a, right_b), short)
    near = (start + end >= long - 1) & (long - short <= 1) & (start < long)
    return near & (start < long // 2) if by_end else near & (start >= long // 2)


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """One tile: how many words are near each word, and the one of them that is used most."""
    length, by_end, _, i, j = (k.as_py() for k in key)
    rows = sorted(zip(table["word"].to_pylist(), table["n"].to_pylist(), table["part"].to_pylist()), key=lambda r: (-r[1], r[0]))
    sides = [[r for r in rows if r[2] == part] for part in (i, j)]
    near = one_edit_apart([r[0] for r in sides[0]], [r[0] for r in sides[1]], by_end)
    longer = [np.array([len(r[0]) == length for r in side], bool) for side in sides]
    near &= np.logical_or.outer(*longer)  # two shorter words meet under their own length
    out = []
    for own, other, hits in ((*sides, near), (sides[1], sides[0], near.T))[: 1 if i == j else 2]:
        counts = hits.sum(axis=1)
        for at in np.flatnonzero(counts):
            best = other[int(hits[at].argmax())]
            out.append((own[at][0], int(counts[at]), best[1], best[0]))
    columns = list(zip(*out)) or [[], [], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                    names=["word", "near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n``: how many words are one edit away, and the one with the largest ``n``.

    ``words`` has distinct words with their counts ``n``. Ties go to the
    smaller word in code-point order. Words with no near one have no row.
    """
    # A word meets words of its own length and shorter ones under that length, longer ones under theirs.
    size = F.length("word")
    entries = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("length")).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    half = F.floor(F.col("length") / 2).cast("int")
    shared = F.when(F.col("by_end"), F.expr("right(word, cast(floor(length / 2) as int))")).otherwise(F.substring("word", F.lit(1), half))
    entries = entries.withColumn("half", F.xxhash64(shared))
    # Halves are dealt to bins, so that a task compares many small groups at once; a large group is cut into parts.
    shelves = entries.groupBy("length", "by_end").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("bins"))
    entries = entries.join(shelves, ["length", "by_end"]).withColumn("bin", F.pmod("half", "bins"))
    tile = ["length", "by_end", "bin"]
    sizes = entries.groupBy(*tile).agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_WORDS), F.ceil(F.count("*") * F.col("length") / BLOCK_CHARACTERS)).alias("parts"))
    placed = entries.join(sizes, tile).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    cells = placed.select(*tile, "word", "n", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    cells = cells.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("other")
    found = cells.groupBy(*tile, "i", "j").applyInArrow(_compare, "word string, near long, form_n long, form string")
    best = F.min(F.struct(-F.col("form_n"), F.col("form"), F.col("form_n"))).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def _follow(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: where its forms end. Each round doubles the steps taken, and forms are never circular."""
    roots, step = write_table(forms.select("word", F.col("form").alias("root")), f"{folder}/0"), 0
    while True:
        step += 1
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = write_table(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), f"{folder}/{step}")
        if roots.where("onward is not null").isEmpty():
            return roots.drop("onward")
        roots = roots.drop("onward")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Every word in use with its main form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``occurrences`` has a row per use of a word. Words of at least
    ``min_length`` characters and ``min_count`` uses (``n``) count. ``n_near``
    of them are one edit away; the most used of these is the word's form if it
    has at least ``ratio`` (above 1) times as many uses. ``root`` follows forms
    to the last, and is the word itself if it has none.

    Null words and other columns are ignored. An empty table gives no rows.
    """
    folder = run_dir(occurrences.sparkSession, "spelling")
    words = write_table(
        occurrences.where(F.length(word_col) >= min_length).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count), f"{folder}/words")
    near = write_table(near_words(words), f"{folder}/near")
    judged = words.join(near, "word", "left")
    used = F.col("form_n") >= ratio * F.col("n")
    judged = judged.select("word", F.when(used, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(used, F.col("form_n")).alias("form_n"))
    roots = _follow(judged.where("form is not null"), f"{folder}/roots")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
