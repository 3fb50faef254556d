"""Severity of toxic language by cumulative-link ordinal regression on words.

The model has one weight per word and one threshold per grade:
P(grade > k) = 1 / (1 + exp(threshold_k - weights . words)). All thresholds share
the weights, so a graded document says something about every grade.

Words are handled as 64-bit hashes. Only words that recur in the training sample
can get a weight, and a penalty leaves most of them without one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word needs this many training documents to get a weight.
LEAST_DOCUMENTS = 5
# A marked word is at least this many times as frequent in flagged documents as in others.
MARKED_LIFT = 20
PENALTY = 1e-4
STEPS = 300


@dataclass(frozen=True)
class SeverityModel:
    """Weights by word hash (sorted), and the rising thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """The probability that the grade is above each threshold, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -30, 30)))


def text_words(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case and without digits and punctuation."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}]+")
    return F.transform(F.array_distinct(F.array_remove(words, "")), lambda w: F.xxhash64(w))


def _incidence(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every element."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(zero_copy_only=False)


def grade_flagged(rows: np.ndarray, words: np.ndarray, flagged: np.ndarray) -> np.ndarray:
    """Grades for texts that are only flagged or not: 0 not toxic, 1 toxic, 2 toxic in many words.

    A flagged text has grade 2 if it holds at least three different marked
    words, those that flagged texts use far more often than others.
    """
    distinct, at = np.unique(words, return_inverse=True)
    with_, all_ = np.bincount(at, flagged[rows], len(distinct)), np.bincount(at, minlength=len(distinct))
    lift = (with_ / max(flagged.sum(), 1)) / ((all_ - with_ + 1) / (len(flagged) - flagged.sum() + 1))
    marked = (with_ >= LEAST_DOCUMENTS) & (lift >= MARKED_LIFT)
    used = np.bincount(rows, marked[at], len(flagged))
    return np.where(flagged == 0, 0, np.where(used >= 3, 2, 1))


def fit_grades(rows: np.ndarray, words: np.ndarray, grades: np.ndarray) -> SeverityModel | None:
    """Fit word weights and thresholds by accelerated proximal gradient steps; None if all grades are equal.

    ``rows`` and ``words`` list which document holds which word. The likelihood
    of a grade is the difference of neighbouring P(grade > k), and thresholds
    are kept in order through positive gaps.
    """
    n, most = len(grades), int(grades.max(initial=0))
    if n == 0 or grades.min() == most:
        return None
    distinct, at, count = np.unique(words, return_inverse=True, return_counts=True)
    kept = count >= LEAST_DOCUMENTS
    place = np.cumsum(kept) - 1
    here = kept[at]
    rows, at, distinct = rows[here], place[at[here]], distinct[kept]
    share = np.clip([(grades > k).mean() for k in range(most)], 1e-4, 1 - 1e-4)
    w, t = np.zeros(len(distinct)), np.maximum.accumulate(np.log(1 / share - 1) + 1e-3 * np.arange(most))
    ahead, pace, rate = w.copy(), 1.0, 0.5
    for _ in range(STEPS):
        score = np.bincount(rows, ahead[at], n)
        above = 1 / (1 + np.exp(np.clip(t[None, :] - score[:, None], -30, 30)))
        edges = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        slope = edges * (1 - edges)
        i = np.arange(n)
        chance = np.maximum(edges[i, grades] - edges[i, grades + 1], 1e-9)
        pull = (slope[i, grades] - slope[i, grades + 1]) / chance / n
        for k in range(most):
            t[k] -= rate * ((grades == k + 1) * slope[:, k + 1] / chance - (grades == k) * slope[:, k + 1] / chance).sum() / n
        t = np.maximum.accumulate(t + 0.0)
        moved = ahead + rate * 4 * np.bincount(at, pull[rows], len(w))
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * 4 * PENALTY, 0)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster
    used = w != 0
    return SeverityModel(distinct[used], w[used], t)


def fit_severity(known: DataFrame, text_col: str = "text", label_col: str = "label", graded: bool = False) -> SeverityModel | None:
    """Fit on a bounded sample of labelled documents, whose word hashes come to the driver.

    Labels are grades from 0 up if ``graded``; otherwise 0 or 1, from which
    ``grade_flagged`` makes grades. Rows with a null label are left out.
    """
    table = known.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("label"), text_words(F.col(text_col)).alias("words")).toArrow().combine_chunks()
    if not len(table):
        return None
    labels = table["label"].to_numpy()
    rows, words = _incidence(table["words"].combine_chunks())
    return fit_grades(rows, words, labels if graded else grade_flagged(rows, words, labels))


def score_severity(docs: DataFrame, model: SeverityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``severity`` (the expected grade) and ``toxic`` (grade 0 is the less likely) of each row of ``docs``.

    A null or empty text, or one without weighted words, gets the severity of a
    text about which nothing is known. Without a model every severity is 0.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text_words(F.col(text_col)).alias("words"))
    if model is None:
        return docs.select(F.col("id").alias(id_col), F.lit(0.0).alias("severity"), F.lit(False).alias("toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words = _incidence(batch.column(1))
            score = np.zeros(len(batch))
            if len(model.words) and len(words):
                at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
                score = np.bincount(rows, np.where(model.words[at] == words, model.weights[at], 0), len(batch))
            above = model.above(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= 0.5)], names=["id", "severity", "toxic"])

    return docs.mapInArrow(run, "id long, severity double, toxic boolean").withColumnRenamed("id", id_col)
