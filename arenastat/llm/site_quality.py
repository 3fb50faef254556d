"""Document quality from the text and from what is known about its site.

A logistic model judges each text on its own. Its verdicts, summed per host and
per path, give each site a posterior by empirical Bayes: a site with few
documents stays near the rate of the level above it, one with many keeps its
own. How strongly sites are drawn to that rate is estimated from how much they
differ. A document's site evidence leaves out the document itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.llm.labels import TRAINING_ROWS, labelled_documents
from arenastat.llm.text import computed_once, words
from arenastat.session import run_dir, write_table

# A table of sites up to this many rows is broadcast; a larger one is joined by a shuffle.
BROADCAST_SITES = 100_000
FEATURES = ("log_words", "word_length", "symbols", "capitals", "repeated_words", "repeated_phrases")


@dataclass(frozen=True)
class TextModel:
    """A logistic model of text quality. ``base`` is the log odds of good documents it was fitted on."""

    weights: tuple[float, ...]
    intercept: float
    base: float


def text_features(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_features``, a struct of the six measurements in ``FEATURES``; a null text counts as empty."""
    body = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    staged = docs.withColumn("_words", words(body))
    n, held = F.greatest(F.size("_words"), F.lit(1)), F.col("_words")
    staged = staged.withColumn("_phrases", F.when(F.size(held) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(held) - 3), lambda i: F.xxhash64(F.get(held, i), F.get(held, i + 1), F.get(held, i + 2)))))
    length = F.greatest(F.length(body), F.lit(1))
    values = (
        F.log1p(F.size(held)),
        F.least(length / n, F.lit(50.0)),
        1 - F.length(F.regexp_replace(body, r"[#*$%&|<>!=_~^]", "")) / length,
        1 - F.length(F.regexp_replace(body, r"\p{Lu}", "")) / length,
        1 - F.size(F.array_distinct(held)) / n,
        F.coalesce(1 - F.size(F.array_distinct("_phrases")) / F.size("_phrases"), F.lit(0.0)),
    )
    features = F.struct(*[v.cast("double").alias(f) for v, f in zip(values, FEATURES)])
    return computed_once(staged, "_features", features).drop("_words", "_phrases")


def fit_text_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", most: int = TRAINING_ROWS) -> TextModel:
    """Fit on at most ``most`` labelled documents. Without labels of both kinds, every text gets even odds."""
    known = text_features(labelled_documents(docs.select(id_col, text_col), labels, id_col, label_col, most), text_col)
    rows = known.select("label", "_features.*").toPandas().to_numpy(float)
    good, n = int(rows[:, 0].sum()), len(rows)
    if good in (0, n):
        return TextModel((0.0,) * len(FEATURES), 0.0, 0.0)
    weights = _fit_logistic(rows[:, 1:], rows[:, 0])
    return TextModel(tuple(map(float, weights[1:])), float(weights[0]), math.log(good / (n - good)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Intercept and weights by Newton's method, with a ridge on the weights of standardised features."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.hstack([np.ones((len(x), 1)), (x - mean) / spread])
    pull = np.diag([1e-6] + [ridge] * x.shape[1])
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + pull, z.T @ (y - p) - pull @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return np.concatenate(([w[0] - (w[1:] * mean / spread).sum()], w[1:] / spread))


def _log_odds(model: TextModel) -> Column:
    return sum((F.lit(w) * F.col(f"_features.{f}") for w, f in zip(model.weights, FEATURES)), F.lit(model.intercept))


def _logit(p: Column) -> Column:
    held = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(held / (1 - held))


def _strength(sites: DataFrame, total: str, n: str, around: Column) -> float:
    """How many documents the level above counts for, from how much sites spread around it.

    The spread beyond what chance alone gives (method of moments) is the sites' own.
    """
    rate = F.col(total) / F.col(n)
    spread, chance, level = sites.where(F.col(n) > 1).agg(
        F.sum(F.col(n) * (rate - around) ** 2) / F.sum(n), F.sum(around * (1 - around)) / F.sum(n),
        F.sum(F.col(n) * around * (1 - around)) / F.sum(n)).first()
    if spread is None or not level:
        return 100.0
    return min(1e4, max(2.0, level / max(spread - chance, 1e-9) - 1))


def score_quality(docs: DataFrame, model: TextModel, text_col: str = "text", host_col: str = "source",
                  path_col: str = "lang", columns: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``text_odds``, ``site_rate`` and ``quality`` (the probability of a good document).

    Given ``columns``, the result has only those of ``docs``, and each text's
    verdict is stored with them, so texts are judged once. Otherwise they are
    judged twice, which takes less room than storing them again. A null host
    or path is a site of its own; a null text is judged as empty. Repeated rows
    count each. Old columns with the new names are replaced.
    """
    docs = docs.drop("text_odds", "site_rate", "quality")
    kept = [c for c in docs.columns if columns is None or c in columns]
    folder = run_dir(docs.sparkSession, "site-quality")
    host, path = (F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in (host_col, path_col))
    judged = text_features(docs, text_col).select(
        *kept, _log_odds(model).alias("text_odds"), host.alias("_host"), path.alias("_path"))
    if columns is not None:
        judged = write_table(judged, f"{folder}/verdicts")
    judged = judged.withColumn("_good", 1 / (1 + F.exp(-F.col("text_odds"))))
    paths = write_table(
        judged.groupBy("_host", "_path").agg(F.sum("_good").alias("good"), F.count("*").alias("n")),
        f"{folder}/paths")
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = good / n if n else 0.5
    hosts = paths.groupBy("_host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    host_pull = _strength(hosts, "host_good", "host_n", F.lit(overall))
    sites = paths.join(hosts, "_host")
    host_rate = (F.lit(host_pull * overall) + F.col("host_good")) / (host_pull + F.col("host_n"))
    path_pull = _strength(sites, "good", "n", host_rate)
    small = paths.count() <= BROADCAST_SITES
    held = judged.join(F.broadcast(sites) if small else sites, ["_host", "_path"])
    own_host = (F.lit(host_pull * overall) + F.col("host_good") - F.col("_good")) / (host_pull + F.col("host_n") - 1)
    site = (path_pull * own_host + F.col("good") - F.col("_good")) / (path_pull + F.col("n") - 1)
    scored = held.withColumn("site_rate", site)
    odds = F.col("text_odds") - model.base + _logit(F.col("site_rate"))
    return scored.select(*kept, "text_odds", "site_rate", (1 / (1 + F.exp(-odds))).alias("quality"))
