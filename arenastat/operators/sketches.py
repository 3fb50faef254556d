"""Approximate statistics with bounded memory and mergeable partial results.

- Distinct players per minute: HyperLogLog sketches (``hll_sketch_agg``),
  which can be stored and unioned across minutes, days or data sets.
- Damage quantiles: ``percentile_approx``, whose rank error is at most
  n / accuracy; with accuracy 10,000 that is a hundredth of the 1% allowed.
- Heavy attackers: Misra-Gries summaries of k counters per partition, summed
  per attacker. Each partition summary undercounts an attacker by at most
  n_i / (k + 1), so the sum undercounts by at most n / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.functions.timewin import minute_start

# HLL accuracy: 2^14 buckets give about 0.8% standard error, so that every minute is well within 5%.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
# Misra-Gries counters per partition: error at most n / 2001 < 0.0005 n.
HEAVY_COUNTERS = 2000
HEAVY_SHARE = 0.01


def concurrent_estimate(movement: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct players per UTC minute, from one HLL sketch per minute."""
    sketches = movement.where(F.col("ts").isNotNull()).groupBy(minute_start("ts").alias("window_start")).agg(
        F.hll_sketch_agg("player", lg_k).alias("sketch")
    )
    return sketches.select("window_start", F.hll_sketch_estimate("sketch").cast("double").alias("players_estimate"))


def damage_quantiles(damage: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Hit count and approximate 0.5, 0.9 and 0.99 quantiles of damage per ability."""
    hits = damage.where(F.col("ability").isNotNull() & F.col("damage_amount").isNotNull())
    q = hits.groupBy("ability").agg(
        F.count("*").alias("hits"),
        F.percentile_approx("damage_amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("ability", "hits", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def _misra_gries(k: int):
    schema = T.StructType([T.StructField("attacker", T.StringType()), T.StructField("n", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        total = 0
        for b in batches:
            total += len(b)
            c = b["attacker"].value_counts(dropna=False)
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 4 * k:
                counts = _prune(counts, k)
        if counts is None:
            return
        counts = _prune(counts, k)
        out = pd.DataFrame({"attacker": counts.index.astype(object), "n": counts.to_numpy(dtype="int64")})
        out.loc[out["attacker"].isna(), "attacker"] = None
        # One extra row carries the partition's row count.
        yield pd.concat([out, pd.DataFrame({"attacker": ["\u0000rows"], "n": [total]})], ignore_index=True)

    return summarise, schema


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count and drop what is left at zero."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def heavy_attackers(damage: DataFrame, share: float = HEAVY_SHARE, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Attackers with at least ``share`` of all hits, with estimated hit counts.

    Every attacker at or above ``share`` is reported, and none below
    ``share - 1 / (k + 1)``; estimates undercount by at most n / (k + 1).
    Memory is k counters per task, whatever the number of attackers.
    """
    summarise, schema = _misra_gries(k)
    partial = damage.select("attacker").mapInPandas(summarise, schema)
    summed = partial.groupBy("attacker").agg(F.sum("n").alias("n"))
    total = summed.where(F.col("attacker") == "\u0000rows").select("n")
    estimates = summed.where(F.col("attacker") != "\u0000rows")
    threshold = F.lit(share - 1.0 / (k + 1)) * total.scalar()
    return estimates.where(F.col("n") >= threshold).select(
        "attacker", F.col("n").cast("double").alias("hits_estimate")
    )
