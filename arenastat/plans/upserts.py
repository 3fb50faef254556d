"""Per-player KDA kept current by merging batches of kill reports into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.functions.stats import kda_ratio
from arenastat.operators import kills as kl
from arenastat.plans.stored import MergedTable, add_by_key

COUNTERS = ["kills", "deaths", "assists"]


def _combine(current: DataFrame, batch: DataFrame) -> DataFrame:
    summed = add_by_key(["player"], COUNTERS)(current, batch)
    return summed.select("player", *[F.col(c).cast("long").alias(c) for c in COUNTERS]).withColumn("ratio", kda_ratio())


def kda_table(spark: SparkSession, path: str) -> MergedTable:
    """The stored per-player KDA table at ``path``."""
    return MergedTable(spark, path, _combine)


def merge_kills(table: MergedTable, kills: DataFrame, batch_id: str) -> bool:
    """Merge one batch of kill reports; existing players add up, new ones are inserted.

    The ratio is recomputed from the merged counters. A batch id that was
    merged before changes nothing. Returns whether the batch was merged.
    """
    return table.merge(kl.totals(kills), batch_id)
