"""A keyed table kept current by merging batches into it, exactly once per batch.

Plain Parquet has no MERGE, so each merge writes the whole merged table as a
new version folder ``v=<n>``, then appends one row to a commit log naming the
version and the batch it merged. Readers take the latest logged version.

- A batch id already in the log is skipped, so re-running a batch adds nothing.
- A crash after writing a version but before logging it leaves an unlogged
  folder; the retry overwrites that same version and then logs it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("batch_id", T.StringType(), False),
])


class MergedTable:
    """Versions of one keyed table at ``path``; ``combine`` merges the current table with a batch."""

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame, DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.combine = combine

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _latest(self) -> tuple[int | None, set[str]]:
        log = self._log()
        if log is None:
            return None, set()
        rows = log.collect()
        if not rows:
            return None, set()
        return max(r.version for r in rows), {r.batch_id for r in rows}

    def read(self) -> DataFrame | None:
        """The latest version, or None before the first merge."""
        version, _ = self._latest()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def merged_batches(self) -> set[str]:
        return self._latest()[1]

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge ``batch`` unless ``batch_id`` was merged before; returns whether it was merged."""
        version, done = self._latest()
        if batch_id in done:
            return False
        current = self.read()
        merged = batch if current is None else self.combine(current, batch)
        nxt = 0 if version is None else version + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
        self.spark.createDataFrame([(nxt, batch_id)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_log"
        )
        return True


def add_by_key(keys: list[str], sums: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A ``combine`` that adds ``sums`` per key."""
    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.select(*keys, *sums).unionByName(batch.select(*keys, *sums))
        return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return combine
