"""Streams whose state is a few tables, advanced once per micro-batch.

A step reads the tables that the step before it left, computes the new rows
with the batch operators, and publishes rows and state together in one folder
by a single rename. A replayed micro-batch finds its folder and does nothing,
so a restart neither loses nor repeats a row. All of it is joins, grouping and
chunked scans, so a name that holds a third of a micro-batch is split over
tasks like in the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arenastat.session import delete_own, folder_names, publish_once

# Sorts before every delivery: the seq of rows that carry state into a scan.
BEFORE_ALL = -(1 << 62)

Tables = dict[str, DataFrame]


class Steps:
    """``foreachBatch`` handler for one job below ``folder``.

    ``advance(batch, state)`` returns ``rows`` and the next state by name;
    ``close(state)``, if the job has one, returns the same at the end of a stream.
    """

    def __init__(self, folder: str, state: dict[str, T.StructType], advance: Callable[[DataFrame, Tables], Tables],
                 close: Callable[[Tables], Tables] | None = None):
        self.folder, self.schemas, self.advance, self.close = folder, state, advance, close
        self.written: list[str] = []
        self.kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """``df``, computed once for all tables of the current step."""
        self.kept.append(df.persist())
        return self.kept[-1]

    def _publish(self, spark: SparkSession, tables: Callable[[], Tables], name: str) -> None:
        try:
            publish_once(spark, tables(), self.folder, name)
        finally:
            while self.kept:
                self.kept.pop().unpersist()

    def _state(self, spark: SparkSession, step: str | None) -> Tables:
        if step is None:
            return {name: spark.createDataFrame([], schema) for name, schema in self.schemas.items()}
        return {name: spark.read.schema(schema).parquet(f"{self.folder}/{step}/{name}")
                for name, schema in self.schemas.items()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"step-{batch_id}"
        done = folder_names(spark, self.folder)
        if name in done:
            return
        before = next((s for s in (f"step-{batch_id - 1}-closed", f"step-{batch_id - 1}") if s in done), None)
        if before is None and batch_id > 0:
            raise RuntimeError(f"{self.folder} lacks the state before micro-batch {batch_id}")
        self._publish(spark, lambda: self.advance(self.keep(batch), self._state(spark, before)), name)
        # Only the newest micro-batch can be replayed, and it needs the step before it alone.
        for old in self.written[:-1]:
            for table in self.schemas:
                delete_own(spark, f"{self.folder}/{old}/{table}")
        self.written = [*self.written[-1:], name]

    def close_all(self, spark: SparkSession) -> None:
        """Emit what is still open. Call it while the query is stopped; rows that come later for it are late."""
        numbers = [int(s.split("-")[1]) for s in folder_names(spark, self.folder) if s.startswith("step-")]
        if numbers:
            last = f"step-{max(numbers)}"
            if f"{last}-closed" not in folder_names(spark, self.folder):
                self._publish(spark, lambda: self.close(self._state(spark, last)), f"{last}-closed")

    def start(self, stream: DataFrame, name: str, available_now: bool = True) -> StreamingQuery:
        """Start the query. Its checkpoint lies beside the steps, whose numbers it counts."""
        writer = stream.writeStream.foreachBatch(self).queryName(name).option(
            "checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
        return writer.start()


def published(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows that the steps below ``folder`` have published."""
    return spark.read.schema(schema).parquet(f"{folder}/step-*/rows")


def published_stream(spark: SparkSession, folder: str, schema: T.StructType, table: str = "rows") -> DataFrame:
    """The same as a stream, which may start before the first step."""
    return spark.readStream.schema(schema).parquet(f"{folder}/step-*/{table}")
