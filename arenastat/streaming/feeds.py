"""Streams over landed feed files: exactly-once ingest, de-duplication and running totals.

Sources are folders that game servers land Parquet files into. The file
source reads with the declared schema, takes only files not yet recorded in
its checkpoint, and the sinks commit per micro-batch, so a stop and restart
neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arenastat.operators import damage as dmg
from arenastat.session import folder_names, publish_once, setting
from arenastat.sources.feeds import KILL_SCHEMA, SCHEMAS


def to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str, name: str,
             available_now: bool = True, every: str = "10 seconds") -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink commits each micro-batch once."""
    writer = (
        stream.writeStream.format("parquet").outputMode("append").queryName(name)
        .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def ingest(feed_stream: DataFrame, table_dir: str, checkpoint_dir: str, name: str = "ingest",
           available_now: bool = True) -> StreamingQuery:
    """Land every row of a feed stream in a stored table, unchanged and exactly once.

    No grouping or shuffle: each file is read and written by its own task, so
    a hot player name cannot stall the job.
    """
    return to_table(feed_stream, table_dir, checkpoint_dir, name, available_now)


def stamped(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Landed files of a feed whose source sends no ``ts``, each row stamped with the UTC time it came in.

    The stamp is the start of the micro-batch, which the query's checkpoint
    records before any row is read. So a micro-batch that runs again after a
    failure gives its rows the same stamp.
    """
    schema = SCHEMAS[name]
    undated = T.StructType([field for field in schema if field.name != "ts"])
    return spark.readStream.schema(undated).parquet(folder).withColumn("ts", F.current_timestamp()).select(schema.names)


# --- de-duplication ----------------------------------------------------------

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _add_batches(changes: DataFrame, table_dir: str, table: str, checkpoint_dir: str, name: str | None,
                 available_now: bool) -> StreamingQuery:
    """Store the rows that each micro-batch of an aggregation changed as one folder, which appears at once.

    The state lies in a store on disk, so it may outgrow memory. A micro-batch
    that runs again finds its folder and adds nothing.
    """
    def add(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        publish_once(spark, {table: changed.withColumn("query", F.lit(query))}, f"{table_dir}/{query}", f"batch-{batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    writer = writer.queryName(name) if name else writer
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with setting(changes.sparkSession, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB):
        return writer.start()


def dedup_kills(kill_stream: DataFrame, table_dir: str, checkpoint_dir: str, name: str = "dedup",
                available_now: bool = True) -> StreamingQuery:
    """Pass each kill report on to a stored table once, at its first arrival (smallest seq).

    Reports are equal if their content is (ts, killer, victim, assistants; nulls
    equal nulls). Spark's own aggregation remembers every report seen. All rows
    of a micro-batch share its start time, which the checkpoint records, so a
    report is new if that is both the first and the last time it came.
    """
    now = F.unix_micros(F.current_timestamp())
    seen = kill_stream.withColumn("came", now).groupBy("ts", "killer", "victim", "assistants").agg(
        F.min("seq").alias("seq"), F.min("came").alias("first"), F.max("came").alias("last"))
    new = seen.where((F.col("first") == now) & (F.col("last") == now)).select(KILL_SCHEMA.names)
    return _add_batches(new, table_dir, "reports", checkpoint_dir, name, available_now)


def read_kills(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reports that ``dedup_kills`` has passed on."""
    if not folder_names(spark, table_dir):
        return spark.createDataFrame([], KILL_SCHEMA)
    return spark.read.schema(KILL_SCHEMA).parquet(f"{table_dir}/*/batch-*/reports")


# --- running damage totals ---------------------------------------------------


_TOTALS = T.StructType().add("query", "string").add("attacker", "string").add("total_damage", "long").add(
    "hits", "long").add("first", "decimal(38,0)")


def keep_damage_totals(hits: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep all-time damage totals per attacker in a stored table as hits arrive.

    Spark's own aggregation holds the totals. Each micro-batch adds the new
    totals of the attackers it changed, and only those.
    """
    return _add_batches(dmg.running_totals(hits), table_dir, "totals", checkpoint_dir, None, available_now)


def read_damage_totals(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored totals, one row per attacker; None before the first micro-batch.

    Hits only ever add up, so the row with the most hits is an attacker's newest.
    A query that was started on a fresh checkpoint counts from zero, so the
    totals of different queries are added.
    """
    if not folder_names(spark, table_dir):
        return None
    rows = spark.read.schema(_TOTALS).parquet(f"{table_dir}/*/batch-*/totals")
    newest = rows.groupBy("query", "attacker").agg(
        F.max_by("total_damage", "hits").alias("total_damage"), F.max("hits").alias("hits"), F.min("first").alias("first"))
    return dmg.unpack_first(newest.groupBy("attacker").agg(
        F.sum("total_damage").alias("total_damage"), F.sum("hits").alias("hits"), F.min("first").alias("first")))
