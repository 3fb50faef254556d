"""Declared schemas and readers for the telemetry tables.

Readers always pass the declared schema, so no inference pass runs and a
column that changes type fails loudly instead of silently widening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KILL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType()),
    T.StructField("killer", T.StringType()),
    T.StructField("victim", T.StringType()),
    T.StructField("assistants", T.ArrayType(T.StringType())),
])

DAMAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType()),
    T.StructField("attacker", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("damage_amount", T.LongType()),
    T.StructField("ability", T.StringType()),
])

MOVEMENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType()),
    T.StructField("player", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

ROSTER_SCHEMA = T.StructType([
    T.StructField("player", T.StringType(), False),
    T.StructField("player_id", T.LongType(), False),
    T.StructField("home_region", T.StringType()),
    T.StructField("main_hero", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("flagged", T.BooleanType()),
])

ABILITY_SCHEMA = T.StructType([
    T.StructField("hero", T.StringType(), False),
    T.StructField("ability", T.StringType(), False),
    T.StructField("min_damage", T.LongType(), False),
    T.StructField("max_damage", T.LongType(), False),
])

INGEST_LINE_SCHEMA = T.StructType([
    T.StructField("batch_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("body", T.StringType(), False),
])

# Which match each row of a feed came from.
MATCH_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("match_id", T.LongType()),
])

MATCH_PLAYER_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType(), False),
    T.StructField("slot", T.LongType(), False),
    T.StructField("player", T.StringType()),
    T.StructField("hero", T.StringType()),
])

SCHEMAS = {
    "kill_feed": KILL_SCHEMA,
    "damage_feed": DAMAGE_SCHEMA,
    "movement_feed": MOVEMENT_SCHEMA,
    "player_roster": ROSTER_SCHEMA,
    "hero_abilities": ABILITY_SCHEMA,
    "ingest_lines": INGEST_LINE_SCHEMA,
    "kill_matches": MATCH_SCHEMA,
    "damage_matches": MATCH_SCHEMA,
    "movement_matches": MATCH_SCHEMA,
    "match_players": MATCH_PLAYER_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one telemetry table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kill_feed")


def damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "damage_feed")


def movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movement_feed")


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_roster")


def abilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hero_abilities")


def ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_lines")


def stream(spark: SparkSession, name: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed Parquet files of feed ``name`` from ``folder`` as a stream.

    The declared schema is required by the file source; files are taken in
    landing order, and ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
