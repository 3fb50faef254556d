"""The telemetry application: running KDA, damage leaderboard and distance, side by side.

Each result stream writes its console lines, stamped ``[HH:MM:SS] `` with
the wall clock at writing, to its own text sink with its own checkpoint.
Each result has two queries: one computes its rows, one writes them as lines.
A third one closes windows whose events have stopped. They share one session but
no checkpoint, so a stopped query restarts alone: ``start`` takes its name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arenastat.operators import render
from arenastat.session import machine_zone
from arenastat.sources import feeds
from arenastat.streaming import kda as kda_stream
from arenastat.streaming import steps, windows
from arenastat.streaming.feeds import to_table
from arenastat.streaming.quiet import CHECK_S, QUIET_S, silences


@dataclass
class Layout:
    """Folders of one deployment: landing folders in, line sinks out, state below ``work``."""

    kills_in: str
    damage_in: str
    movement_in: str
    lines_out: str
    work: str

    def sink(self, name: str) -> str:
        return f"{self.lines_out}/{name}"

    def silences(self, name: str) -> str:
        return f"{self.work}/silences/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.work}/checkpoints/{name}"


def _lines(stream: DataFrame, layout: Layout, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        stream.where("line is not null").select(render.stamped(F.col("line"), zone=machine_zone(stream.sparkSession)).alias("value"))
        .writeStream.format("text").outputMode("append").queryName(name)
        .option("path", layout.sink(name)).option("checkpointLocation", layout.checkpoint(name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def _jobs(layout: Layout) -> dict[str, tuple[steps.Steps, str, str]]:
    """Per result: its steps, the feed they take and the folder that feed lands in."""
    return {
        "kda": (kda_stream.running(f"{layout.work}/kda"), "kill_feed", layout.kills_in),
        "damage": (windows.boards(f"{layout.work}/damage"), "damage_feed", layout.damage_in),
        "distance": (windows.paths(f"{layout.work}/distance"), "movement_feed", layout.movement_in),
    }


# Results with windows, and what has a clock of its own in each.
_CLOCKS = {"damage": None, "distance": "player"}


def _start_steps(spark: SparkSession, layout: Layout, name: str, available_now: bool, max_files: int | None) -> StreamingQuery:
    job, feed, landed = _jobs(layout)[name]
    stream = feeds.stream(spark, feed, landed, max_files)
    if name in _CLOCKS:
        silent = T.StructType([f for f in stream.schema if f.name in ("ts", _CLOCKS[name])])
        stream = stream.unionByName(spark.readStream.schema(silent).parquet(f"{layout.silences(name)}*"), allowMissingColumns=True)
    return job.start(stream, f"{name}_steps", available_now)


def _start_lines(spark: SparkSession, layout: Layout, name: str, available_now: bool) -> StreamingQuery:
    schema, line = {
        "kda": (kda_stream.SNAPSHOTS, render.kda_line()),
        "damage": (windows.BOARDS, render.board_line(F.col("board"))),
        "distance": (windows.PATHS, render.distance_line()),
    }[name]
    return _lines(steps.published_stream(spark, f"{layout.work}/{name}", schema).select(line.alias("line")), layout, name, available_now)


def _start_quiet(spark: SparkSession, layout: Layout, name: str, quiet_s: float, check_s: float) -> StreamingQuery:
    key = _CLOCKS[name]
    schema = T.StructType([T.StructField(c, t) for c, t in ((key, T.StringType()), ("ts", T.TimestampType())) if c])
    heard = steps.published_stream(spark, f"{layout.work}/{name}", schema, "heard")
    return to_table(silences(heard, key, quiet_s, check_s), layout.silences(name), layout.checkpoint(f"{name}_quiet"),
                    f"{name}_quiet", False, f"{check_s} seconds")


def start(spark: SparkSession, layout: Layout, name: str, max_files: int | None = None, quiet_s: float = QUIET_S,
          check_s: float = CHECK_S) -> StreamingQuery:
    """Start one query of the application, by its name, and leave the others as they are.

    It goes on from its own checkpoint, so it loses and repeats nothing. Names
    are ``kda``, ``damage`` and ``distance`` for the lines, the same with
    ``_steps`` for the results behind them, and ``damage_quiet`` and
    ``distance_quiet`` for the timers that close windows after ``quiet_s``
    seconds without events.
    """
    result, _, part = name.partition("_")
    if part == "quiet":
        return _start_quiet(spark, layout, result, quiet_s, check_s)
    return _start_steps(spark, layout, result, False, max_files) if part else _start_lines(spark, layout, result, False)


def run_once(spark: SparkSession, layout: Layout) -> None:
    """Process everything landed so far in every query, then stop."""
    for queries in ([_start_steps(spark, layout, name, True, None) for name in _jobs(layout)], _all_lines(spark, layout)):
        for query in queries:
            query.awaitTermination()


def _all_lines(spark: SparkSession, layout: Layout) -> list[StreamingQuery]:
    return [_start_lines(spark, layout, name, True) for name in _jobs(layout)]


def start_all(spark: SparkSession, layout: Layout, max_files: int | None = None, quiet_s: float | None = QUIET_S,
              check_s: float = CHECK_S) -> list[StreamingQuery]:
    """Run all queries continuously; returns their handles. With ``quiet_s`` None, only later events close a window."""
    names = [*(f"{name}_steps" for name in _jobs(layout)), *_jobs(layout), *(f"{name}_quiet" for name in _CLOCKS if quiet_s is not None)]
    return [start(spark, layout, name, max_files, quiet_s, check_s) for name in names]


def finish(spark: SparkSession, layout: Layout) -> None:
    """After the queries have stopped: process what has landed, close all windows and write their lines."""
    run_once(spark, layout)
    for job, _, _ in _jobs(layout).values():
        if job.close:
            job.close_all(spark)
    for query in _all_lines(spark, layout):
        query.awaitTermination()


def read_lines(spark: SparkSession, layout: Layout) -> DataFrame:
    """Written lines as (query, line), the wall-clock stamp removed."""
    parts = []
    for name in ("kda", "damage", "distance"):
        text = spark.read.text(layout.sink(name))
        parts.append(text.select(F.lit(name).alias("query"), F.regexp_replace("value", r"^\[\d{2}:\d{2}:\d{2}\] ", "").alias("line")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
