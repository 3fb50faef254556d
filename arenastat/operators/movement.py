"""Movement-feed statistics: steps, path lengths, positions, sessions and map use.

A player's positions are ordered by (ts, seq). Rows without ts, x or y are
left out of every path; out-of-map and re-delivered rows are used as given.
All Guest rows form one path, since names are exact strings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.functions.stats import euclid, first_key, key_ts
from arenastat.functions.timewin import DISTANCE_LENGTH_S, GAME_EPOCH, hour_start, minute_start, seconds_between, window
from arenastat.operators.damage import BOARD_SPLIT
from arenastat.operators.scan import DEFAULT_TARGET_ROWS, chunked, prefix_scan, previous_row

# The map is 1000 by 1000 units; heat-map cells are 100 by 100.
MAP_SIZE = 1000.0
CELL_SIZE = 100.0
# Fastest legal movement: 30 units per 0.3 s tick.
MAX_STEP = 30.0
TELEPORT_WINDOW_S = 0.5
SESSION_GAP_S = 60


def positions(movement: DataFrame) -> DataFrame:
    return movement.where(F.col("ts").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "seq", "ts", "player", "x", "y"
    )


def with_steps(rows: DataFrame, keys: list[str], target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add dx, dy, step and gap_seconds from the previous row of the same ``keys``.

    The first row of each key gets nulls. A hot player's rows are chunked by
    event time, so that many tasks compute the path.
    """
    return steps_in_chunks(*chunked(rows, keys, F.unix_micros("ts"), target_rows), keys).drop("_chunk")


def steps_in_chunks(rows: DataFrame, chunk: Column | None, keys: list[str]) -> DataFrame:
    """The same for rows that ``chunked`` has split, which stay so for the next scan."""
    linked = previous_row(rows, keys, ["ts", "seq"], chunk, ["ts", "x", "y"])
    dx = F.col("x") - F.col("prev.x")
    dy = F.col("y") - F.col("prev.y")
    return linked.select(
        *rows.columns,
        dx.alias("dx"), dy.alias("dy"), euclid(dx, dy).alias("step"),
        seconds_between("ts", "prev.ts").alias("gap_seconds"),
    )


def steps(movement: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """For every position, the step from the player's previous position."""
    return with_steps(positions(movement), ["player"], target_rows).select("seq", "player", "dx", "dy", "step")


def distance_total(movement: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each player's path length over the whole history and number of positions."""
    return with_steps(positions(movement), ["player"], target_rows).groupBy("player").agg(
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance"), F.count("*").alias("points")
    )


def last_position(movement: DataFrame) -> DataFrame:
    """Each player's last position by (ts, seq)."""
    # Plain numbers instead of structs, so the aggregate stays a hash aggregate.
    return positions(movement).groupBy("player").agg(
        key_ts(F.max(first_key())).alias("last_ts"),
        F.max_by("x", first_key()).alias("last_x"), F.max_by("y", first_key()).alias("last_y"),
    )


def tracker(rows: DataFrame, keys: list[str], target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Path length and last point per ``keys``: the state a distance tracker keeps."""
    return with_steps(rows, keys, target_rows).groupBy(*keys).agg(
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance"),
        F.struct(F.max_by("x", first_key()).alias("x"), F.max_by("y", first_key()).alias("y")).alias("last"),
    )


def tumbling(
    movement: DataFrame,
    length_s: int = DISTANCE_LENGTH_S,
    origin: datetime = GAME_EPOCH,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Path length and last position per player and tumbling window.

    Each window starts an empty path, so a step across a window boundary
    counts in neither window.
    """
    rows = positions(movement).withColumn("w", window("ts", length_s, origin=origin)).select(
        "seq", "ts", "player", "x", "y",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
    )
    paths = tracker(rows, ["player", "window_start", "window_end"], target_rows)
    return paths.select(
        "window_start", "window_end", "player", "distance",
        F.col("last.x").alias("last_x"), F.col("last.y").alias("last_y"),
    )


def merge_trackers(parts: DataFrame) -> DataFrame:
    """Combine trackers per player, given rows of (player, side, distance, last).

    Totals add without the segment joining the parts; the last point comes
    from the highest side that has one.
    """
    merged = parts.groupBy("player").agg(
        F.sum("distance").alias("distance"),
        F.max_by("last", F.when(F.col("last").isNotNull(), F.col("side"))).alias("last"),
    )
    return merged.select("player", "distance", F.col("last.x").alias("last_x"), F.col("last.y").alias("last_y"))


def split_and_merge(movement: DataFrame, split: datetime = BOARD_SPLIT, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Trackers of the positions before and from ``split``, merged per player."""
    rows = positions(movement).withColumn("side", F.when(F.col("ts") < F.lit(split), 0).otherwise(1))
    return merge_trackers(tracker(rows, ["player", "side"], target_rows))


def speed(movement: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Top and mean speed per player over steps with a positive time gap."""
    moving = with_steps(positions(movement), ["player"], target_rows).where(F.col("gap_seconds") > 0)
    return moving.groupBy("player").agg(
        F.max(F.col("step") / F.col("gap_seconds")).alias("max_speed"),
        (F.sum("step") / F.sum("gap_seconds")).alias("mean_speed"),
        F.count("*").alias("steps"),
    )


def heatmap(movement: DataFrame) -> DataFrame:
    """Position ticks and distinct players per hour and 100 by 100 map cell."""
    inside = positions(movement).where(
        F.col("x").between(0.0, MAP_SIZE) & F.col("y").between(0.0, MAP_SIZE)
    )
    last_cell = int(MAP_SIZE / CELL_SIZE) - 1

    def cell(c):
        return F.least(F.floor(F.col(c) / CELL_SIZE), F.lit(last_cell)).cast("int")

    return inside.groupBy(hour_start("ts").alias("window_start"), cell("x").alias("cell_x"), cell("y").alias("cell_y")).agg(
        F.count("*").alias("points"), F.countDistinct("player").alias("players")
    )


def sessions(movement: DataFrame, gap_s: int = SESSION_GAP_S, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Play sessions per player, split where positions are more than ``gap_s`` apart."""
    rows, chunk = chunked(positions(movement), ["player"], F.unix_micros("ts"), target_rows)
    linked = steps_in_chunks(rows, chunk, ["player"])
    flagged = linked.withColumn(
        "opens", F.when(F.col("gap_seconds").isNull() | (F.col("gap_seconds") > gap_s), 1).otherwise(0).cast("long")
    )
    numbered = prefix_scan(flagged, ["player"], ["ts", "seq"], chunk, [("session", F.col("opens"), "sum")])
    return numbered.groupBy("player", "session").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("points"),
        F.coalesce(F.sum(F.when(F.col("opens") == 0, F.col("step"))), F.lit(0.0)).alias("distance"),
    ).drop("session")


def concurrent(movement: DataFrame) -> DataFrame:
    """Distinct players and position rows per UTC minute."""
    return movement.where(F.col("ts").isNotNull()).groupBy(minute_start("ts").alias("window_start")).agg(
        F.countDistinct("player").alias("players"), F.count("*").alias("points")
    )


def teleports(movement: DataFrame, max_step: float = MAX_STEP, window_s: float = TELEPORT_WINDOW_S,
              target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Steps longer than ``max_step`` taken within ``window_s`` of the previous position."""
    linked = with_steps(positions(movement), ["player"], target_rows)
    return linked.where((F.col("step") > max_step) & (F.col("gap_seconds") <= window_s)).select(
        "seq", "player", "step", "gap_seconds"
    )


def out_of_map(movement: DataFrame) -> DataFrame:
    """Positions outside the map; its edges are inside."""
    return movement.where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
        & ((F.col("x") < 0) | (F.col("x") > MAP_SIZE) | (F.col("y") < 0) | (F.col("y") > MAP_SIZE))
    ).select("seq", "ts", "player", "x", "y")
