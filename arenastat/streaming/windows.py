"""Windowed streams: the damage leaderboard and distance travelled.

Lateness is decided per row in seq order: a row is late when its ts is more
than the wait (5 s) behind the largest ts among earlier rows on its clock. All
attackers share one clock; in the distance job each player has their own, so a
player whose clock runs ahead closes nobody else's windows.

The state is every clock and what windows that are still open need: on-time hits
for the leaderboard, and for each path its length so far, its end and the points
of the last 5 s. A window closes, and is emitted once, when its clock is the wait
past its end: no later row can be on time for it.

When events stop, event time stands still. So each step also publishes the
latest ts it heard of each clock. ``quiet.silences`` turns those into silences,
rows without a ``seq``, which come back with the feed and close what their clock
has open. When a feed ends, ``Steps.close_all`` closes the rest at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.functions.stats import first_key
from arenastat.functions.timewin import DISTANCE_LENGTH_S, LATE_WAIT_S, LEADERBOARD_LENGTH_S, TOP_N, window
from arenastat.operators import damage as dmg
from arenastat.operators import movement as mv
from arenastat.operators.quality import clock, is_late
from arenastat.operators.scan import DEFAULT_TARGET_ROWS
from arenastat.streaming.steps import BEFORE_ALL, Steps, Tables

HITS = T.StructType().add("seq", "long").add("ts", "timestamp").add("attacker", "string").add("damage_amount", "long")
BOARDS = T.StructType().add("window_start", "timestamp").add("window_end", "timestamp").add(
    "board", T.ArrayType(T.StructType().add("attacker", "string").add("total_damage", "long")))
POSITIONS = T.StructType().add("seq", "long").add("ts", "timestamp").add("player", "string").add("x", "double").add("y", "double")
PATHS = T.StructType().add("window_start", "timestamp").add("window_end", "timestamp").add(
    "player", "string").add("distance", "double").add("last_x", "double").add("last_y", "double")


# A point as the state holds it; ``travelled`` is the length of the path that ends there, if earlier points are folded into it.
_HELD_POSITIONS = T.StructType([*POSITIONS.fields]).add("travelled", "double")


def _windowed(folder: str, rows: T.StructType, keys: list[str], length_s: int, wait_s: int, target_rows: int,
              emit: Callable[[Steps, DataFrame, DataFrame], Tables]) -> Steps:
    """Steps over windows of up to ``length_s``, one clock per ``keys``.

    ``emit(steps, held, moved)`` gets the on-time rows held for open windows and
    the clocks, where ``closes_to`` is the time up to which nothing can come any
    more. It returns the ``rows`` of windows that closed and what stays ``open``.
    """
    # closed_to: windows that end by then have been emitted.
    clocks = T.StructType([rows[k] for k in keys]).add("ts", "timestamp").add("closed_to", "timestamp")
    wait, length = F.expr(f"interval {wait_s} seconds"), F.expr(f"interval {length_s} seconds")

    def settle(held: DataFrame, moved: DataFrame) -> Tables:
        return emit(steps, held, moved) | {"clocks": moved.select(*keys, "ts", F.col("closes_to").alias("closed_to"))}

    def advance(batch: DataFrame, state: Tables) -> Tables:
        sent = [c for c in rows.names if c != "travelled"]
        new = batch.where("seq is not null").select(sent).dropna(subset=[c for c in sent if c not in ("seq", "attacker")])
        silent = batch.where("seq is null").select(*keys, F.col("ts").alias("silent_since"))
        carried = state["clocks"].select(
            *[(F.lit(BEFORE_ALL) if c == "seq" else F.col(c) if c in ("ts", *keys) else F.lit(None))
              .cast(rows[c].dataType).alias(c) for c in sent])
        scanned, held = carried.unionByName(new), state["open"]
        fresh = (F.col("seq") != BEFORE_ALL) & ~F.coalesce(is_late(wait_s), F.lit(False))
        if keys:
            # Held rows are never ahead of their key's clock, so they can join its scan without moving it.
            # They come out beside the new rows of their key, and nothing after it has to shuffle rows again.
            scanned = scanned.unionByName(held.withColumn("held", F.lit(True)), allowMissingColumns=True)
            on_time = clock(scanned, keys, target_rows).where(F.col("held").isNotNull() | fresh).select(rows.names)
        else:
            on_time = held.unionByName(clock(scanned, keys, target_rows).where(fresh).select(sent), allowMissingColumns=True)
        heard = new.select(*keys, "ts", F.col("ts").alias("heard"))
        moved = state["clocks"].unionByName(heard, allowMissingColumns=True).unionByName(
            silent, allowMissingColumns=True).groupBy(*keys).agg(
            *[F.max(c).alias(c) for c in ("ts", "closed_to", "silent_since", "heard")])
        # A silence counts unless something newer has come since. As at the end of a feed, it closes all that can be open.
        quiet = F.coalesce(F.col("silent_since") >= F.col("ts"), F.lit(False))
        moved = moved.where("ts is not null").withColumn(
            "closes_to", F.greatest(F.when(quiet, F.col("ts") + length).otherwise(F.col("ts") - wait), "closed_to"))
        moved = steps.keep(moved.withColumn("ts", F.when(quiet, F.col("closes_to") + wait).otherwise(F.col("ts"))))
        return settle(on_time, moved) | {"heard": moved.where("heard is not null").select(*keys, F.col("heard").alias("ts"))}

    def close(state: Tables) -> Tables:
        # The clock moves past the last window that can be open, so what comes for it later is late.
        moved = state["clocks"].withColumn("closes_to", F.col("ts") + length).withColumn(
            "ts", F.col("closes_to") + wait)
        return settle(state["open"], moved)

    steps = Steps(folder, {"open": rows, "clocks": clocks}, advance, close)
    return steps


def boards(folder: str, n: int = TOP_N, length_s: int = LEADERBOARD_LENGTH_S, wait_s: int = LATE_WAIT_S,
           target_rows: int = DEFAULT_TARGET_ROWS) -> Steps:
    """Per closed sliding window, the ranked top ``n`` as an array."""
    def results(hits: DataFrame) -> DataFrame:
        entry = F.struct("rank", "attacker", "total_damage")  # at most n a window
        top = dmg.leaderboard(hits, n, length_s).groupBy("window_start", "window_end").agg(
            F.array_sort(F.collect_list(entry)).alias("top"))
        return top.select("window_start", "window_end", F.transform(
            "top", lambda e: F.struct(e["attacker"].alias("attacker"), e["total_damage"].alias("total_damage"))).alias("board"))

    def emit(steps: Steps, hits: DataFrame, moved: DataFrame) -> Tables:
        hits = steps.keep(hits)
        clock_us = moved.select(F.unix_micros("closes_to"), F.unix_micros("closed_to")).first() or (None, None)
        closes_to, closed_to = (F.timestamp_micros(F.lit(us).cast("long")) for us in clock_us)
        found = results(hits.where(F.col("ts") < closes_to))
        fresh = closed_to.isNull() | (F.col("window_end") > closed_to)
        return {
            "rows": found.where((F.col("window_end") <= closes_to) & fresh),
            "open": hits.where(F.col("ts") + F.expr(f"interval {length_s} seconds") > closes_to),
        }

    return _windowed(folder, HITS, [], length_s, wait_s, target_rows, emit)


def board_rows(found: DataFrame) -> DataFrame:
    """One row per window and rank of published boards."""
    return found.select("window_start", "window_end", F.posexplode("board").alias("i", "e")).select(
        "window_start", "window_end", (F.col("i") + 1).cast("int").alias("rank"), "e.attacker", "e.total_damage")


def paths(folder: str, length_s: int = DISTANCE_LENGTH_S, wait_s: int = LATE_WAIT_S,
          target_rows: int = DEFAULT_TARGET_ROWS) -> Steps:
    """Per player and closed tumbling window, the path length and last point.

    No on-time point can come before ``closes_to`` any more, so the path up to there
    is final. It is folded into its last point, which then carries its length.
    """
    at = ["player", "window_start", "window_end"]

    def emit(steps: Steps, points: DataFrame, moved: DataFrame) -> Tables:
        timed = steps.keep(points.join(moved.select("player", "closes_to"), "player"))
        placed = timed.withColumn("w", window("ts", length_s)).select(
            *points.columns, "closes_to", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
        final = F.col("ts") < F.col("closes_to")
        # All later points have a later ts, so the largest seq orders the folded point as well as its own.
        folded = steps.keep(mv.with_steps(placed.where(final), at, target_rows).groupBy(*at).agg(
            F.max("closes_to").alias("closes_to"), F.max("seq").alias("seq"), F.max("ts").alias("ts"),
            F.max_by("x", first_key()).alias("x"), F.max_by("y", first_key()).alias("y"),
            F.sum(F.coalesce("step", F.lit(0.0)) + F.coalesce("travelled", F.lit(0.0))).alias("travelled")))
        closed = F.col("window_end") <= F.col("closes_to")
        return {
            "rows": folded.where(closed).select(
                "window_start", "window_end", "player", F.col("travelled").alias("distance"),
                F.col("x").alias("last_x"), F.col("y").alias("last_y")),
            "open": folded.where(~closed).select(points.columns).unionByName(placed.where(~final).select(points.columns)),
        }

    return _windowed(folder, _HELD_POSITIONS, ["player"], length_s, wait_s, target_rows, emit)
