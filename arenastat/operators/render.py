"""Console lines of the application, as column expressions over whole tables or streams.

Formats:

    [KDA] <player padded to 10> K=<k> D=<d> A=<a>  ratio=<ratio>
    [DMG <len>s] TOP: <leader> (<total>)   | <name>:<total>  <name>:<total>
    [DMG <len>s] (no damage yet)
    [DIST <len>s] <player padded to 10> moved <distance, 1 decimal> units
    [KILL] <killer> -> <victim> (assists: <a, b> | none) @ HH:mm:ss
    [DMG] <attacker> -> <target> (<ability>, <amount>) @ HH:mm:ss
    [MOV] <player> -> (<x>, <y>) @ HH:mm:ss

A written line is prefixed with ``[HH:MM:SS] `` of the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.functions.formatting import fixed, hms, pad_right, plain_int, shortest
from arenastat.functions.timewin import DISTANCE_LENGTH_S, LEADERBOARD_LENGTH_S

NAME_WIDTH = 10
EMPTY_BOARD = "(no damage yet)"


def kda_line() -> Column:
    return F.concat(
        F.lit("[KDA] "), pad_right("player", NAME_WIDTH),
        F.lit(" K="), plain_int("kills"), F.lit(" D="), plain_int("deaths"),
        F.lit(" A="), plain_int("assists"), F.lit("  ratio="), shortest("ratio"),
    )


def kda_lines(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("seq", "pos", kda_line().alias("line"))


def board_line(board: Column, length_s: int = LEADERBOARD_LENGTH_S) -> Column:
    """Line of a ranked board: array<struct<attacker, total_damage>> in rank order."""
    label = f"[DMG {length_s}s] "
    leader = board[0]
    rest = F.slice(board, 2, F.greatest(F.size(board) - 1, F.lit(1)))
    rest_text = F.array_join(
        F.transform(rest, lambda e: F.concat(e["attacker"], F.lit(":"), plain_int(e["total_damage"]))), "  "
    )
    top = F.concat(F.lit(label + "TOP: "), leader["attacker"], F.lit(" ("), plain_int(leader["total_damage"]), F.lit(")"))
    return (
        F.when(F.size(board) == 0, F.lit(label + EMPTY_BOARD))
        .when(F.size(board) == 1, top)
        .otherwise(F.concat(top, F.lit("   | "), rest_text))
    )


def board_lines(ranked: DataFrame, length_s: int = LEADERBOARD_LENGTH_S) -> DataFrame:
    """One line per window of a ranked leaderboard (window_start, rank, attacker, total_damage)."""
    entry = F.struct("rank", "attacker", "total_damage")
    boards = ranked.groupBy("window_start").agg(F.array_sort(F.collect_list(entry)).alias("b"))
    return boards.select("window_start", board_line(F.col("b"), length_s).alias("line"))


def distance_line(length_s: int = DISTANCE_LENGTH_S) -> Column:
    return F.concat(
        F.lit(f"[DIST {length_s}s] "), pad_right("player", NAME_WIDTH),
        F.lit(" moved "), fixed("distance", 1), F.lit(" units"),
    )


def distance_lines(paths: DataFrame, length_s: int = DISTANCE_LENGTH_S) -> DataFrame:
    return paths.select("window_start", "player", distance_line(length_s).alias("line"))


def kill_log(kills: DataFrame) -> DataFrame:
    named = F.filter(F.coalesce("assistants", F.array().cast("array<string>")), lambda e: e.isNotNull())
    assists = F.when(F.size(named) == 0, F.lit("none")).otherwise(F.array_join(named, ", "))
    line = F.concat(
        F.lit("[KILL] "), F.col("killer"), F.lit(" -> "), F.col("victim"),
        F.lit(" (assists: "), assists, F.lit(") @ "), hms("ts"),
    )
    return kills.where(F.col("ts").isNotNull() & F.col("killer").isNotNull() & F.col("victim").isNotNull()).select(
        "seq", line.alias("line")
    )


def damage_log(damage: DataFrame) -> DataFrame:
    line = F.concat(
        F.lit("[DMG] "), F.col("attacker"), F.lit(" -> "), F.col("target"),
        F.lit(" ("), F.col("ability"), F.lit(", "), plain_int("damage_amount"), F.lit(") @ "), hms("ts"),
    )
    present = F.col("ts").isNotNull()
    for c in ("attacker", "target", "damage_amount", "ability"):
        present = present & F.col(c).isNotNull()
    return damage.where(present).select("seq", line.alias("line"))


def movement_log(movement: DataFrame) -> DataFrame:
    line = F.concat(
        F.lit("[MOV] "), F.col("player"), F.lit(" -> ("), fixed("x", 1), F.lit(", "), fixed("y", 1),
        F.lit(") @ "), hms("ts"),
    )
    return movement.where(F.col("ts").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "seq", line.alias("line")
    )


def stamped(line: Column, clock: Column | None = None, zone: str | None = None) -> Column:
    """``[HH:MM:SS] `` of ``clock`` (default: the current time) before ``line``, in ``zone`` (default: the session's)."""
    clock = F.current_timestamp() if clock is None else clock
    if zone:
        clock = F.convert_timezone(None, F.lit(zone), clock.cast("timestamp_ntz"))
    return F.concat(F.lit("["), F.date_format(clock, "HH:mm:ss"), F.lit("] "), line)
