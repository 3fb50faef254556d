"""Corrections to the damage leaderboards that were published live.

A live board leaves out late hits, so it can be wrong once they are counted.
Only windows that hold a late hit can differ, and only they are ranked again.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.functions.stats import first_key, key_seq, key_ts
from arenastat.functions.timewin import LATE_WAIT_S, LEADERBOARD_LENGTH_S, LEADERBOARD_SLIDE_S, TOP_N, window
from arenastat.operators.damage import counted, ranked_boards
from arenastat.operators.quality import clock, is_late
from arenastat.operators.scan import DEFAULT_TARGET_ROWS
from arenastat.session import run_dir, write_table


def _board(sums: DataFrame, total: str, first: str, n: int) -> DataFrame:
    """The ranked board of one pair of sums; attackers without a hit in it don't take part."""
    return ranked_boards(sums.where(F.col(first).isNotNull()).select(
        "window_start", "window_end", "attacker", F.col(total).alias("total_damage"),
        key_ts(first).alias("first_seen_ts"), key_seq(first).alias("first_seen_seq")), n)


def board_corrections(damage: DataFrame, n: int = TOP_N, length_s: int = LEADERBOARD_LENGTH_S, slide_s: int = LEADERBOARD_SLIDE_S,
                      wait_s: int = LATE_WAIT_S, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The entries of published boards to replace, one row per window and rank that late hits changed.

    ``published_*`` is what the live board showed, null where it had no such
    rank; ``corrected_*`` is what stands there once every hit counts. A late
    hit only adds to a board, so no rank ever disappears.
    """
    hits = clock(counted(damage).select("seq", "ts", "attacker", "damage_amount"), [], target_rows)
    late = F.coalesce(is_late(wait_s), F.lit(False))
    # Sums with and without late hits, in panes that every window consists of; stored, as they are read twice.
    panes = write_table(
        hits.withColumns({"late": late, "key": first_key()}).groupBy(window("ts", gcd(length_s, slide_s)).start.alias("pane"), "attacker").agg(
            F.sum("damage_amount").alias("total"), F.min("key").alias("first"),
            F.sum(F.when(~F.col("late"), F.col("damage_amount"))).alias("live_total"), F.min(F.when(~F.col("late"), F.col("key"))).alias("live_first"),
            F.max("late").alias("late")),
        run_dir(damage.sparkSession, "board_corrections"))
    held = panes.withColumn("w", window("pane", length_s, slide_s)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *panes.columns)
    touched = held.where("late").select("window_start").distinct()
    sums = held.join(touched, "window_start", "left_semi").groupBy("window_start", "window_end", "attacker").agg(
        F.sum("total").alias("total"), F.min("first").alias("first"), F.sum("live_total").alias("live_total"), F.min("live_first").alias("live_first"))

    corrected = _board(sums, "total", "first", n).withColumnsRenamed({"attacker": "corrected_attacker", "total_damage": "corrected_damage"})
    published = _board(sums, "live_total", "live_first", n).select(
        "window_start", "rank", F.col("attacker").alias("published_attacker"), F.col("total_damage").alias("published_damage"))
    same = F.col("published_attacker").eqNullSafe(F.col("corrected_attacker")) & F.col("published_damage").eqNullSafe(F.col("corrected_damage"))
    return corrected.join(published, ["window_start", "rank"], "left").where(~same).select(
        "window_start", "window_end", "rank", "published_attacker", "published_damage", "corrected_attacker", "corrected_damage")
