"""Damage-feed statistics: totals, windowed leaderboards and board merges.

A hit counts towards totals when its ts and damage_amount are set; zero,
negative and very large amounts and re-deliveries all count. Equal totals
rank by the attacker's first hit, ordered by (ts, seq).
"""

from __future__ import annotations

from datetime import datetime, timezone
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenastat.functions.timewin import (
    GAME_EPOCH,
    LEADERBOARD_LENGTH_S,
    LEADERBOARD_SLIDE_S,
    TOP_N,
    window,
)
from arenastat.functions.stats import first_key, key_seq, key_ts
from arenastat.operators.scan import dense_index

# The damage board split: hits before this instant build the left board.
BOARD_SPLIT = datetime(2026, 1, 2, 21, 0, tzinfo=timezone.utc)


def counted(damage: DataFrame) -> DataFrame:
    return damage.where(F.col("ts").isNotNull() & F.col("damage_amount").isNotNull())


def _totals_aggs():
    # The first hit by (ts, seq), as one packed decimal so the aggregate stays a hash aggregate.
    return [
        F.sum("damage_amount").cast("long").alias("total_damage"),
        F.count("*").alias("hits"),
        F.min(first_key()).alias("first"),
    ]


def unpack_first(df: DataFrame) -> DataFrame:
    """Replace the packed key ``first`` by first_seen_ts and first_seen_seq."""
    return df.withColumn("first_seen_ts", key_ts("first")).withColumn(
        "first_seen_seq", key_seq("first")
    ).drop("first")


def running_totals(damage: DataFrame) -> DataFrame:
    """Each attacker's total_damage, hits and the packed key of their first hit; also over a stream."""
    return counted(damage).groupBy("attacker").agg(*_totals_aggs())


def totals(damage: DataFrame) -> DataFrame:
    """Each attacker's all-time damage, hit count and first hit by (ts, seq)."""
    return unpack_first(running_totals(damage)).select(
        "attacker", "total_damage", "hits", "first_seen_ts", "first_seen_seq"
    )


def top_n(damage: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` attackers with the highest all-time damage; ties to the earliest first hit."""
    order = [F.desc("total_damage"), F.asc("first_seen_ts"), F.asc("first_seen_seq")]
    top = totals(damage).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "attacker", "total_damage"
    )


def sliding_totals(
    damage: DataFrame,
    length_s: int = LEADERBOARD_LENGTH_S,
    slide_s: int = LEADERBOARD_SLIDE_S,
    origin: datetime = GAME_EPOCH,
) -> DataFrame:
    """Damage, hits and first hit per attacker in every sliding window holding a hit.

    Hits are summed once, in panes that every window consists of. Only these
    sums are then repeated for the windows that share a pane.
    """
    pane = window("ts", gcd(length_s, slide_s), origin=origin).start.alias("pane")
    panes = counted(damage).groupBy(pane, "attacker").agg(*_totals_aggs())
    held = panes.select(window("pane", length_s, slide_s, origin).alias("w"), "attacker", "total_damage", "hits", "first")
    agg = held.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "attacker").agg(
        F.sum("total_damage").alias("total_damage"), F.sum("hits").alias("hits"), F.min("first").alias("first"))
    return unpack_first(agg)


def ranked_boards(totals_by_window: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` attackers per window from per-(window, attacker) totals.

    ``row_number`` under a rank filter plans as a WindowGroupLimit, which
    keeps only the top rows of each window before the shuffle.
    """
    order = Window.partitionBy("window_start").orderBy(
        F.desc("total_damage"), F.asc("first_seen_ts"), F.asc("first_seen_seq")
    )
    ranked = totals_by_window.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "attacker", "total_damage"
    )


def leaderboard(
    damage: DataFrame,
    n: int = TOP_N,
    length_s: int = LEADERBOARD_LENGTH_S,
    slide_s: int = LEADERBOARD_SLIDE_S,
    origin: datetime = GAME_EPOCH,
) -> DataFrame:
    """Top ``n`` attackers by summed damage in every sliding window holding a hit.

    Sums by (window, attacker) first, so the hot global board never exists as
    one group: only each window's per-attacker totals are ranked.
    """
    return ranked_boards(sliding_totals(damage, length_s, slide_s, origin), n)


def leader_split(board: DataFrame) -> DataFrame:
    """One row per window: the leader and the ordered runners-up of a ranked board."""
    entry = F.struct(F.col("rank"), F.col("attacker"), F.col("total_damage"))
    grouped = board.groupBy("window_start", "window_end").agg(F.array_sort(F.collect_list(entry)).alias("b"))
    runner = "struct<attacker:string,total_damage:bigint>"
    return grouped.select(
        "window_start", "window_end",
        F.col("b")[0]["attacker"].alias("leader"),
        F.col("b")[0]["total_damage"].alias("leader_damage"),
        F.transform(F.slice("b", 2, TOP_N), lambda e: F.struct(e["attacker"].alias("attacker"), e["total_damage"].alias("total_damage")))
        .cast(f"array<{runner}>").alias("runners_up"),
    )


def board(hits: DataFrame) -> DataFrame:
    """A damage board: attacker, total_damage and the packed key of the first hit that put them on it."""
    return hits.groupBy("attacker").agg(
        F.sum("damage_amount").cast("long").alias("total_damage"),
        F.min(first_key()).alias("first"),
    )


def merge_boards(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two boards by attacker, keeping insertion order.

    ``board_order`` lists the left board's attackers in their order, then the
    attackers found only on the right in theirs. The inputs are unchanged.
    """
    sides = left.select("attacker", "total_damage", F.col("first").alias("on_left")).unionByName(
        right.select("attacker", "total_damage", F.col("first").alias("on_right")), allowMissingColumns=True)
    merged = sides.groupBy("attacker").agg(
        F.sum("total_damage").cast("long").alias("total_damage"), F.min("on_left").alias("on_left"), F.min("on_right").alias("on_right")
    )
    indexed = dense_index(merged, [F.col("on_left").asc_nulls_last(), F.col("on_right")], "board_order")
    return indexed.select("attacker", "total_damage", F.col("board_order").cast("int").alias("board_order"))


def split_and_merge(damage: DataFrame, split: datetime = BOARD_SPLIT) -> DataFrame:
    """Boards of the hits before and from ``split``, merged."""
    hits = counted(damage)
    left = board(hits.where(F.col("ts") < F.lit(split)))
    right = board(hits.where(F.col("ts") >= F.lit(split)))
    return merge_boards(left, right)


def aligned_totals(
    damage: DataFrame,
    length_s: int = 60,
    slide_s: int = 20,
    origin: datetime = datetime(2026, 1, 1, 0, 0, 7, tzinfo=timezone.utc),
) -> DataFrame:
    """Attacker damage and hits in sliding windows aligned to ``origin``."""
    return sliding_totals(damage, length_s, slide_s, origin).select(
        "window_start", "window_end", "attacker", "total_damage", "hits"
    )


def by_ability(damage: DataFrame) -> DataFrame:
    """Hits and damage statistics per ability label exactly as sent; null is its own label."""
    return damage.where(F.col("damage_amount").isNotNull()).groupBy("ability").agg(
        F.count("*").alias("hits"),
        F.sum("damage_amount").cast("long").alias("total_damage"),
        F.min("damage_amount").alias("min_damage"),
        F.max("damage_amount").alias("max_damage"),
    )


def taken(damage: DataFrame) -> DataFrame:
    """Hits, damage and distinct attackers per target."""
    return damage.where(F.col("target").isNotNull() & F.col("damage_amount").isNotNull()).groupBy("target").agg(
        F.count("*").alias("hits_taken"),
        F.sum("damage_amount").cast("long").alias("damage_taken"),
        F.countDistinct("attacker").alias("attackers"),
    )


def per_hero(damage: DataFrame, abilities: DataFrame) -> DataFrame:
    """Hits, damage and distinct attackers per hero; unmatched abilities go to hero null.

    The ability catalog is a fixed table of a few dozen rows, so it is
    broadcast.
    """
    catalog = abilities.select("ability", "hero").dropDuplicates(["ability"])
    hits = damage.where(F.col("damage_amount").isNotNull())
    joined = hits.join(F.broadcast(catalog), on="ability", how="left")
    return joined.groupBy("hero").agg(
        F.count("*").alias("hits"),
        F.sum("damage_amount").cast("long").alias("total_damage"),
        F.countDistinct("attacker").alias("attackers"),
    )


def balance(damage: DataFrame) -> DataFrame:
    """Damage dealt, taken and their difference per player name."""
    hits = damage.where(F.col("damage_amount").isNotNull())
    sides = F.array(
        F.struct(F.col("attacker").alias("player"), F.col("damage_amount").alias("dealt"), F.lit(0).cast("long").alias("taken")),
        F.struct(F.col("target").alias("player"), F.lit(0).cast("long").alias("dealt"), F.col("damage_amount").alias("taken")),
    )
    rows = hits.select(F.explode(sides).alias("s")).where(F.col("s.player").isNotNull())
    summed = rows.groupBy(F.col("s.player").alias("player")).agg(
        F.sum("s.dealt").cast("long").alias("dealt"), F.sum("s.taken").cast("long").alias("taken")
    )
    return summed.withColumn("net", F.col("dealt") - F.col("taken"))
