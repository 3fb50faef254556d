"""Player jobs that tie the feeds to the roster.

Feeds carry names as the client sent them. The roster is matched by exact
name; a separate normalised form (NFC, trimmed, lower case) is only used to
point a variant spelling at the roster name it likely means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.functions.names import norm_name
from arenastat.functions.stats import kda_ratio
from arenastat.operators import damage as dmg
from arenastat.operators import kills as kl
from arenastat.operators import movement as mv
from arenastat.operators.scan import DEFAULT_TARGET_ROWS


def name_occurrences(kills: DataFrame, damage: DataFrame, movement: DataFrame) -> DataFrame:
    """Every non-null name occurrence across the three feeds, one row each, column ``name``."""
    kill_names = kills.select(
        F.explode(F.concat(F.array("killer", "victim"), F.coalesce("assistants", F.array().cast("array<string>")))).alias("name")
    )
    hit_names = damage.select(F.explode(F.array("attacker", "target")).alias("name"))
    moving = movement.select(F.col("player").alias("name"))
    return kill_names.unionByName(hit_names).unionByName(moving).where(F.col("name").isNotNull())


def unknown(kills: DataFrame, damage: DataFrame, movement: DataFrame, roster: DataFrame) -> DataFrame:
    """Names that match no roster player exactly, their occurrences and likely roster name.

    Occurrences are counted before anything is joined, so the hot names only
    reach the join as one row each.
    """
    counts = name_occurrences(kills, damage, movement).groupBy("name").agg(F.count("*").alias("occurrences"))
    players = roster.select(F.col("player").alias("name")).distinct()
    strangers = counts.join(players, on="name", how="left_anti")
    by_norm = (
        roster.select("player").distinct().withColumn("norm", norm_name("player"))
        .groupBy("norm").agg(F.count("*").alias("n"), F.min("player").alias("roster_match"))
        .where(F.col("n") == 1).drop("n")
    )
    return strangers.withColumn("norm", norm_name("name")).join(by_norm, on="norm", how="left").select(
        "name", "occurrences", "roster_match"
    )


def collisions(kills: DataFrame, damage: DataFrame, movement: DataFrame, roster: DataFrame) -> DataFrame:
    """Groups of distinct names that are equal once case, outer spaces and Unicode form are ignored."""
    feed_names = name_occurrences(kills, damage, movement).distinct().withColumn("in_roster", F.lit(0))
    roster_names = roster.select(F.col("player").alias("name")).distinct().withColumn("in_roster", F.lit(1))
    names = feed_names.unionByName(roster_names).groupBy("name").agg(F.max("in_roster").alias("in_roster"))
    grouped = names.withColumn("norm", norm_name("name")).groupBy("norm").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("in_roster").cast("long").alias("roster_names"),
        F.count("*").alias("n"),
    )
    return grouped.where(F.col("n") >= 2).select(F.col("norm").alias("norm_name"), "names", "roster_names")


def profile(roster: DataFrame, kills: DataFrame, damage: DataFrame, movement: DataFrame,
            target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """One row per roster player with all-time KDA, damage dealt and distance travelled.

    Each feed is aggregated to one row per name before the joins.
    """
    kda = kl.totals(kills)
    dealt = dmg.totals(damage).select(F.col("attacker").alias("player"), F.col("total_damage").alias("damage_dealt"))
    moved = mv.distance_total(movement, target_rows).select("player", "distance")
    joined = (
        roster.select("player", "player_id", "home_region", "flagged")
        .join(kda, on="player", how="left")
        .join(dealt, on="player", how="left")
        .join(moved, on="player", how="left")
    )
    return joined.select(
        "player", "player_id", "home_region", "flagged",
        F.coalesce("kills", F.lit(0)).cast("long").alias("kills"),
        F.coalesce("deaths", F.lit(0)).cast("long").alias("deaths"),
        F.coalesce("assists", F.lit(0)).cast("long").alias("assists"),
        F.coalesce("ratio", F.lit(0.0)).alias("ratio"),
        F.coalesce("damage_dealt", F.lit(0)).cast("long").alias("damage_dealt"),
        F.coalesce("distance", F.lit(0.0)).alias("distance"),
    )


def region_kda(roster: DataFrame, kills: DataFrame) -> DataFrame:
    """Kills, deaths, assists and ratio summed over each home region's roster players."""
    kda = kl.totals(kills)
    joined = roster.select("player", "home_region").join(kda, on="player", how="left")
    summed = joined.groupBy("home_region").agg(
        F.count("*").alias("players"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("long").alias("kills"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("deaths"),
        F.coalesce(F.sum("assists"), F.lit(0)).cast("long").alias("assists"),
    )
    return summed.withColumn("ratio", kda_ratio())


def hourly_activity(kills: DataFrame, damage: DataFrame, movement: DataFrame,
                    target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per player and UTC hour: kills, deaths, assists, hits, damage, positions and distance.

    Each feed is aggregated to one row per (hour, player) before the outer
    joins; distance is the path length within the hour (a step across the
    hour boundary counts in neither hour).
    """
    from arenastat.functions.timewin import hour_start

    kda = kl.hourly(kills).select("window_start", "player", "kills", "deaths", "assists")
    hits = dmg.counted(damage).groupBy(hour_start("ts").alias("window_start"), F.col("attacker").alias("player")).agg(
        F.count("*").alias("hits"), F.sum("damage_amount").cast("long").alias("damage")
    )
    moved = mv.tumbling(movement, length_s=3600, target_rows=target_rows)
    points = mv.positions(movement).groupBy(hour_start("ts").alias("window_start"), "player").agg(
        F.count("*").alias("positions")
    )
    paths = moved.select("window_start", "player", "distance").join(points, ["window_start", "player"], "inner")
    joined = kda.join(hits, ["window_start", "player"], "full").join(paths, ["window_start", "player"], "full")
    return joined.select(
        "window_start", "player",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["kills", "deaths", "assists", "hits", "damage", "positions"]],
        F.coalesce("distance", F.lit(0.0)).alias("distance"),
    )
