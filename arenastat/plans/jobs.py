"""Batch jobs over a folder of telemetry tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas and returns its result as a DataFrame. Jobs whose result is
a stored table write it below the session's shared folder and return the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenastat.operators import damage as dmg
from arenastat.operators import kills as kl
from arenastat.operators import matches as mt
from arenastat.operators import movement as mv
from arenastat.operators import players as pl
from arenastat.operators import quality as qa
from arenastat.operators import render
from arenastat.operators.corrections import board_corrections
from arenastat.session import run_dir, write_table
from arenastat.sources import feeds

# --- kills -------------------------------------------------------------------


def kill_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.fanout(feeds.kills(spark, tables_dir))


def kda_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.totals(feeds.kills(spark, tables_dir))


def kda_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running snapshots, written as a table."""
    snapshots = kl.running(feeds.kills(spark, tables_dir))
    return write_table(snapshots, run_dir(spark, "kda_running"))


def kda_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.hourly(feeds.kills(spark, tables_dir))


def kda_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.leaderboard(feeds.kills(spark, tables_dir))


def kill_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.matrix(feeds.kills(spark, tables_dir))


def nemesis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.nemesis(feeds.kills(spark, tables_dir))


def assist_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.assist_pairs(feeds.kills(spark, tables_dir))


def kill_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.streaks(feeds.kills(spark, tables_dir))


def multi_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.multi_kills(feeds.kills(spark, tables_dir))


# --- damage ------------------------------------------------------------------


def damage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.totals(feeds.damage(spark, tables_dir))


def damage_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.top_n(feeds.damage(spark, tables_dir))


def damage_sliding_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.sliding_totals(feeds.damage(spark, tables_dir))


def damage_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three per sliding window, written as a table."""
    board = dmg.leaderboard(feeds.damage(spark, tables_dir))
    return write_table(board, run_dir(spark, "damage_leaderboard"))


def damage_board_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the live leaderboards that late hits made wrong, with what they should be."""
    return board_corrections(feeds.damage(spark, tables_dir))


def damage_leader_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.leader_split(dmg.leaderboard(feeds.damage(spark, tables_dir)))


def damage_board_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.split_and_merge(feeds.damage(spark, tables_dir))


def window_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.aligned_totals(feeds.damage(spark, tables_dir))


def damage_by_ability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.by_ability(feeds.damage(spark, tables_dir))


def damage_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.taken(feeds.damage(spark, tables_dir))


def damage_per_hero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.per_hero(feeds.damage(spark, tables_dir), feeds.abilities(spark, tables_dir))


def player_damage_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dmg.balance(feeds.damage(spark, tables_dir))


# --- movement ----------------------------------------------------------------


def movement_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.steps(feeds.movement(spark, tables_dir))


def distance_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.distance_total(feeds.movement(spark, tables_dir))


def last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.last_position(feeds.movement(spark, tables_dir))


def distance_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.split_and_merge(feeds.movement(spark, tables_dir))


def distance_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path length per player and 20 s window, written as a table."""
    paths = mv.tumbling(feeds.movement(spark, tables_dir))
    return write_table(paths, run_dir(spark, "distance_tumbling"))


def movement_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.speed(feeds.movement(spark, tables_dir))


def position_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.heatmap(feeds.movement(spark, tables_dir))


def movement_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.sessions(feeds.movement(spark, tables_dir))


def concurrent_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.concurrent(feeds.movement(spark, tables_dir))


def teleport_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.teleports(feeds.movement(spark, tables_dir))


def movement_out_of_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.out_of_map(feeds.movement(spark, tables_dir))


# --- lines -------------------------------------------------------------------


def kda_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.kda_lines(kl.running(feeds.kills(spark, tables_dir)))


def damage_board_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.board_lines(dmg.leaderboard(feeds.damage(spark, tables_dir)))


def distance_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.distance_lines(mv.tumbling(feeds.movement(spark, tables_dir)))


def kill_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.kill_log(feeds.kills(spark, tables_dir))


def damage_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.damage_log(feeds.damage(spark, tables_dir))


def movement_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.movement_log(feeds.movement(spark, tables_dir))


# --- players -----------------------------------------------------------------


def _all_feeds(spark, tables_dir):
    return feeds.kills(spark, tables_dir), feeds.damage(spark, tables_dir), feeds.movement(spark, tables_dir)


def unknown_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.unknown(*_all_feeds(spark, tables_dir), feeds.roster(spark, tables_dir))


def player_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.collisions(*_all_feeds(spark, tables_dir), feeds.roster(spark, tables_dir))


def player_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.profile(feeds.roster(spark, tables_dir), *_all_feeds(spark, tables_dir))


def region_kda(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.region_kda(feeds.roster(spark, tables_dir), feeds.kills(spark, tables_dir))


# --- quality -----------------------------------------------------------------


def kill_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.first_delivery(feeds.kills(spark, tables_dir), qa.KILL_CONTENT)


def damage_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.first_delivery(feeds.damage(spark, tables_dir), qa.DAMAGE_CONTENT)


def movement_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.first_delivery(feeds.movement(spark, tables_dir), qa.MOVEMENT_CONTENT)


def damage_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.damage_late(feeds.damage(spark, tables_dir))


def movement_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.movement_late(feeds.movement(spark, tables_dir))


def feed_lateness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    k, d, m = _all_feeds(spark, tables_dir)
    return qa.lateness_summary({
        "kills": (k, qa.KILL_CONTENT),
        "damage": (d, qa.DAMAGE_CONTENT),
        "movement": (m, qa.MOVEMENT_CONTENT),
    })


def kill_feed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.kill_anomalies(feeds.kills(spark, tables_dir))


def damage_feed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.damage_anomalies(feeds.damage(spark, tables_dir), feeds.abilities(spark, tables_dir))


# --- drop folder -------------------------------------------------------------


def ingest_drop_folder(lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Classify the drop folder once and write the typed tables and the quarantine.

    The classified lines are written first, partitioned by outcome, so the
    JSON is parsed once; each output then reads only its own partition.
    Returns the four stored tables read back, by name.
    """
    from pyspark.sql import functions as F

    from arenastat.sources import drop_folder as dropf

    spark = lines.sparkSession
    classified = dropf.classify(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.col("feed")).otherwise(F.lit("quarantine"))
    )
    staged = write_table(classified, f"{out_dir}/classified", partition_by=["outcome"])
    tables = {}
    for feed in dropf.FEED_FIELDS:
        tables[feed] = write_table(dropf.parsed(staged.where(F.col("outcome") == feed), feed), f"{out_dir}/{feed}")
    tables["quarantine"] = write_table(dropf.quarantine(staged.where(F.col("outcome") == "quarantine")),
                                       f"{out_dir}/quarantine")
    return tables


def _drop_folder(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return ingest_drop_folder(feeds.ingest_lines(spark, tables_dir), run_dir(spark, "drop_folder"))


def ingest_kills_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drop_folder(spark, tables_dir)["kills"]


def ingest_damage_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drop_folder(spark, tables_dir)["damage"]


def ingest_movement_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drop_folder(spark, tables_dir)["movement"]


def ingest_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drop_folder(spark, tables_dir)["quarantine"]


# --- sketches, graph and learned jobs ---------------------------------------


def approx_concurrent_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arenastat.operators import sketches
    return sketches.concurrent_estimate(feeds.movement(spark, tables_dir))


def approx_damage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arenastat.operators import sketches
    return sketches.damage_quantiles(feeds.damage(spark, tables_dir))


def approx_heavy_attackers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arenastat.operators import sketches
    return sketches.heavy_attackers(feeds.damage(spark, tables_dir))


def kill_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arenastat.operators import graph
    return graph.rank(feeds.kills(spark, tables_dir))


def movement_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arenastat.operators import learned
    return learned.hotspots(feeds.movement(spark, tables_dir))


def cheat_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arenastat.operators import learned
    features = learned.player_features(
        feeds.roster(spark, tables_dir), feeds.kills(spark, tables_dir), feeds.damage(spark, tables_dir),
        feeds.movement(spark, tables_dir), feeds.abilities(spark, tables_dir),
    )
    return learned.cheat_score(features)


def movement_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arenastat.operators import learned
    return learned.movement_anomalies(feeds.movement(spark, tables_dir))


# --- further jobs --------------------------------------------------------------


def revenge_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.revenge_kills(feeds.kills(spark, tables_dir))


def player_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.hourly_activity(*_all_feeds(spark, tables_dir))


def kill_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl.trades(feeds.kills(spark, tables_dir))


def player_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arenastat.operators import ratings
    return ratings.strengths(feeds.kills(spark, tables_dir))


# --- matches -----------------------------------------------------------------


def match_scoreboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.scoreboards(
        feeds.read_table(spark, tables_dir, "match_players"),
        feeds.kills(spark, tables_dir), feeds.read_table(spark, tables_dir, "kill_matches"),
        feeds.damage(spark, tables_dir), feeds.read_table(spark, tables_dir, "damage_matches"))


def hero_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.hero_win_rates(
        feeds.abilities(spark, tables_dir), feeds.read_table(spark, tables_dir, "match_players"),
        feeds.kills(spark, tables_dir), feeds.read_table(spark, tables_dir, "kill_matches"))


def death_recap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.death_recap(
        feeds.kills(spark, tables_dir), feeds.read_table(spark, tables_dir, "kill_matches"),
        feeds.damage(spark, tables_dir), feeds.read_table(spark, tables_dir, "damage_matches"))


def kill_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.kill_positions(
        feeds.kills(spark, tables_dir), feeds.read_table(spark, tables_dir, "kill_matches"),
        feeds.movement(spark, tables_dir), feeds.read_table(spark, tables_dir, "movement_matches"))


def teaming_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.teaming_pairs(
        feeds.movement(spark, tables_dir), feeds.read_table(spark, tables_dir, "movement_matches"),
        feeds.damage(spark, tables_dir), feeds.read_table(spark, tables_dir, "damage_matches"))


def match_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.highlights(feeds.kills(spark, tables_dir), feeds.read_table(spark, tables_dir, "kill_matches"))
