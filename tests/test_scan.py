"""Chunked ordered scans give the same answer however a hot key is split."""

import pytest
from pyspark.sql import functions as F

from arenastat.operators import kills as kl
from arenastat.operators import movement as mv
from arenastat.operators import quality as qa
from arenastat.operators.scan import chunked, dense_index
from arenastat.sources import feeds
from compare import rows_of_spark, _sort_key, close


def same(a, b):
    x = sorted(rows_of_spark(a), key=_sort_key)
    y = sorted(rows_of_spark(b), key=_sort_key)
    assert len(x) == len(y)
    assert all(close(p, q) for p, q in zip(x, y))


@pytest.mark.parametrize("target", [7, 300])
def test_running_kda_splits_hot_players(spark, sf001, target):
    kills = feeds.kills(spark, sf001)
    same(kl.running(kills, target_rows=target), kl.running(kills))
    same(kl.streaks(kills, target_rows=target), kl.streaks(kills))


@pytest.mark.parametrize("target", [11, 2000])
def test_steps_and_sessions_split_hot_players(spark, sf001, target):
    movement = feeds.movement(spark, sf001)
    same(mv.steps(movement, target_rows=target), mv.steps(movement))
    same(mv.sessions(movement, target_rows=target), mv.sessions(movement))
    same(mv.tumbling(movement, target_rows=target), mv.tumbling(movement))


def test_speeds_of_split_players_with_repeated_incomplete_and_nameless_points(spark):
    points = spark.range(60).select(
        "id", F.timestamp_seconds(F.col("id") * 3 + 1_767_225_600).alias("ts"), F.lit("Guest").alias("player"),
        F.when(F.col("id") % 10 != 3, F.col("id") * F.col("id") % 11).cast("double").alias("x"), F.lit(1.0).alias("y"),
    ).withColumnRenamed("id", "seq")
    movement = points.union(points.where("seq % 4 = 0")).union(
        points.where("seq < 3").withColumn("ts", F.lit(None).cast("timestamp"))).union(
        points.where("seq % 9 = 0").withColumn("player", F.lit(None).cast("string")))
    same(mv.speed(movement, target_rows=7), mv.speed(movement))
    assert mv.speed(movement.where("seq < 0"), target_rows=7).count() == 0


def test_clocks_split_by_seq(spark, sf001):
    damage = feeds.damage(spark, sf001)
    movement = feeds.movement(spark, sf001)
    same(qa.damage_late(damage, target_rows=5), qa.damage_late(damage))
    same(qa.movement_late(movement, target_rows=50), qa.movement_late(movement))


def test_each_hot_key_gets_even_chunks(spark):
    # One player is steady, one has all but a few rows in a burst, and both have a stamp from 1970.
    steady = spark.range(20_000).select(F.lit("steady").alias("player"), (F.col("id") * 1_000_000 + 10**15).alias("at"))
    burst = spark.range(20_000).select(
        F.lit("burst").alias("player"), (F.col("id") * F.when(F.col("id") < 19_900, 3).otherwise(10**9) + 10**15).alias("at"))
    old = spark.createDataFrame([("steady", 0), ("burst", 0), ("calm", 5)], "player string, at long")
    rows, chunk = chunked(steady.union(burst).union(old), ["player"], F.col("at"), 500)
    sizes = rows.groupBy("player", chunk.alias("chunk")).agg(F.count("*").alias("n"), F.min("at").alias("low"), F.max("at").alias("high"))
    found = sorted(sizes.collect(), key=lambda r: (r.player, r.chunk))
    assert sum(r.n for r in found) == 40_003 and max(r.n for r in found) <= 1000
    assert len(found) < 200
    assert all(a.high < b.low for a, b in zip(found, found[1:]) if a.player == b.player)


def test_rows_that_cannot_be_parted_stay_together(spark):
    rows, chunk = chunked(spark.range(100).select(F.lit("a").alias("k"), F.lit(7).cast("long").alias("at")), ["k"], F.col("at"), 10)
    assert chunk is None and rows.columns == ["k", "at"]
    for n in (0, 100):
        rows, chunk = chunked(spark.range(n), [], F.col("id"), 10)
        assert rows.groupBy(chunk).count().where("count > 20").count() == 0 and rows.count() == n


def test_dense_index_numbers_rows_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    got = dense_index(df, [F.col("v")], "i", partitions=4).collect()
    assert sorted((r.v, r.i) for r in got) == [(v, v + 1) for v in range(1000)]


def test_trades_split_hot_players(spark, sf001):
    kills = feeds.kills(spark, sf001)
    same(kl.trades(kills, target_rows=9), kl.trades(kills))
