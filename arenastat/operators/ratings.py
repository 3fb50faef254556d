"""Player strengths from who killed whom, by the Bradley-Terry model.

The odds that one player kills another, when one of them dies by the other, are
the ratio of their strengths. The most likely strengths are found by repeated
distributed passes over (pair, count) rows, which are far fewer than kills.
Every player also has one imagined win and loss against a player of strength
1. This keeps players with few fights near the middle, and all ratings finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.session import run_dir, write_table

MIDDLE = 1500.0
TOLERANCE = 0.01
PRIOR = 1.0


def strengths(kills: DataFrame, prior: float = PRIOR, tolerance: float = TOLERANCE) -> DataFrame:
    """``player``, ``rating``, ``kills`` and ``deaths`` of everyone in a kill between two different players.

    A rating is 1500 + 400 * log10(strength), so 400 points are ten to one.
    Passes run until no rating moves by ``tolerance`` points. The time and order
    of kills don't matter; re-deliveries count.
    """
    spark = kills.sparkSession
    work = run_dir(spark, "player_strengths")
    wins = kills.where("killer <> victim").groupBy("killer", "victim").agg(F.count("*").alias("n"))
    sides = F.explode(F.array(
        F.struct(F.col("killer").alias("player"), F.col("victim").alias("other"), F.col("n").alias("won"), F.lit(0).cast("long").alias("lost")),
        F.struct(F.col("victim").alias("player"), F.col("killer").alias("other"), F.lit(0).cast("long").alias("won"), F.col("n").alias("lost"))))
    pairs = write_table(
        wins.select(sides.alias("s")).select("s.*").groupBy("player", "other").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost")),
        f"{work}/pairs")
    now = write_table(
        pairs.groupBy("player").agg(F.sum("won").alias("kills"), F.sum("lost").alias("deaths")).withColumn("strength", F.lit(1.0)),
        f"{work}/step=0")
    step, moved = 0, float("inf")
    while moved > tolerance:
        step += 1
        fights = pairs.join(now.select("player", F.col("strength").alias("own")), "player").join(
            now.select(F.col("player").alias("other"), F.col("strength").alias("theirs")), "other")
        met = fights.groupBy("player").agg(F.sum((F.col("won") + F.col("lost")) / (F.col("own") + F.col("theirs"))).alias("met"))
        new = (F.col("kills") + prior) / (F.col("met") + 2 * prior / (F.col("strength") + 1))
        stepped = write_table(now.join(met, "player").select(
            "player", "kills", "deaths", new.alias("strength"), F.abs(400 * F.log10(new / F.col("strength"))).alias("moved")), f"{work}/step={step}")
        moved = stepped.agg(F.max("moved")).first()[0] or 0.0
        now = stepped.drop("moved")
    return now.select("player", (MIDDLE + 400 * F.log10("strength")).alias("rating"), "kills", "deaths")
