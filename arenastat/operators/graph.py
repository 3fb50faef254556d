"""Kill-graph rank: the stationary score of a random walk where each death passes credit to the killer.

Nodes are the names in kills with two different, present participants; an
edge runs from victim to killer, weighted by how often that kill happened.
With damping d, every node gets (1 - d) / N, plus d times the score flowing
in along its edges (split by out-weight), plus d times an equal share of the
score of nodes that never died. Power iteration converges geometrically at
rate d; each step is a join and an aggregation, so the graph never has to fit
in one task, and each step's scores are stored as a table, cutting the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.session import run_dir, shuffle_partitions, write_table

DAMPING = 0.85
TOLERANCE = 1e-11
CHECK_EVERY = 10
EDGES_PER_PARTITION = 1_000_000


def kill_graph(kills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): names, and victim-to-killer edges with the share of the victim's out-weight."""
    fights = kills.where(F.col("killer").isNotNull() & F.col("victim").isNotNull() & (F.col("killer") != F.col("victim")))
    weights = fights.groupBy(F.col("victim").alias("src"), F.col("killer").alias("dst")).agg(F.count("*").alias("w"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    nodes = fights.select(F.explode(F.array("killer", "victim")).alias("player")).distinct()
    return nodes, edges


def rank(kills: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Score per player: the unique stationary vector summing to 1.

    After t steps the scores are off by at most 2 * damping**t in total, so
    the step that reaches the tolerance is known beforehand.

    Each step's scores are written as a table below the shared folder and
    read back, which cuts the lineage and computes each step once.
    """
    spark = kills.sparkSession
    work = run_dir(spark, "kill_graph_rank")
    nodes, edges = kill_graph(kills)
    edges = write_table(edges, f"{work}/edges")
    # About a million edges per partition, and at least one partition per core.
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(edges.count() / EDGES_PER_PARTITION))
    with shuffle_partitions(spark, parts):
        return _iterate(spark, work, nodes, edges, damping, tolerance)


def _iterate(spark, work: str, nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    senders = edges.select(F.col("src").alias("player")).distinct().withColumn("sends", F.lit(True))
    scores = write_table(
        nodes.join(senders, "player", "left").select("player", F.coalesce("sends", F.lit(False)).alias("sends")),
        f"{work}/nodes",
    )
    n = scores.count()
    if n == 0:
        return scores.select("player", F.lit(0.0).alias("score"))
    scores = write_table(scores.withColumn("score", F.lit(1.0 / n)), f"{work}/step=0")
    previous = scores
    for step in range(1, math.ceil(math.log(tolerance / 2, damping)) + 1):
        dangling = scores.where(~F.col("sends")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        flow = edges.join(scores.select(F.col("player").alias("src"), "score"), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow")
        )
        updated = scores.select("player", "sends").join(
            flow.withColumnRenamed("dst", "player"), "player", "left"
        ).select(
            "player", "sends",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("score"),
        )
        scores = write_table(updated, f"{work}/step={step}")
        if step % CHECK_EVERY == 0:
            change = scores.join(previous.select("player", F.col("score").alias("old")), "player").agg(
                F.sum(F.abs(F.col("score") - F.col("old")))
            ).first()[0]
            if change < tolerance:
                break
            previous = scores
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("player", (F.col("score") / F.lit(total)).alias("score"))
