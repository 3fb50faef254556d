"""Connected components of a link table, computed by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.session import run_dir, write_table


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the smallest node around it.

    The neighbour minimum is a partial aggregate, and the join that follows is
    one that adaptive execution can split, so a node with very many links
    doesn't hold up one task.
    """
    both = edges.union(edges.select("v", "u")) if large else edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every linked node but the roots.

    ``edges`` has two long columns, one row per link in either direction; nulls
    and self-links are ignored. Each round alternates the large-star and
    small-star steps of Kiveris et al. (2014) and stores its links in the shared
    folder, which cuts the lineage. The rounds end when the links no longer
    change; their number grows with the logarithm of the longest chain.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    u, v = edges.columns
    links = write_table(edges.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u <> v").distinct(), f"{folder}/0")
    before, step = _state(links), 0
    while before[0]:
        step += 1
        links = write_table(_star(_star(links, large=True), large=False), f"{folder}/{step}")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
