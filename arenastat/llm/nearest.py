"""Nearest neighbours by inner product with vantage-point trees.

The table is dealt to shards, and each shard grows a tree: a node keeps one
vector, the vantage point, and splits the others by their distance to it. By the
triangle inequality a search can skip a side that is farther away than the worst
neighbour found so far.

Inner products obey no triangle inequality. So each vector x gets one more
coordinate, sqrt(m**2 - |x|**2) with m the greatest length, and a query gets 0.
The distances between them then order as the inner products do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 13
QUERY_ROWS = 1 << 12
LEAF_ROWS = 256


@dataclass
class _Node:
    """A vantage point with the near and the far half, or a leaf. Each half keeps its span of distances."""

    rows: np.ndarray
    point: int = -1
    halves: tuple = ()


def grow(points: np.ndarray, rows: np.ndarray, draw: np.random.Generator) -> _Node:
    """A balanced tree; halves are split by rank, so equal vectors need no special case."""
    if len(rows) <= LEAF_ROWS:
        return _Node(rows)
    point = int(rows[draw.integers(len(rows))])
    away = np.sqrt(np.maximum(((points[rows] - points[point]) ** 2).sum(axis=1), 0))
    order = np.argsort(away, kind="stable")
    middle = len(rows) // 2
    halves = tuple((grow(points, rows[part], draw), away[part].min(), away[part].max())
                   for part in (order[:middle], order[middle:]))
    return _Node(rows, point, halves)


class _Search:
    """The best ``k`` of one shard for a block of queries, which go down the tree together."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> None:
        self.vectors, self.ids, self.queries, self.own, self.k, self.factor = vectors, ids, queries, own, k, factor
        lengths = (vectors**2).sum(axis=1)
        self.longest = lengths.max()
        self.points = np.hstack([vectors, np.sqrt(np.maximum(self.longest - lengths, 0))[:, None]])
        self.padded = np.hstack([queries, np.zeros((len(queries), 1))])
        self.reach = (queries**2).sum(axis=1) + self.longest
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(grow(self.points, np.arange(len(vectors)), np.random.default_rng(0)), np.arange(len(queries)))

    def visit(self, node: _Node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if not node.halves:
            self.compare(node.rows, asking)
            return
        away = np.sqrt(np.maximum(((self.padded[asking] - self.points[node.point]) ** 2).sum(axis=1), 0))
        near = away <= (node.halves[0][2] + node.halves[1][1]) / 2
        for first in (True, False):  # each query takes its own side first, then the other if it may hold more
            for (half, low, high), mine in zip(node.halves, (near, ~near)):
                going = mine if first else ~mine
                if not first:
                    # The margin covers rounding, which is largest where distances are near 0.
                    worst = np.sqrt(np.maximum(self.reach[asking] - 2 * self.score[asking, -1], 0)) * self.factor
                    worst += 1e-6 * np.sqrt(self.reach[asking])
                    going = going & (away - high <= worst) & (low - away <= worst)
                self.visit(half, asking[going])

    def compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        # Summed coordinate by coordinate, so that equal vectors have equal scores wherever they are compared.
        scores = np.zeros((len(asking), len(rows)))
        for of_query, of_row in zip(self.queries[asking].T, self.vectors[rows].T):
            scores += np.multiply.outer(of_query, of_row)
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores = np.where(ids == self.own[asking, None], -np.inf, scores)
        scores, ids = np.hstack([self.score[asking], scores]), np.hstack([self.found[asking], ids])
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.score[asking], self.found[asking] = (np.take_along_axis(a, best, 1) for a in (scores, ids))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds, itself excluded.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score`` in double precision. ``factor`` scales the distance
    within which a branch is still searched: 1 gives exact results, less is
    faster and may miss some. Vectors that are null, empty, zero or hold null or
    non-finite values take no part, and neither do rows with a null id.
    All vectors must have the same length. Rows that repeat an id count once.

    A task searches one shard of ``SHARD_ROWS`` vectors for one block of
    ``QUERY_ROWS`` queries, so neither side has to fit anywhere as a whole.
    """
    value = F.col(vector_col).cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v"), is_query.alias("asks")).where(
        "id is not null").where(fine & F.exists("v", lambda x: x != 0)).dropDuplicates(["id"])
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asking // QUERY_ROWS))
    home, block = (F.pmod(F.xxhash64("id", F.lit(s)), F.lit(n)).cast("int") for s, n in ((1, shards), (2, blocks)))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tasks = usable.select("id", "v", F.lit(False).alias("asks"), home.alias("shard"), every(blocks).alias("block")).union(
        usable.where("asks").select("id", "v", "asks", every(shards).alias("shard"), block.alias("block")))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        flat = table["v"].combine_chunks().flatten().to_numpy()
        values = flat.reshape(len(ids), -1)
        order = np.argsort(ids[~asks])
        if asks.any() and not asks.all():
            done = _Search(values[~asks][order], ids[~asks][order], values[asks], ids[asks], k, factor)
            query = np.repeat(ids[asks], k)
            found, score = done.found.ravel(), done.score.ravel()
            real = np.isfinite(score)
            return pa.table({"query_id": query[real], "vec_id": found[real], "score": score[real]})
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    found = tasks.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
