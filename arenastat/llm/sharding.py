"""A uniform shuffle of documents into shards whose row counts differ by at most one.

The rows start in parts dealt by a hash. How many rows each part sends to each
shard block is drawn first: the counts of a uniformly random permutation follow
a multivariate hypergeometric law, so drawing this communication matrix and
then permuting inside parts and inside blocks gives every order the same
chance. No step sorts or numbers the whole table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one block of a shard, and about of one part; both are sorted within a task.
BLOCK_ROWS = 1 << 16
# Blocks grow instead of becoming more than this, which bounds the matrix on the driver.
MOST_BLOCKS = 2048
LEAST_PARTS = 96


def communication_matrix(sent: list[int], received: list[int], seed: int) -> np.ndarray:
    """How many rows each part sends to each block, drawn with exact row and column sums.

    Part by part, its rows are drawn without replacement from the places that
    are left in the blocks.
    """
    draw = np.random.Generator(np.random.PCG64(seed))
    left = np.array(received, np.int64)
    out = np.zeros((len(sent), len(received)), np.int64)
    for part, n in enumerate(sent):
        rest = int(left.sum())
        for block, places in enumerate(left):  # one hypergeometric marginal after another
            if n == 0:
                break
            rest -= int(places)
            out[part, block] = _hypergeometric(draw, int(places), rest, n)
            n -= int(out[part, block])
        left -= out[part]
    return out


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """One hypergeometric draw of any size."""
    low, high = max(0, n - bad), min(good, n)
    if low == high:
        return low
    if max(good, bad) < 10**9:
        return int(draw.hypergeometric(good, bad, n))
    # Above numpy's range: invert the exact law, whose probabilities follow from each other. Outcomes more than
    # 12 standard deviations off have less weight than the last bit of a uniform number.
    total = good + bad
    middle = min(high, max(low, (good + 1) * (n + 1) // (total + 2)))
    spread = (n * (good / total) * (bad / total) * ((total - n) / (total - 1))) ** 0.5
    first, last = max(low, middle - int(12 * spread) - 12), min(high, middle + int(12 * spread) + 12)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(good - k) + np.log(n - k) - np.log(k + 1) - np.log(float(bad - n) + k + 1)
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    upto = np.cumsum(np.exp(weights - weights.max()))
    return first + int(np.searchsorted(upto, draw.random() * upto[-1], side="right"))


def shuffle_into_shards(docs: DataFrame, id_col: str = "doc_id", shards: int = 24, seed: int = 0, parts: int = LEAST_PARTS) -> DataFrame:
    """``docs`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Whole rows move, and every column is kept; columns named shard or slot are
    replaced. Null ids, null texts and repeated rows are ordinary rows. With
    fewer rows than shards, the last shards are empty. The same rows and seed
    give the same result; only rows that are equal throughout may swap places.

    There are at least ``parts`` parts. The driver holds one count per part and
    the drawn matrix of parts by blocks, about ``MOST_BLOCKS`` squared at most.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    row = [F.col(c) for c, kind in docs.dtypes if "map" not in kind and "variant" not in kind]
    rows = docs.count()
    block_rows = max(BLOCK_ROWS, -(-rows // MOST_BLOCKS))
    parts = max(parts, -(-rows // block_rows))
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    part = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(parts)).cast("int")
    counts = {r["p"]: r["n"] for r in docs.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect()}
    sent = [counts.get(p, 0) for p in range(parts)]
    total = sum(sent)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    blocks = [(s, b, n // per + (b < n % per)) for s, n in enumerate(sizes) for per in [max(1, -(-n // block_rows))]
              for b in range(per)]
    matrix = communication_matrix(sent, [n for _, _, n in blocks], seed)
    upto = np.cumsum(matrix, axis=1)
    base, before = [], {}
    for s, _, n in blocks:
        base.append(before.get(s, 0))
        before[s] = base[-1] + n
    routes = spark.createDataFrame([(p, upto[p].tolist()) for p in range(parts)], "_part int, _upto array<long>")
    homes = spark.createDataFrame([(i, s, base[i]) for i, (s, _, _) in enumerate(blocks)], "_block int, shard int, _base long")

    # Permute inside each part, then deal its rows to the blocks by the drawn counts.
    local = Window.partitionBy("_part").orderBy("_place", "_tie")
    ranked = docs.select("*", part.alias("_part"), place.alias("_place"), F.xxhash64(*row).alias("_tie")).withColumn(
        "_rank", F.row_number().over(local) - 1)
    dealt = ranked.join(F.broadcast(routes), "_part").withColumn(
        "_block", F.size(F.filter("_upto", lambda n: n <= F.col("_rank"))))
    # The rows that meet in a block are permuted once more.
    again = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed + 2), F.col("_place"), F.col("_tie")), "_part", "_rank")
    placed = dealt.withColumn("_at", F.row_number().over(again) - 1).join(F.broadcast(homes), "_block")
    return placed.select(*docs.columns, "shard", (F.col("_base") + F.col("_at")).cast("long").alias("slot"))
