"""Mix sources to target weights by systematic sampling.

Each document of a source has an expected number of copies. Their running sum,
shifted by one random offset, crosses an integer once per copy to take. So the
copies of a source differ from their expectation by less than one document,
and those of a document by less than one copy.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenastat.llm.text import n_words

# Expected copies are whole multiples of 1 / UNIT, so sums don't depend on the order of addition.
UNIT = 1 << 32
# Documents of a source are dealt to this many stretches within each band of similar sizes.
STRETCHES = 64
_RATES = pa.schema({
    "_at": pa.int32(), "_source": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "_rate": pa.int64()})


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, none above ``most`` times its size.

    What a source can't take is shared among the others by weight, until none
    is above its limit. If all are at their limit, the rest is dropped.
    """
    targets, open_ = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    left = float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (words) and ``copies``.

    ``weigh`` gives the weight of each source, from a list of the sources in
    code-point order, null last. The mix has ``share`` times all words, and no
    document is taken more than ``most`` times (rounded up). Null sources form
    a source of their own; a null text has size 0. Columns with the new names
    are replaced. The driver holds one row per source.

    Documents of similar size stand together in the running sum, which keeps
    the words taken near their target too. Each band of sizes is cut into
    stretches by a hash, and only the sums of stretches are added up per
    source, so a source that holds most rows is spread over many tasks.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", n_words(F.col(text_col)))
    found = docs.groupBy(source_col).agg(F.sum("size").alias("size")).collect()
    found = sorted(((r[0], r[1]) for r in found), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in found]
    targets = share_out(sizes, weigh([s for s, _ in found]), share * sum(sizes), most)
    # A plain list would pass through Python workers, which then stay and hold memory.
    rates = spark.createDataFrame(pa.Table.from_pylist(
        [{"_at": i, "_source": s, "source_size": n, "target": t, "_rate": round(t / n * UNIT) if n else 0}
         for i, ((s, n), t) in enumerate(zip(found, targets))], _RATES))
    rated = docs.join(F.broadcast(rates), F.col(source_col).eqNullSafe(F.col("_source"))).withColumns({
        "_hash": F.xxhash64(F.lit(seed), F.col(id_col)),
        "_band": F.floor(4 * F.log2(F.col("size") + 1)).cast("int"),
    }).withColumn("_stretch", F.floor(F.col("_hash") / F.lit(2**64 // STRETCHES)).cast("int"))
    keys = ["_at", "_band", "_stretch"]
    sums = rated.groupBy(*keys).agg(F.pmod(F.sum("_rate"), F.lit(UNIT)).alias("_sum"))
    offset = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_at")), F.lit(UNIT))
    earlier = Window.partitionBy("_at").orderBy("_band", "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *keys, F.pmod(F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) + offset, F.lit(UNIT)).alias("_start"))
    # One hash partitioning serves the join and the running sum.
    own = Window.partitionBy(*keys).orderBy("_hash", id_col).rowsBetween(Window.unboundedPreceding, 0)
    summed = rated.join(starts, keys).withColumn("_upto", F.col("_start") + F.sum("_rate").over(own))
    crossed = F.shiftright("_upto", 32) - F.shiftright(F.col("_upto") - F.col("_rate"), 32)
    return summed.select(*docs.columns, "source_size", "target", crossed.cast("long").alias("copies"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy taken; documents without copies are left out."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop("_copy")
