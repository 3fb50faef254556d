"""Ordered scans per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. One name (a shared default such as ``Guest``) can hold a third of
all rows, so the scans here split the ordered rows of a hot key into chunks:

1. aggregate each (key, chunk) to one row (partial aggregation, no skew);
2. scan those small per-chunk rows per key to get each chunk's carry-in;
3. join the carry onto the rows and finish with a window per (key, chunk).

The join and the final window share one hash partitioning on (key, chunk),
so the rows are shuffled once. Each hot key gets split points of its own, which
follow where its rows lie, so a key that is busy for a minute and one that is
busy all day both end up with chunks of about ``target_rows`` rows. Results are
exact for any chunks. When no key holds more than ``target_rows`` rows, every
key fits one task and a plain window per key runs instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.session import run_dir, write_table

# Rows of a hot key per chunk: big enough to amortise the extra
# per-chunk rows, small enough for one task's sort to stay in memory.
DEFAULT_TARGET_ROWS = 1 << 20

# The chunk of keys that need no splitting. Others have the number of a value in them, which is larger.
# It can be negated, as scans from last to first do.
WHOLE = 1 - (1 << 63)

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _cell(value: Column, low, width) -> Column:
    """Start of the cell that holds ``value``, for cells of ``width`` from ``low`` on."""
    return value - F.pmod(value - low, width)


def chunked(
    df: DataFrame, keys: list[str], value: Column, target_rows: int = DEFAULT_TARGET_ROWS
) -> tuple[DataFrame, Column | None]:
    """``df`` with a chunk per row, and the column that holds it; None if no key needs splitting.

    Chunks don't decrease along ``value``, an integer column without nulls. The
    span of each hot key is cut into equal cells, and a cell that still holds
    more than twice ``target_rows`` is cut again, from its own first to its own
    last value. So bursts get narrow cells and outliers (such as 1970 stamps)
    cost one more cut. Only rows with the same key and value can't be parted.

    Each cut counts the rows once. Its table has at most one row per
    ``target_rows`` rows; it is stored, so Spark knows its size and broadcasts
    it only while it is small.
    """
    chunk, folder = F.lit(WHOLE), run_dir(df.sparkSession, "chunks")
    if not keys:
        # One order over the whole feed would be one task, so it is always split.
        n, low, high = df.agg(F.count("*"), F.min(value), F.max(value)).first()
        if n:
            parts = max(math.ceil(n / target_rows), df.sparkSession.sparkContext.defaultParallelism)
            chunk = _cell(value, F.lit(low), F.lit((high - low) // parts + 1))
    at = [*keys, "_chunk"]
    rows = df.withColumn("_chunk", chunk)
    crowded, limit = rows.select(*at, value.alias("_value")), target_rows if keys else 2 * target_rows
    cuts = 0
    while True:
        cells = crowded.groupBy(*at).agg(
            F.count("*").alias("_n"), F.min("_value").alias("_low"), F.max("_value").alias("_high")
        ).where((F.col("_n") > limit) & (F.col("_high") > F.col("_low"))).persist()
        width = F.floor((F.col("_high") - F.col("_low")) / F.ceil(F.col("_n") / F.lit(target_rows))) + 1
        try:
            if cells.isEmpty():
                return (rows, F.col("_chunk")) if cuts or not keys else (df, None)
            stored = write_table(cells.select(*at, "_low", width.alias("_width")), f"{folder}/{cuts}")
        finally:
            cells.unpersist()
        cells = stored
        crowded = crowded.join(cells, at).select(*keys, _cell(F.col("_value"), F.col("_low"), F.col("_width")).alias("_chunk"), "_value")
        rows = rows.join(cells, at, "left").select(
            *df.columns, F.coalesce(_cell(value, F.col("_low"), F.col("_width")), "_chunk").alias("_chunk"))
        cuts, limit = cuts + 1, 2 * target_rows


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column | None,
    specs: list[tuple[str, Column, str]],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``specs`` holds (output name, value, "sum" | "max" | "min"). With
    ``inclusive`` the current row counts; otherwise only earlier rows do (null
    before the first). ``chunk`` must not decrease along ``order`` within a
    key; None means no key needs splitting, and one window per key runs.
    Key columns must be non-null.
    """
    if chunk is None:
        whole = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return df.select(*df.columns, *[_AGG[how](value).over(whole).alias(name) for name, value, how in specs])
    d = df.withColumn("_chunk", chunk)
    per_chunk = d.groupBy(*keys, "_chunk").agg(
        *[_AGG[how](value).alias(f"_c_{name}") for name, value, how in specs]
    )
    earlier_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = per_chunk.select(
        *keys, "_chunk",
        *[_AGG[how](f"_c_{name}").over(earlier_chunks).alias(f"_o_{name}") for name, _, how in specs],
    )
    joined = d.join(carries, on=[*keys, "_chunk"], how="inner")
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    with_local = joined.select(
        "*", *[_AGG[how](value).over(local).alias(f"_l_{name}") for name, value, how in specs]
    )
    outputs = []
    for name, _, how in specs:
        here, carry = F.col(f"_l_{name}"), F.col(f"_o_{name}")
        if how == "sum":
            combined = F.when(here.isNull() & carry.isNull(), F.lit(None)).otherwise(
                F.coalesce(carry, F.lit(0)) + F.coalesce(here, F.lit(0))
            )
        elif how == "max":
            combined = F.greatest(carry, here)
        else:
            combined = F.least(carry, here)
        outputs.append(combined.alias(name))
    return with_local.select(*[c for c in df.columns], *outputs)


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column | None,
    cols: list[str],
    name: str = "prev",
) -> DataFrame:
    """Add ``name``: a struct of ``cols`` from the previous row of the same key, null for the first.

    Rows are ordered by ``order``; ``chunk`` must not decrease along it. The
    first row of a chunk takes the last row of the key's previous non-empty
    chunk; None means no key needs splitting, and one window per key runs.
    """
    point = F.struct(*[F.col(c) for c in cols])
    if chunk is None:
        whole = Window.partitionBy(*keys).orderBy(*order)
        return df.select(*df.columns, F.lag(point).over(whole).alias(name))
    d = df.withColumn("_chunk", chunk)
    # Only keys that were split carry a row from chunk to chunk. The aggregate sorts its rows, so the others stay out of it.
    tails = d.where(F.col("_chunk") != WHOLE).groupBy(*keys, "_chunk").agg(
        F.max_by(point, F.struct(*[F.col(c) for c in order])).alias("_tail")
    )
    carries = tails.select(
        *keys, "_chunk",
        F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry"),
    )
    joined = d.join(carries, on=[*keys, "_chunk"], how="left")
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    prev = F.coalesce(F.lag(point).over(local), F.col("_carry"))
    return joined.select(*[c for c in df.columns], prev.alias(name))


def dense_index(df: DataFrame, order: list, name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the whole table.

    ``order`` must be unique per row. The rows are range-partitioned on
    ``order`` (sampled boundaries, so no partition holds more than its share),
    sorted and numbered within each partition, and shifted by the row counts
    of earlier partitions; that offset table has one row per partition, so
    broadcasting it is bounded by the partition count.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33) + 1)
    )
    # Boundaries are sampled anew whenever the plan runs, so the numbered rows are stored once.
    ranged = write_table(ranged, run_dir(df.sparkSession, "dense_index"))
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = ranged.join(F.broadcast(offsets), on="_part")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))
