"""Sets of hashes as bitmaps of a fixed size, to leave out rows before they are shuffled.

A bitmap never misses a member. It may let others through, more of them the
fuller it is, so what passes has to be decided exactly later.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def marks(rows: DataFrame, value: str | Column, bits: int = BITS) -> Broadcast:
    """The bitmap of ``value``, a well-mixed long; ``2 ** bits`` bits, whatever the number of rows."""
    held = rows.select((F.col(value) if isinstance(value, str) else value).alias("v"))
    cells = held.groupBy(F.shiftright(F.col("v").bitwiseAND((1 << bits) - 1), 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(v & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(out)


def marked(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which of ``values`` (unsigned) may be in the bitmap."""
    slot = values & np.uint64(64 * len(held) - 1)
    return (held[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
