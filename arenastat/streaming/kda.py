"""Running KDA over the kill stream.

Every kill becomes its stat deltas, and each delta emits that player's
counters right after it, in (seq, pos) order within a micro-batch. The result
equals the batch job when micro-batches arrive in seq order, as landed files
do. The state is each player's totals, which enter the next micro-batch's scan
as one more delta before all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.operators.kills import fanout, snapshots
from arenastat.operators.scan import DEFAULT_TARGET_ROWS
from arenastat.streaming.steps import BEFORE_ALL, Steps, Tables

SNAPSHOTS = T.StructType().add("seq", "long").add("pos", "integer").add("player", "string").add(
    "kills", "long").add("deaths", "long").add("assists", "long").add("ratio", "double")
TOTALS = T.StructType().add("player", "string").add("kills", "long").add("deaths", "long").add("assists", "long")


def running(folder: str, target_rows: int = DEFAULT_TARGET_ROWS) -> Steps:
    """Snapshots of a kill stream, published below ``folder``."""
    def advance(kills: DataFrame, state: Tables) -> Tables:
        carried = state["totals"].select(F.lit(BEFORE_ALL).alias("seq"), F.lit(-1).alias("pos"), *TOTALS.names)
        deltas = carried.unionByName(fanout(kills))
        totals = deltas.groupBy("player").agg(*[F.sum(c).alias(c) for c in TOTALS.names[1:]])
        return {"rows": snapshots(deltas, target_rows).where("pos >= 0"), "totals": totals}

    return Steps(folder, {"totals": TOTALS}, advance)
