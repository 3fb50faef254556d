"""Winners of match rounds, announced once a match has gone quiet.

Two queries: ``reports`` drops late kill reports exactly, on one clock for all
matches, and sums the rest; ``announce`` joins these sums to rounds and emits
them when their match's timer fires.
"""

from __future__ import annotations

from collections import Counter
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.functions.timewin import LATE_WAIT_S, floor_to
from arenastat.operators.quality import clock, is_late
from arenastat.operators.scan import DEFAULT_TARGET_ROWS
from arenastat.streaming.quiet import CHECK_S, QUIET_S, when_quiet
from arenastat.streaming.steps import BEFORE_ALL, Steps, Tables

# A longer gap between two reports of a match starts a new round.
GAP_S = 60

SUMS = T.StructType().add("match_id", "long").add("killer", "string").add("reports", "long").add(
    "first_ts", "timestamp").add("last_ts", "timestamp")
_CLOCK = T.StructType().add("ts", "timestamp")
_ROUNDS = T.StructType().add("match_id", "long").add("started_us", "long").add("ended_us", "long").add(
    "reports", "long").add("winners", T.ArrayType(T.StringType())).add("winner_kills", "long")


def reports(folder: str, wait_s: int = LATE_WAIT_S, target_rows: int = DEFAULT_TARGET_ROWS) -> Steps:
    """Steps over kill reports with their ``match_id``: on-time reports per match, killer and minute.

    Two reports of one minute are never in different rounds, so these sums
    lose nothing, and a match with very many reports is summed in parts.
    """
    def advance(batch: DataFrame, state: Tables) -> Tables:
        new = batch.select("seq", "ts", "match_id", "killer").dropna(subset=["ts", "match_id"])
        carried = state["clock"].select(F.lit(BEFORE_ALL).alias("seq"), "ts", F.lit(None).cast("long").alias("match_id"),
                                        F.lit(None).cast("string").alias("killer"))
        clocked = clock(carried.unionByName(new), [], target_rows)
        on_time = clocked.where((F.col("seq") != BEFORE_ALL) & ~F.coalesce(is_late(wait_s), F.lit(False)))
        sums = on_time.groupBy("match_id", "killer", floor_to("ts", GAP_S).alias("slot")).agg(
            F.count("*").alias("reports"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        latest = state["clock"].unionByName(new.select("ts")).agg(F.max("ts").alias("ts")).where("ts is not null")
        return {"rows": sums.select(SUMS.names), "clock": latest}

    return Steps(folder, {"clock": _CLOCK}, advance)


def join_rounds(held: list | None, rows: pd.DataFrame) -> list:
    """Rounds as [first, last, reports, {killer: kills}], with ``rows`` added and touching ones joined."""
    parts = [*(held or []), *(
        [first, last, n, {} if pd.isna(killer) else {killer: n}]
        for killer, n, first, last in zip(rows["killer"], *(map(int, rows[c]) for c in ("reports", "first_us", "last_us"))))]
    out: list[list] = []
    for first, last, n, kills in sorted(parts, key=lambda p: p[:2]):
        if out and first - out[-1][1] <= GAP_S * 1_000_000:
            before = out[-1]
            out[-1] = [before[0], max(before[1], last), before[2] + n, dict(Counter(before[3]) + Counter(kills))]
        else:
            out.append([first, last, n, kills])
    return out


def _winners(match_id: Any, held: list) -> list[tuple]:
    """One result per round: the killers with the most reports, in order of their names' code points."""
    out = []
    for first, last, n, kills in held:
        most = max(kills.values(), default=0)
        out.append((match_id, first, last, n, sorted(k for k, v in kills.items() if v == most), most))
    return out


def announce(sums: DataFrame, quiet_s: float = QUIET_S, check_s: float = CHECK_S) -> DataFrame:
    """Each round with its winners, once its match has been quiet for ``quiet_s``; no further report is needed.

    ``sums`` streams what ``reports`` publishes. A report that comes after its
    match was announced starts a round of its own.
    """
    rows = sums.select("match_id", "killer", "reports", F.unix_micros("first_ts").alias("first_us"), F.unix_micros("last_ts").alias("last_us"))
    found = when_quiet(rows, "match_id", _ROUNDS, join_rounds, _winners, quiet_s, check_s)
    return found.select("match_id", F.timestamp_micros("started_us").alias("started_at"), F.timestamp_micros("ended_us").alias("ended_at"),
                        "reports", "winners", "winner_kills")
