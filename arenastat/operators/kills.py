"""Kill-feed statistics: per-player deltas, totals, running snapshots and kill relations.

Every kill report becomes one stat delta per participant: the killer gets a
kill (pos 0), the victim a death (pos 1) and each assistant an assist
(pos 2 + index). Self-kills, repeated assistants and re-delivered reports all
count; names are exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenastat.functions.stats import kda_ratio
from arenastat.functions.timewin import hour_start
from arenastat.operators.scan import DEFAULT_TARGET_ROWS, chunked, prefix_scan, previous_row

KDA_COLUMNS = ["player", "kills", "deaths", "assists", "ratio"]


def fanout(kills: DataFrame, keep_ts: bool = False) -> DataFrame:
    """One row per participant of each kill: seq, pos, player, kills, deaths, assists.

    A null assistants array counts as empty; a null name drops only its own
    row. With ``keep_ts`` the kill's ts is carried along.
    """
    role = "struct<player:string,kills:int,deaths:int,assists:int>"
    parts = F.concat(
        F.array(
            F.struct(F.col("killer").alias("player"), F.lit(1).alias("kills"), F.lit(0).alias("deaths"), F.lit(0).alias("assists")),
            F.struct(F.col("victim").alias("player"), F.lit(0).alias("kills"), F.lit(1).alias("deaths"), F.lit(0).alias("assists")),
        ),
        F.transform(
            F.coalesce(F.col("assistants"), F.array().cast("array<string>")),
            lambda a: F.struct(a.alias("player"), F.lit(0).alias("kills"), F.lit(0).alias("deaths"), F.lit(1).alias("assists")),
        ),
    ).cast(f"array<{role}>")
    extra = ["ts"] if keep_ts else []
    exploded = kills.select("seq", *extra, F.posexplode(parts).alias("pos", "d"))
    return exploded.where(F.col("d.player").isNotNull()).select(
        "seq", F.col("pos").cast("int").alias("pos"), *extra,
        F.col("d.player").alias("player"), F.col("d.kills").alias("kills"),
        F.col("d.deaths").alias("deaths"), F.col("d.assists").alias("assists"),
    )


def totals(kills: DataFrame) -> DataFrame:
    """Each player's all-time kills, deaths, assists and ratio."""
    summed = fanout(kills).groupBy("player").agg(
        F.sum("kills").cast("long").alias("kills"),
        F.sum("deaths").cast("long").alias("deaths"),
        F.sum("assists").cast("long").alias("assists"),
    )
    return summed.withColumn("ratio", kda_ratio())


def running(kills: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each player's totals and ratio after every delta, in (seq, pos) order.

    The player's last row equals ``totals``. A hot player is scanned in
    seq-range chunks, so no task holds all of one player's deltas.
    """
    return snapshots(fanout(kills), target_rows)


def snapshots(deltas: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The same from deltas as ``fanout`` gives them."""
    deltas, chunk = chunked(deltas, ["player"], F.col("seq"), target_rows)
    scanned = prefix_scan(
        deltas, ["player"], ["seq", "pos"], chunk,
        [("kills_sum", F.col("kills").cast("long"), "sum"),
         ("deaths_sum", F.col("deaths").cast("long"), "sum"),
         ("assists_sum", F.col("assists").cast("long"), "sum")],
    )
    return scanned.select(
        "seq", "pos", "player",
        F.col("kills_sum").alias("kills"), F.col("deaths_sum").alias("deaths"),
        F.col("assists_sum").alias("assists"),
        kda_ratio("kills_sum", "deaths_sum", "assists_sum").alias("ratio"),
    )


def hourly(kills: DataFrame) -> DataFrame:
    """Kills, deaths, assists and ratio per player and UTC hour of event time."""
    deltas = fanout(kills.where(F.col("ts").isNotNull()), keep_ts=True)
    summed = deltas.groupBy(hour_start("ts").alias("window_start"), "player").agg(
        F.sum("kills").cast("long").alias("kills"),
        F.sum("deaths").cast("long").alias("deaths"),
        F.sum("assists").cast("long").alias("assists"),
    )
    return summed.withColumn("ratio", kda_ratio())


def leaderboard(kills: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best players by ratio, then kills, then name."""
    order = [F.desc("ratio"), F.desc("kills"), F.asc("player")]
    top = totals(kills).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *KDA_COLUMNS)


def matrix(kills: DataFrame) -> DataFrame:
    """How often each killer killed each victim; self-kills are their own pair."""
    return (
        kills.where(F.col("killer").isNotNull() & F.col("victim").isNotNull())
        .groupBy("killer", "victim").agg(F.count("*").alias("kills"))
    )


def nemesis(kills: DataFrame) -> DataFrame:
    """For each victim, the other player who killed them most; ties to the earliest such kill."""
    pairs = (
        kills.where(F.col("killer").isNotNull() & F.col("victim").isNotNull() & (F.col("killer") != F.col("victim")))
        .groupBy("victim", "killer").agg(F.count("*").alias("kills"), F.min("seq").alias("first_seq"))
    )
    best = pairs.groupBy("victim").agg(
        F.max_by(F.struct("killer", "kills"), F.struct(F.col("kills"), -F.col("first_seq"))).alias("b")
    )
    return best.select("victim", F.col("b.killer").alias("nemesis"), F.col("b.kills").alias("kills"))


def assist_pairs(kills: DataFrame) -> DataFrame:
    """How often each assistant helped each killer, counting every listed occurrence."""
    return (
        kills.where(F.col("killer").isNotNull())
        .select("killer", F.explode("assistants").alias("assistant"))
        .where(F.col("assistant").isNotNull())
        .groupBy("killer", "assistant").agg(F.count("*").alias("assists"))
    )


def streaks(kills: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each player's longest kill streak and the streak open after their last delta.

    The streak after a delta is the player's kills so far minus their kills so
    far at their last death. Both are running scans (a sum, then a max), so
    the computation splits a hot player into chunks like ``running``.
    """
    deltas, chunk = chunked(fanout(kills), ["player"], F.col("seq"), target_rows)
    with_kills = prefix_scan(
        deltas, ["player"], ["seq", "pos"], chunk,
        [("cum_kills", F.col("kills").cast("long"), "sum")],
    )
    at_death = F.when(F.col("deaths") > 0, F.col("cum_kills"))
    with_reset = prefix_scan(
        with_kills, ["player"], ["seq", "pos"], chunk,
        [("cum_at_death", at_death, "max")],
    )
    streak = F.col("cum_kills") - F.coalesce(F.col("cum_at_death"), F.lit(0))
    return (
        with_reset.select("player", "seq", "pos", streak.alias("streak"))
        .groupBy("player").agg(
            F.max("streak").cast("long").alias("longest_streak"),
            F.max_by("streak", F.struct("seq", "pos")).cast("long").alias("final_streak"),
        )
    )


def multi_kills(kills: DataFrame, gap_s: int = 10, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Bursts of two or more kills by one killer, at most ``gap_s`` apart in event time."""
    rows = kills.where(F.col("killer").isNotNull() & F.col("ts").isNotNull()).select("seq", "ts", "killer")
    rows, chunk = chunked(rows, ["killer"], F.unix_micros("ts"), target_rows)
    with_prev = previous_row(rows, ["killer"], ["ts", "seq"], chunk, ["ts"])
    starts = with_prev.withColumn(
        "starts",
        F.when(
            F.col("prev").isNull()
            | (F.unix_micros("ts") - F.unix_micros("prev.ts") > F.lit(gap_s * 1_000_000)),
            1,
        ).otherwise(0).cast("long"),
    ).drop("prev")
    numbered = prefix_scan(starts, ["killer"], ["ts", "seq"], chunk, [("burst", F.col("starts"), "sum")])
    bursts = numbered.groupBy("killer", "burst").agg(
        F.min("ts").alias("burst_start"), F.max("ts").alias("burst_end"), F.count("*").alias("kills")
    )
    return bursts.where(F.col("kills") >= 2).select("killer", "burst_start", "burst_end", "kills")


def revenge_kills(kills: DataFrame) -> DataFrame:
    """Per killer: kills of a player who had killed them earlier, by (ts, seq).

    Each (killer, victim) pair is reduced to its first kill, then every kill
    is joined to the first kill of the reverse pair: one row per pair on the
    small side, so a hot pair adds no extra rows.
    """
    fights = kills.where(
        F.col("ts").isNotNull() & F.col("killer").isNotNull() & F.col("victim").isNotNull()
        & (F.col("killer") != F.col("victim"))
    ).select("seq", "ts", "killer", "victim")
    first = fights.groupBy(F.col("killer").alias("victim"), F.col("victim").alias("killer")).agg(
        F.min(F.struct("ts", "seq")).alias("their_first")
    )
    flagged = fights.join(first, on=["killer", "victim"], how="left").withColumn(
        "revenge", F.coalesce(F.col("their_first") < F.struct("ts", "seq"), F.lit(False))
    )
    return flagged.groupBy("killer").agg(
        F.count("*").alias("kills"),
        F.count_if("revenge").alias("revenge_kills"),
    )


def trades(kills: DataFrame, window_s: int = 5, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per killer: kills, and kills after which the killer died within ``window_s`` (traded).

    A kill counts when ts, killer and victim are present and differ; any
    later kill report naming the killer as victim (by (ts, seq)) is a death.
    Each player's kills and deaths are scanned in reverse time order, so the
    next death is a running minimum over the rows already seen; the scan is
    chunked like the other per-player scans.
    """
    timed = kills.where(F.col("ts").isNotNull())
    events = timed.where(
        F.col("killer").isNotNull() & F.col("victim").isNotNull() & (F.col("killer") != F.col("victim"))
    ).select(F.col("killer").alias("player"), "seq", "ts", F.lit(True).alias("is_kill")).unionByName(
        timed.where(F.col("victim").isNotNull()).select(
            F.col("victim").alias("player"), "seq", "ts", F.lit(False).alias("is_kill"))
    ).withColumn("us", F.unix_micros("ts"))
    events, chunk = chunked(events, ["player"], F.col("us"), target_rows)
    death_us = F.when(~F.col("is_kill"), F.col("us"))
    scanned = prefix_scan(
        events.withColumn("neg_us", -F.col("us")).withColumn("neg_seq", -F.col("seq")),
        ["player"], ["neg_us", "neg_seq", "is_kill"], None if chunk is None else -chunk, [("next_death_us", death_us, "min")], inclusive=False,
    )
    kills_only = scanned.where("is_kill")
    traded = F.col("next_death_us").isNotNull() & (F.col("next_death_us") - F.col("us") <= F.lit(window_s * 1_000_000))
    return kills_only.groupBy(F.col("player").alias("killer")).agg(
        F.count("*").alias("kills"), F.count_if(traded).alias("traded_kills")
    )
