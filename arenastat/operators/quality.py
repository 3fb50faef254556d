"""Feed quality: re-deliveries, malformed reports and late rows.

Game servers re-deliver reports (same content, new seq) and deliver some
late. These jobs remove repeats, flag reports of the wrong shape, and list
the rows that the windowed jobs drop as late under their event-time clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.functions.timewin import LATE_WAIT_S, seconds_between
from arenastat.operators.scan import DEFAULT_TARGET_ROWS, chunked, prefix_scan

KILL_CONTENT = ["ts", "killer", "victim", "assistants"]
DAMAGE_CONTENT = ["ts", "attacker", "target", "damage_amount", "ability"]
MOVEMENT_CONTENT = ["ts", "player", "x", "y"]


def first_delivery(feed: DataFrame, content: list[str]) -> DataFrame:
    """One row per distinct content: the delivery with the smallest seq.

    Grouping treats nulls as equal and compares arrays element by element.
    Groups are copies of one report, so partial aggregation keeps them small.
    """
    firsts = feed.groupBy(*content).agg(F.min("seq").alias("seq"))
    return firsts.select("seq", *content)


def clock(rows: DataFrame, keys: list[str], target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add clock_ts: the largest ts among earlier rows (by seq) of the same keys.

    An exclusive running max in seq order, chunked by seq range; with no keys
    it is one clock for the whole feed.
    """
    rows, chunk = chunked(rows, keys, F.col("seq"), target_rows)
    clocked = prefix_scan(rows, keys, ["seq"], chunk, [("clock_ts", F.col("ts"), "max")], inclusive=False)
    return clocked.drop("_chunk")


def is_late(wait_s: int = LATE_WAIT_S):
    return F.unix_micros("clock_ts") - F.unix_micros("ts") > F.lit(wait_s * 1_000_000)


def late_rows(rows: DataFrame, keys: list[str], wait_s: int = LATE_WAIT_S,
              target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Rows whose ts is more than ``wait_s`` behind their clock, with the lag in seconds."""
    clocked = clock(rows, keys, target_rows)
    return clocked.where(is_late(wait_s)).withColumn("lag_seconds", seconds_between("clock_ts", "ts"))


def damage_late(damage: DataFrame, wait_s: int = LATE_WAIT_S, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Hits the leaderboard drops as late: one clock shared by all attackers."""
    hits = damage.where(F.col("ts").isNotNull() & F.col("damage_amount").isNotNull()).select("seq", "ts", "attacker")
    return late_rows(hits, [], wait_s, target_rows).select("seq", "ts", "attacker", "clock_ts", "lag_seconds")


def movement_late(movement: DataFrame, wait_s: int = LATE_WAIT_S, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Positions the distance job drops as late: one clock per player."""
    rows = movement.where(F.col("ts").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "seq", "ts", "player"
    )
    return late_rows(rows, ["player"], wait_s, target_rows).select("seq", "ts", "player", "clock_ts", "lag_seconds")


def lateness_summary(feeds: dict[str, tuple[DataFrame, list[str]]], wait_s: int = LATE_WAIT_S,
                     target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per feed: rows, rows without ts, late rows, the largest lag and repeated deliveries.

    ``feeds`` maps a feed name to (table, content columns).
    """
    cols = ["rows", "null_ts", "late_rows", "max_lag_seconds", "repeats"]
    types = {"rows": "long", "null_ts": "long", "late_rows": "long", "max_lag_seconds": "double", "repeats": "long"}

    def part(name, df, present):
        return df.select(
            F.lit(name).alias("feed"),
            *[(F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in cols],
        )

    parts = []
    for name, (feed, content) in feeds.items():
        counts = feed.agg(F.count("*").alias("rows"), F.count_if(F.col("ts").isNull()).alias("null_ts"))
        timed = feed.where(F.col("ts").isNotNull()).select("seq", "ts")
        late = clock(timed, [], target_rows).where(is_late(wait_s)).agg(
            F.count("*").alias("late_rows"), F.max(seconds_between("clock_ts", "ts")).alias("max_lag_seconds")
        )
        repeats = feed.groupBy(*content).count().agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeats")
        )
        parts += [
            part(name, counts, {"rows", "null_ts"}),
            part(name, late, {"late_rows", "max_lag_seconds"}),
            part(name, repeats, {"repeats"}),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed").agg(*[F.max(c).alias(c) for c in cols])


def kill_anomalies(kills: DataFrame) -> DataFrame:
    """Kill reports of the wrong shape, with the failed checks in a fixed order."""
    a = F.col("assistants")
    killer, victim = F.col("killer"), F.col("victim")
    non_null = F.filter(a, lambda e: e.isNotNull())
    checks = [
        ("killer_null", killer.isNull()),
        ("victim_null", victim.isNull()),
        ("assistants_null", a.isNull()),
        ("self_kill", killer.isNotNull() & victim.isNotNull() & (killer == victim)),
        ("killer_assists", F.coalesce(F.exists(a, lambda e: e == killer), F.lit(False))),
        ("victim_assists", F.coalesce(F.exists(a, lambda e: e == victim), F.lit(False))),
        ("repeated_assistant", F.coalesce(F.size(non_null) > F.size(F.array_distinct(non_null)), F.lit(False))),
        ("many_assistants", F.coalesce(F.size(a) > 2, F.lit(False))),
    ]
    return _flagged(kills, checks)


def damage_anomalies(damage: DataFrame, abilities: DataFrame) -> DataFrame:
    """Hits with missing fields, self-hits, unknown abilities or damage outside the catalog range.

    The ability catalog is a fixed table of a few dozen rows and is broadcast.
    """
    catalog = abilities.select(
        F.col("ability").alias("cat_ability"), "min_damage", "max_damage"
    ).dropDuplicates(["cat_ability"])
    joined = damage.join(F.broadcast(catalog), F.col("ability") == F.col("cat_ability"), "left")
    amount = F.col("damage_amount")
    matched = F.col("cat_ability").isNotNull() & amount.isNotNull()
    checks = [
        ("null_ts", F.col("ts").isNull()),
        ("null_amount", amount.isNull()),
        ("null_target", F.col("target").isNull()),
        ("self_hit", F.coalesce(F.col("target") == F.col("attacker"), F.lit(False))),
        ("unknown_ability", F.col("cat_ability").isNull()),
        ("below_range", matched & (amount < F.col("min_damage"))),
        ("above_range", matched & (amount > F.col("max_damage"))),
    ]
    return _flagged(joined, checks)


def _flagged(df: DataFrame, checks) -> DataFrame:
    codes = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda c: c.isNotNull()
    )
    return df.select("seq", codes.alias("issues")).where(F.size("issues") > 0)
