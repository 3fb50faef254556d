"""What happened inside each match, from feed rows and the match each came from.

The match servers keep one table per feed that maps a row's ``seq`` to its
``match_id``. Feed rows without a match are left out. Names are exact strings, so
players who share a name in one match count as one, and re-delivered rows count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.functions.stats import euclid, first_key, kda_ratio
from arenastat.operators.damage import counted
from arenastat.operators.kills import fanout
from arenastat.operators.scan import DEFAULT_TARGET_ROWS, chunked, prefix_scan
from arenastat.session import run_dir, write_table

CLIP_S = 20
MAX_CLIPS = 3
RECAP_S = 10
POSITION_S = 5
CLOSE_UNITS = 50


def in_match(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Rows of ``feed`` that belong to a match, with its ``match_id``."""
    return feed.join(matches.where("match_id is not null").select("seq", "match_id"), "seq")


def _stretch(ts: str, seconds: int) -> Column:
    """The number of the stretch of ``seconds`` that ``ts`` lies in."""
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000))


def _reaching_back(events: DataFrame, seconds: int) -> DataFrame:
    """Each event once per stretch that its last ``seconds`` touch, so that a time range joins by equal keys."""
    here = _stretch("ts", seconds)
    return events.withColumn("stretch", F.explode(F.array(here - 1, here)))


def _within(earlier: str, later: str, seconds: int) -> Column:
    gap = F.unix_micros(later) - F.unix_micros(earlier)
    return gap.between(0, seconds * 1_000_000)


def scoreboards(players: DataFrame, kills: DataFrame, kill_matches: DataFrame, damage: DataFrame,
                damage_matches: DataFrame) -> DataFrame:
    """Per match and name: kill statistics, damage, damage rank and whether the name won.

    Every name with a place, a kill delta or a counted hit has a row. The most
    kills win, and ties share the win.
    """
    names = ["match_id", "player"]
    deltas = in_match(fanout(kills), kill_matches).groupBy(*names).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("kills", "deaths", "assists")])
    hits = in_match(counted(damage), damage_matches).groupBy("match_id", F.col("attacker").alias("player")).agg(
        F.sum("damage_amount").cast("long").alias("total_damage"), F.min(first_key()).alias("first"))
    places = players.where("player is not null").select(*names)
    parts = deltas.unionByName(hits, allowMissingColumns=True).unionByName(places, allowMissingColumns=True)
    scores = parts.groupBy(*names).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("kills", "deaths", "assists", "total_damage")],
        F.min("first").alias("first"))
    ranked = Window.partitionBy("match_id").orderBy(F.col("first").isNull(), F.desc("total_damage"), "first")
    most = F.max("kills").over(Window.partitionBy("match_id"))
    return scores.select(
        *names, "kills", "deaths", "assists", kda_ratio().alias("ratio"), "total_damage",
        F.when(F.col("first").isNotNull(), F.row_number().over(ranked)).alias("damage_rank"),
        ((F.col("kills") == most) & (F.col("kills") > 0)).alias("winner"))


def hero_win_rates(abilities: DataFrame, players: DataFrame, kills: DataFrame, kill_matches: DataFrame) -> DataFrame:
    """Per hero of the catalog: places that picked it, those whose player won, and their share."""
    scores = in_match(kills.where("killer is not null"), kill_matches).groupBy(
        "match_id", F.col("killer").alias("player")).agg(F.count("*").alias("kills"))
    most = F.max("kills").over(Window.partitionBy("match_id"))
    winners = scores.withColumn("most", most).where("kills = most").select("match_id", "player", F.lit(1).alias("won"))
    picked = players.join(winners, ["match_id", "player"], "left").groupBy(F.lower("hero").alias("name")).agg(
        F.count("*").alias("picks"), F.count("won").alias("wins"))
    heroes = abilities.select("hero").distinct()
    return heroes.join(picked, F.lower("hero") == F.col("name"), "left").select(
        "hero", F.coalesce("picks", F.lit(0)).alias("picks"), F.coalesce("wins", F.lit(0)).alias("wins"),
        (F.col("wins") / F.col("picks")).alias("win_rate"))


def death_recap(kills: DataFrame, kill_matches: DataFrame, damage: DataFrame, damage_matches: DataFrame) -> DataFrame:
    """Per kill and attacker: the hits on the victim in the ten seconds before, and the attacker's role in the report."""
    deaths = in_match(kills.where("ts is not null and victim is not null"), kill_matches)
    hits = in_match(counted(damage).where("target is not null"), damage_matches).select(
        "match_id", F.col("target").alias("victim"), _stretch("ts", RECAP_S).alias("stretch"),
        F.col("ts").alias("hit_ts"), "attacker", "damage_amount")
    role = (
        F.when(F.col("attacker") == F.col("victim"), "victim")
        .when(F.col("attacker") == F.col("killer"), "killer")
        .when(F.array_contains("assistants", F.col("attacker")), "assistant")
        .otherwise("unlisted"))
    met = _reaching_back(deaths, RECAP_S).join(hits, ["match_id", "victim", "stretch"]).where(_within("hit_ts", "ts", RECAP_S))
    return met.groupBy("seq", "match_id", "victim", "attacker", role.alias("role")).agg(
        F.count("*").alias("hits"), F.sum("damage_amount").cast("long").alias("damage"))


def kill_positions(kills: DataFrame, kill_matches: DataFrame, movement: DataFrame, movement_matches: DataFrame) -> DataFrame:
    """Per kill: where killer and victim were last seen in the five seconds before it, and how far apart."""
    dated = in_match(kills.where("ts is not null"), kill_matches).select("seq", "match_id", "ts", "killer", "victim")
    seen = in_match(movement.where("ts is not null and x is not null and y is not null"), movement_matches).select(
        "match_id", "player", _stretch("ts", POSITION_S).alias("stretch"), F.col("ts").alias("seen_ts"),
        first_key().alias("key"), F.struct("x", "y").alias("at"))
    roles = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("player")) for r in ("killer", "victim")]))
    sought = _reaching_back(dated.select("seq", "match_id", "ts", roles.alias("who")), POSITION_S).select(
        "seq", "match_id", "ts", "stretch", "who.role", "who.player")
    met = sought.join(seen, ["match_id", "player", "stretch"]).where(_within("seen_ts", "ts", POSITION_S))
    last = met.groupBy("seq").agg(
        *[F.max_by("at", F.when(F.col("role") == r, F.col("key"))).alias(f"{r}_at") for r in ("killer", "victim")])
    return dated.join(last, "seq", "left").select(
        *dated.columns, *[F.col(f"{r}_at.{c}").alias(f"{r}_{c}") for r in ("killer", "victim") for c in ("x", "y")],
        euclid(F.col("killer_at.x") - F.col("victim_at.x"), F.col("killer_at.y") - F.col("victim_at.y")).alias("distance"))


def teaming_pairs(movement: DataFrame, movement_matches: DataFrame, damage: DataFrame, damage_matches: DataFrame) -> DataFrame:
    """Per match and pair of names: seconds both were seen, seconds they stood close, and damage they did each other."""
    seen = in_match(movement.where("ts is not null and x is not null and y is not null"), movement_matches)
    spots = seen.groupBy("match_id", _stretch("ts", 1).alias("second"), "player").agg(
        F.max_by(F.struct("x", "y"), first_key()).alias("at"))
    a, b = (spots.select("match_id", "second", F.col("player").alias(f"player_{s}"), F.col("at").alias(s)) for s in "ab")
    close = euclid(F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y")) <= CLOSE_UNITS
    pair = ["match_id", "player_a", "player_b"]
    shared = a.join(b, ["match_id", "second"]).where("player_a < player_b").groupBy(*pair).agg(
        F.count("*").alias("seconds_shared"), F.count_if(close).alias("seconds_close"))
    hits = in_match(damage.where("attacker <> target"), damage_matches).groupBy(
        "match_id", F.least("attacker", "target").alias("player_a"), F.greatest("attacker", "target").alias("player_b")
    ).agg(F.sum("damage_amount").cast("long").alias("damage_between"))
    return shared.join(hits, pair, "left").fillna(0, ["damage_between"])


def highlights(kills: DataFrame, kill_matches: DataFrame, most: int = MAX_CLIPS, clip_s: int = CLIP_S,
               target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per match, the one to ``most`` clips of ``clip_s`` seconds that don't overlap and together show the most kills.

    Clips start with a kill; re-delivered reports are one kill. Among equally
    good reels the one with the fewest clips wins, then the earliest ones.

    The match is scanned backwards: the best reel that starts with a clip is
    that clip and the best shorter reel from its end on.
    """
    told = in_match(kills.where("ts is not null"), kill_matches)
    moments = told.select("match_id", "ts", "killer", "victim", "assistants").distinct().groupBy(
        "match_id", (-F.unix_micros("ts")).alias("back")).agg(F.count("*").alias("n"))
    moments = write_table(moments, run_dir(kills.sparkSession, "highlights"))
    moments, chunk = chunked(moments, ["match_id"], F.col("back"), target_rows)

    def after_clip(rows: DataFrame, value: str, name: str) -> DataFrame:
        """Add the largest ``value`` of the clips that start when this one ends, or later."""
        both = rows.withColumn("asks", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
            "at", F.col("back") - F.when(F.col("asks"), clip_s * 1_000_000).otherwise(0))
        both, split = (both, None) if chunk is None else chunked(both, ["match_id"], F.col("at"), target_rows)
        found = prefix_scan(both, ["match_id"], ["at", "asks"], split, [(name, F.when(~F.col("asks"), F.col(value)), "max")])
        return found.where("asks").select(*rows.columns, name)

    since = prefix_scan(moments, ["match_id"], ["back"], chunk, [("since", F.col("n"), "sum")])
    clips = after_clip(since.select("match_id", "back", "since"), "since", "later").select(
        "match_id", "back", (F.col("since") - F.coalesce("later", F.lit(0))).alias("kills"))

    def reel(total: Column, fewer: Column, parts: Column) -> Column:
        # Times run backwards and clips count down, so the largest reel is the best.
        return F.struct(total.alias("total"), fewer.alias("fewer"), parts.alias("parts"))

    own = F.array(F.struct("back", "kills"))
    reels = clips.withColumn("reel", reel(F.col("kills"), F.lit(-1), own))
    for _ in range(most - 1):
        longer = reel(F.col("kills") + F.col("rest.total"), F.col("rest.fewer") - 1, F.concat(own, "rest.parts"))
        reels = after_clip(reels, "reel", "rest").withColumn(
            "reel", F.when(F.col("rest").isNull(), F.col("reel")).otherwise(longer)).drop("rest")
    best = reels.groupBy("match_id").agg(F.max("reel").alias("reel"))
    start = -F.col("part.back")
    return best.select("match_id", F.posexplode("reel.parts").alias("i", "part")).select(
        "match_id", (F.col("i") + 1).alias("clip"), F.timestamp_micros(start).alias("clip_start"),
        F.timestamp_micros(start + clip_s * 1_000_000).alias("clip_end"), F.col("part.kills").alias("kills"))
