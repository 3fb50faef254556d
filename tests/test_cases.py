"""Small hand-built cases for the rules of each statistic and the edges around them.

Player names are single letters; every event is at 2026-01-01T00:00:00Z
unless a case says otherwise.
"""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from arenastat.operators import damage as dmg
from arenastat.operators import kills as kl
from arenastat.operators import movement as mv
from arenastat.operators import render
from arenastat.sources.feeds import DAMAGE_SCHEMA, KILL_SCHEMA, MOVEMENT_SCHEMA

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
# Collected timestamps come back naive, in the session time zone (UTC).
T0N = T0.replace(tzinfo=None)


def at(seconds=0.0):
    return T0 + timedelta(seconds=seconds)


def kills_df(spark, rows):
    return spark.createDataFrame([(i + 1, at(), k, v, a) for i, (k, v, a) in enumerate(rows)], KILL_SCHEMA)


def damage_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, at(t), a, "T", d, "slash") for i, (a, d, t) in enumerate(rows)], DAMAGE_SCHEMA
    )


def movement_df(spark, rows):
    return spark.createDataFrame([(i + 1, at(t), p, x, y) for i, (p, x, y, t) in enumerate(rows)], MOVEMENT_SCHEMA)


def test_fanout_without_assists(spark):
    rows = kl.fanout(kills_df(spark, [("kite", "moss", []), ("moss", "fern", [])])).orderBy("seq", "pos").collect()
    assert [(r.seq, r.player, r.kills - r.deaths) for r in rows] == [(1, "kite", 1), (1, "moss", -1), (2, "moss", 1), (2, "fern", -1)]


def test_fanout_adds_a_row_per_assistant(spark):
    for n in (1, 3, 5):
        helpers = [f"helper{i}" for i in range(n)]
        rows = kl.fanout(kills_df(spark, [("kite", "moss", helpers)])).where("assists = 1").orderBy("pos").collect()
        assert [(r.pos, r.player) for r in rows] == [(2 + i, h) for i, h in enumerate(helpers)]


def test_an_assist_is_worth_half_a_kill(spark):
    # kite: 5 kills, 3 assists, 4 deaths; fern: 1 assist and never died.
    rows = [*[("kite", "oak", [])] * 5, *[("oak", "kite", [])] * 4, *[("oak", "ash", ["kite"])] * 3, ("ash", "oak", ["fern"])]
    ratio = {r.player: r.ratio for r in kl.totals(kills_df(spark, rows)).collect()}
    assert ratio["kite"] == round(6.5 / 4, 2) and ratio["fern"] == 0.5


def test_running_counters_follow_each_report(spark):
    rows = [("kite", "oak", []), ("oak", "kite", []), ("ash", "oak", ["kite"]), ("oak", "kite", []), ("kite", "ash", [])]
    seen = kl.running(kills_df(spark, rows)).where("player = 'kite'").orderBy("seq").collect()
    assert [(r.kills, r.deaths, r.assists) for r in seen] == [(1, 0, 0), (1, 1, 0), (1, 1, 1), (1, 2, 1), (2, 2, 1)]
    assert [r.ratio for r in seen] == [1.0, 1.0, 1.5, 0.75, 1.25]


@pytest.mark.parametrize("k,d,a,want", [(0, 4, 1, 0.12), (0, 20, 1, 0.03), (1, 20, 1, 0.07)])
def test_ratio_rounds_the_exact_binary_value(spark, k, d, a, want):
    from arenastat.functions.stats import kda_ratio
    got = spark.createDataFrame([(k, d, a)], "kills long, deaths long, assists long").select(kda_ratio()).first()[0]
    assert got == want


def test_ratio_matches_python_round_on_a_grid(spark):
    from arenastat.functions.stats import kda_ratio
    grid = [(k, d, a) for k in range(0, 40) for d in range(0, 30) for a in range(0, 7)]
    df = spark.createDataFrame(grid, "kills long, deaths long, assists long").select("*", kda_ratio().alias("r"))
    for r in df.collect():
        assert r.r == round((r.kills + r.assists / 2) / max(r.deaths, 1), 2)


def test_self_kill_and_repeated_assistant(spark):
    running = kl.running(kills_df(spark, [("A", "A", ["B", "B"])])).orderBy("pos").collect()
    assert [(r.player, r.kills, r.deaths, r.assists) for r in running] == [
        ("A", 1, 0, 0), ("A", 1, 1, 0), ("B", 0, 0, 1), ("B", 0, 0, 2)]


def test_null_assistants_and_null_names(spark):
    rows = kl.fanout(kills_df(spark, [("A", "B", None), (None, "C", ["D", None])])).collect()
    assert sorted((r.seq, r.pos, r.player) for r in rows) == [(1, 0, "A"), (1, 1, "B"), (2, 1, "C"), (2, 2, "D")]


def test_damage_adds_up_per_attacker_and_ranks(spark):
    hits = damage_df(spark, [("oak", 25, 0), ("ash", 475, 1), ("oak", 325, 2), ("fern", 0, 3), ("oak", 175, 4)])
    assert {r.attacker: r.total_damage for r in dmg.totals(hits).collect()} == {"oak": 525, "ash": 475, "fern": 0}
    assert [(r.rank, r.attacker) for r in dmg.top_n(hits).orderBy("rank").collect()] == [(1, "oak"), (2, "ash"), (3, "fern")]


def test_ties_go_to_the_first_seen_and_three_are_kept(spark):
    top = dmg.top_n(damage_df(spark, [("Z", 100, 0), ("A", 100, 0), ("B", 300, 0), ("C", 50, 0)])).orderBy("rank")
    assert [r.attacker for r in top.collect()] == ["B", "Z", "A"]


def test_merged_boards_add_up_and_keep_their_order(spark):
    left = dmg.board(damage_df(spark, [("oak", 25, 0), ("ash", 600, 1)]))
    right = dmg.board(damage_df(spark, [("fern", 900, 0), ("ash", 75, 1), ("elm", 5, 2)]))
    merged = dmg.merge_boards(left, right).orderBy("board_order").collect()
    assert [(r.attacker, r.total_damage, r.board_order) for r in merged] == [("oak", 25, 1), ("ash", 675, 2), ("fern", 900, 3), ("elm", 5, 4)]
    assert left.count() == 2


def test_many_merged_attackers_get_every_position_once(spark):
    hits = spark.range(12_000).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") % 50).alias("ts"),
        F.concat(F.lit("p"), "id").alias("attacker"), F.lit("T").alias("target"), F.lit(5).cast("long").alias("damage_amount"))
    merged = dmg.merge_boards(dmg.board(hits.where("seq % 2 = 0")), dmg.board(hits.where("seq % 2 = 1"))).orderBy("board_order").collect()
    assert [r.board_order for r in merged] == list(range(1, 12_001))
    ids = [int(r.attacker[1:]) for r in merged]
    assert ids == sorted(ids, key=lambda i: (i % 2, i % 50, i))


def test_sliding_membership(spark):
    windows = dmg.sliding_totals(damage_df(spark, [("A", 10, 0)])).collect()
    assert sorted(int((r.window_start - T0N).total_seconds()) for r in windows) == [-20, -10, 0]


def test_leaderboard_lines(spark):
    board = dmg.leaderboard(damage_df(spark, [("C", 100, 1), ("A", 300, 2), ("B", 200, 3), ("D", 1, 50)]))
    lines = {int((r.window_start - T0N).total_seconds()): r.line for r in render.board_lines(board).collect()}
    assert lines[0] == "[DMG 30s] TOP: A (300)   | B:200  C:100"
    assert lines[50] == "[DMG 30s] TOP: D (1)"


def test_a_path_adds_up_its_steps(spark):
    got = {r.player: r.distance for r in mv.distance_total(movement_df(spark, [
        ("once", 700.0, 20.0, 0),
        ("square", 0.0, 0.0, 0), ("square", 0.0, 8.0, 1), ("square", 8.0, 8.0, 2), ("square", 8.0, 0.0, 3), ("square", 0.0, 0.0, 4),
        ("slope", 1.0, 1.0, 0), ("slope", 6.0, 13.0, 1), ("slope", 6.0, 13.0, 2), ("slope", 14.0, 28.0, 3),
    ])).collect()}
    assert got == {"once": 0.0, "square": 32.0, "slope": 30.0}


def test_step_across_a_window_boundary_counts_in_neither(spark):
    rows = mv.tumbling(movement_df(spark, [("A", 0.0, 0.0, 19), ("A", 3.0, 4.0, 20)])).collect()
    assert sorted((int((r.window_start - T0N).total_seconds()), r.distance) for r in rows) == [(0, 0.0), (20, 0.0)]


def test_merged_paths_leave_out_the_step_between_them(spark):
    parts = spark.createDataFrame(
        [("oak", 0, 2.5, (1.0, 2.0)), ("oak", 1, 40.0, (900.0, 3.0)), ("ash", 1, 0.0, (4.0, 4.0)), ("elm", 0, 6.0, (7.0, 8.0)), ("elm", 1, 0.0, None)],
        "player string, side int, distance double, last struct<x:double,y:double>",
    )
    got = {r.player: (r.distance, r.last_x, r.last_y) for r in mv.merge_trackers(parts).collect()}
    assert got == {"oak": (42.5, 900.0, 3.0), "ash": (0.0, 4.0, 4.0), "elm": (6.0, 7.0, 8.0)}


def test_console_lines(spark):
    snap = spark.createDataFrame(
        [(1, 0, "A", 2, 1, 0, 2.0), (2, 0, "LongPlayerName", 2, 2, 1, 1.25)],
        "seq long, pos int, player string, kills long, deaths long, assists long, ratio double",
    )
    assert [r.line for r in render.kda_lines(snap).orderBy("seq").collect()] == [
        "[KDA] A          K=2 D=1 A=0  ratio=2.0",
        "[KDA] LongPlayerName K=2 D=2 A=1  ratio=1.25",
    ]
    paths = spark.createDataFrame([(T0, "A", 0.25)], "window_start timestamp, player string, distance double")
    assert render.distance_lines(paths).first().line == "[DIST 20s] A          moved 0.2 units"
    kills = kills_df(spark, [("A", "B", ["C", "D"]), ("A", "B", None)])
    assert [r.line for r in render.kill_log(kills).orderBy("seq").collect()] == [
        "[KILL] A -> B (assists: C, D) @ 00:00:00", "[KILL] A -> B (assists: none) @ 00:00:00"]
    hit = spark.createDataFrame([(1, T0, "A", "B", 100, "slash")], DAMAGE_SCHEMA)
    assert render.damage_log(hit).first().line == "[DMG] A -> B (slash, 100) @ 00:00:00"
    pos = movement_df(spark, [("A", 0.25, 1000.0, 0), ("B", -0.04, 1e6, 0)])
    assert [r.line for r in render.movement_log(pos).orderBy("seq").collect()] == [
        "[MOV] A -> (0.2, 1000.0) @ 00:00:00", "[MOV] B -> (-0.0, 1000000.0) @ 00:00:00"]
    assert spark.range(1).select(render.board_line(F.array().cast("array<struct<attacker:string,total_damage:bigint>>"))).first()[0] == "[DMG 30s] (no damage yet)"


def test_name_padding_counts_code_points(spark):
    # A made-up name with a character outside the basic plane.
    df = spark.createDataFrame([(1, 0, "\U0001F600x", 1, 0, 0, 1.0)],
                               "seq long, pos int, player string, kills long, deaths long, assists long, ratio double")
    assert render.kda_lines(df).first().line == "[KDA] \U0001F600x" + " " * 8 + " K=1 D=0 A=0  ratio=1.0"
