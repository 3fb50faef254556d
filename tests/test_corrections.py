"""Corrections to live boards: a hand-made feed, and the law that they turn live boards into complete ones."""

from datetime import datetime, timedelta, timezone

from arenastat.operators import damage as dmg
from arenastat.operators.corrections import board_corrections
from arenastat.operators.quality import damage_late
from arenastat.sources import feeds
from arenastat.sources.feeds import DAMAGE_SCHEMA

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def test_a_late_hit_changes_only_the_ranks_it_moves(spark):
    hits = [
        (1, at(1), "oak", "x", 100, None), (2, at(2), "ash", "x", 50, None), (3, at(29), "elm", "x", 10, None),
        (4, at(3), "ash", "x", 50, None),  # 26 s late: ash draws level with oak, who hit first
        (5, at(95), "oak", "x", 1, None), (6, at(65), "fir", "x", 5, None),  # late, and alone in its windows
    ]
    got = board_corrections(spark.createDataFrame(hits, DAMAGE_SCHEMA), target_rows=2).collect()
    start = {(r.window_start.replace(tzinfo=timezone.utc) - T0).total_seconds(): [] for r in got}
    for r in sorted(got, key=lambda r: (r.window_start, r.rank)):
        start[(r.window_start.replace(tzinfo=timezone.utc) - T0).total_seconds()].append(tuple(r)[2:])
    assert start == {
        **{s: [(2, "ash", 50, "ash", 100)] for s in (-20, -10, 0)},
        **{s: [(1, None, None, "fir", 5)] for s in (40, 50, 60)},
    }
    assert board_corrections(spark.createDataFrame([], DAMAGE_SCHEMA)).count() == 0


def test_corrected_entries_turn_live_boards_into_complete_ones(spark, sf001):
    damage = feeds.damage(spark, sf001)
    live = dmg.leaderboard(damage.join(damage_late(damage).select("seq"), "seq", "left_anti"))
    boards = {(r.window_start, r.rank): (r.attacker, r.total_damage) for r in live.collect()}
    fixes = board_corrections(damage).collect()
    assert fixes
    for r in fixes:
        assert boards.get((r.window_start, r.rank), (None, None)) == (r.published_attacker, r.published_damage)
        boards[r.window_start, r.rank] = (r.corrected_attacker, r.corrected_damage)
    assert boards == {(r.window_start, r.rank): (r.attacker, r.total_damage) for r in dmg.leaderboard(damage).collect()}
