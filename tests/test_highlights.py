"""Highlight reels: hand-made matches, and a large match that is split."""

from datetime import datetime, timedelta, timezone

from arenastat.operators.matches import highlights
from arenastat.sources.feeds import KILL_SCHEMA

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def reels(spark, seconds_by_match, **options):
    """{match: [(start second, kills)]} for kills at the given seconds; a second given twice is two different kills."""
    placed = [(match, s, i) for match, seconds in seconds_by_match.items() for i, s in enumerate(seconds)]
    kills = [(seq, T0 + timedelta(seconds=s), "oak", f"v{i}", []) for seq, (_, s, i) in enumerate(placed)]
    matches = [(seq, match) for seq, (match, _, _) in enumerate(placed)]
    found = highlights(spark.createDataFrame(kills, KILL_SCHEMA),
                       spark.createDataFrame(matches, "seq long, match_id long"), **options)
    out = {}
    for r in sorted(found.collect()):
        assert r.clip == len(out.setdefault(r.match_id, [])) + 1 and r.clip_end - r.clip_start == timedelta(seconds=20)
        out[r.match_id].append(((r.clip_start - T0.replace(tzinfo=None)).total_seconds(), r.kills))
    return out


def test_reels_of_small_matches(spark):
    assert reels(spark, {
        1: [5],
        2: [0, 19.999999, 20],  # the end of a clip isn't in it, and the next clip may start there
        3: [0, 10, 20, 30, 40, 50, 60],  # several choices hold six kills; the earliest clips win
        4: [0, 10, 12, 25],  # the fullest clip alone would leave a kill out
        5: [0, 5, 100, 200, 205, 300, 301, 302],
    }) == {
        1: [(0 + 5, 1)],
        2: [(0, 2), (20, 1)],
        3: [(0, 2), (20, 2), (40, 2)],
        4: [(0, 3), (25, 1)],
        5: [(0, 2), (200, 2), (300, 3)],
    }


def test_repeated_and_undated_reports_and_those_without_a_match_do_not_count(spark):
    rows = [(1, T0, "oak", None, None), (2, T0, "oak", None, None), (3, T0, None, "oak", []), (4, None, "oak", "ash", []),
            (5, T0, "oak", "ash", []), (6, T0, "oak", "elm", [])]
    matches = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7), (5, None)], "seq long, match_id long")
    assert [(r.match_id, r.clip, r.kills) for r in highlights(spark.createDataFrame(rows, KILL_SCHEMA), matches).collect()] == [(7, 1, 2)]
    assert highlights(spark.createDataFrame([], KILL_SCHEMA), matches).collect() == []


def test_a_large_match_is_split_without_changing_its_reel(spark):
    seconds = {1: [i * i % 997 for i in range(300)], 2: [3, 4]}
    assert reels(spark, seconds, target_rows=40) == reels(spark, seconds)
