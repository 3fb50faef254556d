"""Approximate, iterative and learned jobs against exact computations on the same tables."""

import os
from datetime import datetime, timezone

import duckdb
import numpy as np
import pytest
from arenastat.plans import jobs


def duck_rows(sql):
    return duckdb.sql(sql).fetchall()


def test_concurrent_players_estimate_within_bounds(spark, sf001):
    exact = dict(duck_rows(f"""
        SELECT epoch_us(ts) // 60000000, count(DISTINCT player) FROM '{sf001}/movement_feed.parquet'
        WHERE ts IS NOT NULL GROUP BY 1"""))
    got = {int(r.window_start.timestamp()) // 60: r.players_estimate
           for r in jobs.approx_concurrent_players(spark, sf001).collect()}
    assert set(got) == set(exact)
    for minute, n in exact.items():
        assert abs(got[minute] - n) <= (1 if n < 20 else 0.05 * n)


def test_damage_quantiles_rank_error(spark, sf001):
    values = {}
    for ability, amount in duck_rows(f"""SELECT ability, damage_amount FROM '{sf001}/damage_feed.parquet'
                                         WHERE ability IS NOT NULL AND damage_amount IS NOT NULL"""):
        values.setdefault(ability, []).append(amount)
    got = jobs.approx_damage_quantiles(spark, sf001).collect()
    assert {r.ability for r in got} == set(values)
    for r in got:
        v = np.sort(np.array(values[r.ability]))
        n = len(v)
        assert r.hits == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in set(v.tolist())
            assert np.sum(v <= est) >= (q - 0.01) * n
            assert np.sum(v < est) <= (q + 0.01) * n


def test_heavy_attackers_bounds(spark, sf001):
    counts = dict(duck_rows(f"SELECT attacker, count(*) FROM '{sf001}/damage_feed.parquet' GROUP BY 1"))
    n = sum(counts.values())
    got = {r.attacker: r.hits_estimate for r in jobs.approx_heavy_attackers(spark, sf001).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.009 * n:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * n


def test_heavy_attackers_with_few_counters(spark):
    from arenastat.operators import sketches
    # Made-up hits: one hot attacker, a few warm ones and a long tail.
    rows = [("hot",)] * 400 + [("warm1",)] * 60 + [("warm2",)] * 40 + [(f"tail{i}",) for i in range(500)]
    df = spark.createDataFrame(rows, "attacker string").repartition(4)
    n = len(rows)
    got = {r.attacker: r.hits_estimate for r in sketches.heavy_attackers(df, share=0.05, k=20).collect()}
    assert "hot" in got and "warm1" in got
    assert all(not a.startswith("tail") for a in got)
    assert abs(got["hot"] - 400) <= n / 21


def test_kill_graph_rank_solves_the_equation(spark, sf001):
    edges = duck_rows(f"""SELECT victim, killer, count(*) FROM '{sf001}/kill_feed.parquet'
                          WHERE killer IS NOT NULL AND victim IS NOT NULL AND killer <> victim GROUP BY 1, 2""")
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {p: i for i, p in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for v, k, w in edges:
        m[idx[k], idx[v]] += w
    out = m.sum(axis=0)
    d = 0.85
    transition = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    a = np.eye(n) - d * transition
    score = np.linalg.solve(a, np.full(n, (1 - d) / n))
    score /= score.sum()
    got = {r.player: r.score for r in jobs.kill_graph_rank(spark, sf001).collect()}
    assert set(got) == set(names)
    for p in names:
        assert got[p] == pytest.approx(score[idx[p]], rel=1e-6)


def test_hotspots_are_a_fixed_point(spark, sf001):
    pts = np.array(duck_rows(f"""SELECT x, y FROM '{sf001}/movement_feed.parquet'
                                 WHERE x BETWEEN 0 AND 1000 AND y BETWEEN 0 AND 1000"""))
    got = sorted(jobs.movement_hotspots(spark, sf001).collect(), key=lambda r: r.cluster)
    assert [r.cluster for r in got] == list(range(8))
    centres = np.array([[r.cx, r.cy] for r in got])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert sum(r.points for r in got) == len(pts)
    for r in got:
        mine = pts[nearest == r.cluster]
        assert len(mine) == r.points > 0
        assert mine[:, 0].mean() == pytest.approx(r.cx, rel=1e-6)
        assert mine[:, 1].mean() == pytest.approx(r.cy, rel=1e-6)


def _auc(flagged, cleared):
    wins = sum((f > c) + 0.5 * (f == c) for f in flagged for c in cleared)
    return wins / (len(flagged) * len(cleared))


def test_cheat_score_ranks_cheaters_first(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = {r.player: r.score for r in jobs.cheat_score(spark, tables).collect()}
    roster = duck_rows(f"SELECT player, flagged FROM '{tables}/player_roster.parquet'")
    assert set(got) == {p for p, _ in roster}
    assert all(0.0 <= s <= 1.0 for s in got.values())
    active = {p for p, in duck_rows(f"SELECT player FROM '{tables}/movement_feed.parquet' GROUP BY 1 HAVING count(*) >= 100")}
    flagged = [got[p] for p, f in roster if f is True and p in active]
    cleared = [got[p] for p, f in roster if f is False and p in active]
    assert len(flagged) >= 5 and len(cleared) >= 5
    assert _auc(flagged, cleared) >= 0.8


def test_anomaly_scores_cover_every_session(spark, sf001):
    scores = jobs.movement_anomaly_scores(spark, sf001)
    sessions = jobs.movement_sessions(spark, sf001)
    assert scores.count() == sessions.count()
    assert scores.select("player", "session_start").distinct().count() == sessions.count()
    assert scores.where("score < 0 OR score IS NULL").count() == 0


def test_strengths_rank_players_as_a_replay_does(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = duck_rows(f"""SELECT killer, victim FROM '{tables}/kill_feed.parquet' WHERE killer <> victim ORDER BY seq""")
    rating = {}
    for k, v in rows:
        a, b = rating.get(k, 1500.0), rating.get(v, 1500.0)
        gain = 32 / (1 + 10 ** ((a - b) / 400))
        rating[k], rating[v] = a + gain, b - gain
    got = {r.player: r for r in jobs.player_strengths(spark, tables).collect()}
    assert set(got) == set(rating) and sum(r.kills for r in got.values()) == len(rows) == sum(r.deaths for r in got.values())
    ranks = [np.argsort(np.argsort([of[p] for p in sorted(got)])) for of in (rating, {p: r.rating for p, r in got.items()})]
    assert np.corrcoef(*ranks)[0, 1] > 0.6
