"""Physical plans of the main jobs: shuffles, pushdown and no Python on the batch path."""

import pytest

from arenastat.operators import damage as dmg
from arenastat.operators import kills as kl
from arenastat.operators import movement as mv
from arenastat.operators.scan import WHOLE
from arenastat.session import run_dir
from arenastat.sources import feeds
from arenastat.streaming import windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") + plan.count("Exchange SinglePartition")


def operators(df) -> list[str]:
    """Names of the operators that run for ``df`` itself; what cached tables are made from isn't among them."""
    def walk(node):
        yield node.nodeName()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def no_adaptive(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_running_kda_shuffles_once_by_player(spark, sf001, no_adaptive):
    plan = executed(kl.running(feeds.kills(spark, sf001)))
    assert shuffles(plan) == 1
    assert "hashpartitioning(player" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_leaderboard_sums_hits_once_before_windows_share_them(spark, sf001, no_adaptive):
    plan = executed(dmg.leaderboard(feeds.damage(spark, sf001)))
    assert "WindowGroupLimit" in plan and "SortAggregate" not in plan
    # Plans print from the result down to the scan: hits are summed below the node that repeats rows.
    assert plan.index("Expand") < plan.rindex("HashAggregate") < plan.index("FileScan")
    assert "Expand" not in plan[plan.rindex("Exchange hashpartitioning"):]
    assert shuffles(plan) == 3
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(damage_amount)]" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_distance_windows_shuffle_once(spark, sf001, no_adaptive):
    plan = executed(mv.tumbling(feeds.movement(spark, sf001)))
    assert shuffles(plan) == 1
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,player:string,x:double,y:double>" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001, no_adaptive):
    plan = executed(dmg.totals(feeds.damage(spark, sf001)))
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,attacker:string,damage_amount:bigint>" in plan


def test_last_positions_and_boards_aggregate_by_hash(spark, sf001, no_adaptive):
    movement, damage = feeds.movement(spark, sf001), feeds.damage(spark, sf001)
    for df in (mv.last_position(movement), mv.tumbling(movement), dmg.board(damage)):
        plan = executed(df)
        assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_a_distance_step_places_points_once(spark, sf001, no_adaptive):
    job, points = windows.paths(run_dir(spark, "step-plan-test")), feeds.movement(spark, sf001)
    try:
        tables = job.advance(points, {name: spark.createDataFrame([], schema) for name, schema in job.schemas.items()})
        for name in ("rows", "open", "clocks", "heard"):
            assert not [o for o in operators(tables[name]) if "Join" in o or "Aggregate" in o or "Exchange" in o], name
        job.kept[-1].unpersist()  # the folded paths, to see how they are made from the placed points
        folded = operators(tables["rows"].select("*"))
        assert "Window" in folded and "Exchange" not in folded
    finally:
        for df in job.kept:
            df.unpersist()


def test_only_split_players_carry_points_between_chunks(spark, sf001, no_adaptive):
    plan = executed(mv.speed(feeds.movement(spark, sf001), target_rows=2000)).splitlines()
    sums = [i for i, line in enumerate(plan) if "SortAggregate" in line and "max_by" in line]
    assert sums and any("Filter" in line and str(WHOLE) in line for line in plan[sums[-1]:])
