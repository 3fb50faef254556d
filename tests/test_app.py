"""The continuous application: starting on fresh folders, ending, replaying a batch, and one name in most rows."""

import time
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from arenastat.operators import damage, kills, movement, render
from arenastat.session import machine_zone, run_dir
from arenastat.sources import feeds
from arenastat.sources.feeds import DAMAGE_SCHEMA, KILL_SCHEMA, MOVEMENT_SCHEMA
from arenastat.streaming import app, kda, steps, windows
from arenastat.streaming import feeds as feed_streams

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_all_queries_start_on_fresh_folders_and_finish(spark):
    work = run_dir(spark, "app-test")
    spark.createDataFrame([(1, T0, "oak", "ash", [])], KILL_SCHEMA).write.parquet(f"{work}/kills")
    spark.createDataFrame([(1, T0, "oak", "ash", 25, "slash")], DAMAGE_SCHEMA).write.parquet(f"{work}/damage")
    spark.createDataFrame([(1, T0, "oak", 1.0, 2.0)], MOVEMENT_SCHEMA).write.parquet(f"{work}/movement")
    layout = app.Layout(f"{work}/kills", f"{work}/damage", f"{work}/movement", f"{work}/out", f"{work}/state")
    running = app.start_all(spark, layout, quiet_s=None)
    try:
        for query in running:
            query.processAllAvailable()
        assert all(q.isActive and q.exception() is None for q in running)
    finally:
        for query in running:
            query.stop()
    app.finish(spark, layout)
    app.finish(spark, layout)
    counts = {r["query"]: r["count"] for r in app.read_lines(spark, layout).groupBy("query").count().collect()}
    assert counts == {"kda": 2, "damage": 3, "distance": 1}


def test_a_replayed_batch_publishes_nothing_new(spark):
    folder = run_dir(spark, "replay-test")
    batch = spark.createDataFrame([(1, T0, "oak", "ash", 100, "slash")], DAMAGE_SCHEMA)
    windows.boards(folder)(batch, 0)
    windows.boards(folder)(batch, 0)
    windows.boards(folder).close_all(spark)
    found = windows.board_rows(steps.published(spark, folder, windows.BOARDS)).collect()
    assert [r.total_damage for r in found] == [100, 100, 100]


def test_a_player_with_most_rows_is_split_without_changing_results(spark):
    def name(i):
        return "Guest" if i % 4 else f"p{i % 3}"

    def at(i):
        return T0 + timedelta(seconds=i / 2)

    n = range(240)
    made = {
        "kills": spark.createDataFrame([(i, at(i), name(i), name(i + 1), [name(i + 2)]) for i in n], KILL_SCHEMA),
        "hits": spark.createDataFrame([(i, at(i), name(i), "ash", i, "slash") for i in n], DAMAGE_SCHEMA),
        "moves": spark.createDataFrame([(i, at(i), name(i), float(i % 7), float(i % 5)) for i in n], MOVEMENT_SCHEMA),
    }
    cases = [
        (made["kills"], kda.running, kda.SNAPSHOTS, kills.running),
        (made["hits"], windows.boards, windows.BOARDS, damage.leaderboard),
        (made["moves"], windows.paths, windows.PATHS, movement.tumbling),
    ]
    for feed, job, schema, batch_job in cases:
        folder = run_dir(spark, "hot-test")
        for number in range(3):  # a new handler each time, as after a restart
            job(folder, target_rows=20)(feed.where(f"seq div 80 = {number}"), number)
        if job(folder).close:
            job(folder).close_all(spark)
        got = steps.published(spark, folder, schema)
        if schema is windows.BOARDS:
            got = windows.board_rows(got)

        def rounded(rows):
            return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)

        assert rounded(got.collect()) == rounded(batch_job(feed).select(got.columns).collect())


def test_open_paths_are_held_as_their_length_and_the_last_five_seconds(spark):
    folder = run_dir(spark, "path-test")
    ticks = [(i, T0 + timedelta(seconds=i / 2), "oak", float(i * i % 11), 0.0) for i in range(36)]
    late_in_time = (36, T0 + timedelta(seconds=13.2), "oak", 50.0, 0.0)  # out of order, within the wait
    after = (37, T0 + timedelta(seconds=26), "oak", 0.0, 0.0)
    held = []
    for number, rows in enumerate([ticks[:20], ticks[20:], [late_in_time], [after]]):
        windows.paths(folder)(spark.createDataFrame(rows, MOVEMENT_SCHEMA), number)
        held.append(spark.read.parquet(f"{folder}/step-{number}/open").orderBy("ts").collect())
    assert [len(rows) for rows in held] == [1 + 11, 1 + 11, 1 + 12, 1]
    assert all(rows[0].travelled > 0 and all(r.travelled is None for r in rows[1:]) for rows in held[:3])
    want = movement.tumbling(spark.createDataFrame([*ticks, late_in_time], MOVEMENT_SCHEMA)).collect()
    assert steps.published(spark, folder, windows.PATHS).select(list(want[0].asDict())).collect() == want


def test_distance_over_micro_batches_with_missing_repeated_and_late_points(spark):
    def at(s):
        return T0 + timedelta(seconds=s)

    batches = [
        [(1, at(0), "oak", 0.0, 0.0), (2, at(4), "oak", 3.0, 4.0), (3, None, "oak", 1.0, 1.0), (4, at(6), None, 1.0, 1.0),
         (5, at(12), "ash", 0.0, 0.0)],
        [],
        [(6, at(1), "oak", 0.0, 4.0), (7, at(4), "oak", 3.0, 4.0), (8, at(30), "oak", 0.0, 0.0), (9, at(20), "oak", 9.0, 9.0),
         (10, at(31), "ash", None, 1.0)],
    ]
    folder = run_dir(spark, "odd-points-test")
    for number, rows in enumerate(batches):
        windows.paths(folder)(spark.createDataFrame(rows, MOVEMENT_SCHEMA), number)
    heard = [{(r.player, r.us) for r in spark.read.parquet(f"{folder}/step-{i}/heard").select(
        "player", F.unix_micros("ts").alias("us")).collect()} for i in range(3)]
    start = int(T0.timestamp())
    assert heard == [{("oak", (start + 4) * 10**6), ("ash", (start + 12) * 10**6)}, set(), {("oak", (start + 30) * 10**6)}]
    windows.paths(folder).close_all(spark)
    on_time = spark.createDataFrame([r for rows in batches for r in rows if r[0] != 9 and r[2]], MOVEMENT_SCHEMA)
    want = movement.tumbling(on_time).orderBy("window_start", "player")
    got = steps.published(spark, folder, windows.PATHS).select(want.columns).orderBy("window_start", "player").collect()
    assert len(got) == 3 and got == want.collect()


def test_totals_from_a_new_checkpoint_are_added(spark):
    work = run_dir(spark, "totals-test")
    spark.createDataFrame([(1, T0, "oak", "ash", 25, "slash")], DAMAGE_SCHEMA).write.parquet(f"{work}/damage")
    for checkpoint in ("a", "b", "b"):
        stream = feeds.stream(spark, "damage_feed", f"{work}/damage")
        feed_streams.keep_damage_totals(stream, f"{work}/table", f"{work}/{checkpoint}").awaitTermination()
    assert [r.total_damage for r in feed_streams.read_damage_totals(spark, f"{work}/table").collect()] == [50]


def test_a_micro_batch_stores_only_the_attackers_it_changed(spark):
    work = run_dir(spark, "totals-test")
    assert feed_streams.read_damage_totals(spark, f"{work}/table") is None
    later = T0 + timedelta(seconds=9)
    landed = [
        [(1, T0, "oak", "ash", 25, "slash"), (2, later, "elm", "ash", 7, "slash"), (3, None, "elm", "ash", 9, "slash")],
        [(4, T0, "elm", "oak", -3, "slash"), (5, later, None, "oak", 1, "slash"), (6, T0, "fir", "oak", None, "slash")],
    ]
    for rows in landed:  # started anew for each, as after a stop
        spark.createDataFrame(rows, DAMAGE_SCHEMA).write.mode("append").parquet(f"{work}/damage")
        stream = feeds.stream(spark, "damage_feed", f"{work}/damage")
        feed_streams.keep_damage_totals(stream, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    stored = {n: spark.read.parquet(f"{work}/table/*/batch-{n}/totals").select("attacker", "total_damage").collect() for n in (0, 1)}
    assert {n: {tuple(r) for r in rows} for n, rows in stored.items()} == {0: {("oak", 25), ("elm", 7)}, 1: {("elm", 4), (None, 1)}}
    every = [row for rows in landed for row in rows]
    batch = damage.totals(spark.createDataFrame(every, DAMAGE_SCHEMA))
    got = feed_streams.read_damage_totals(spark, f"{work}/table")
    assert got.columns == batch.columns and set(got.collect()) == set(batch.collect())


def wait_for(check, running, seconds=150):
    """Poll until ``check`` holds while the queries run."""
    end = time.time() + seconds
    while not check():
        assert time.time() < end and all(q.exception() is None for q in running)
        time.sleep(1)


def test_a_player_who_leaves_gets_the_last_window_while_queries_run(spark):
    """One query is stopped and started again alone in between."""
    work = run_dir(spark, "quiet-test")
    layout = app.Layout(f"{work}/kills", f"{work}/damage", f"{work}/movement", f"{work}/out", f"{work}/state")

    def move(seq, second, x):
        spark.createDataFrame([(seq, T0 + timedelta(seconds=second), "oak", x, 0.0)], MOVEMENT_SCHEMA).write.mode("append").parquet(layout.movement_in)

    def lines():
        try:
            return sorted(r.value[11:] for r in spark.read.text(layout.sink("distance")).collect())
        except AnalysisException:
            return []

    move(1, 1, 0.0)
    move(2, 2, 3.0)
    first, second = "[DIST 20s] oak        moved 3.0 units", "[DIST 20s] oak        moved 0.0 units"
    names = ("distance_steps", "distance", "distance_quiet")
    running = {name: app.start(spark, layout, name, quiet_s=2, check_s=1) for name in names}
    try:
        wait_for(lambda: lines() == [first], running.values())
        running["distance"].stop()
        move(3, 50, 9.0)
        move(4, 3, 9.0)  # its window has been closed
        running["distance"] = app.start(spark, layout, "distance")
        wait_for(lambda: lines() == [second, first], running.values())
    finally:
        for query in running.values():
            query.stop()
    assert lines() == [second, first]


def test_lines_carry_the_wall_clock_of_the_machine(spark):
    zones = spark._jvm.java.util.TimeZone
    before = zones.getDefault()
    zones.setDefault(zones.getTimeZone("Asia/Kolkata"))
    try:
        clock = F.lit(datetime(2026, 1, 2, 20, 15, 1, tzinfo=timezone.utc))
        line = render.stamped(F.lit("x"), clock, machine_zone(spark))
        assert spark.range(1).select(line).first()[0] == "[01:45:01] x"
    finally:
        zones.setDefault(before)
