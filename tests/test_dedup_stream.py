"""Each kill report is passed on once, however its copies arrive."""

from datetime import datetime

from arenastat.sources import feeds
from arenastat.sources.feeds import KILL_SCHEMA
from arenastat.streaming import feeds as feed_streams


def test_copies_within_and_across_restarts(spark, tmp_path):
    at = datetime(2024, 1, 1)
    landed = [  # made-up reports; copies come in one piece, in a later one, and late with a smaller seq
        [(5, at, "a", "b", ["c", None]), (4, at, "a", "b", ["c", None]), (6, None, "a", None, None)],
        [(7, at, "a", "b", ["c", None]), (8, None, "a", None, None), (9, at, "a", "b", [None, "c"]), (1, at, "a", "b", ["c", None])],
        [(10, at, "a", "b", None), (11, at, "a", "b", [None, "c"])],
    ]
    for rows in landed:
        spark.createDataFrame(rows, KILL_SCHEMA).repartition(3).write.mode("append").parquet(f"{tmp_path}/in")
        query = feed_streams.dedup_kills(feeds.stream(spark, "kill_feed", f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/ckpt")
        query.awaitTermination()
        # Spark's own aggregation, not a Python call per report
        assert [o["operatorName"] for o in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
    assert sorted(r.seq for r in feed_streams.read_kills(spark, f"{tmp_path}/out").collect()) == [4, 6, 9, 10]
