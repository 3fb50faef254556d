"""Hits from a source without event times: stamped once, however often a micro-batch runs."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from arenastat.session import run_dir
from arenastat.sources.feeds import DAMAGE_SCHEMA
from arenastat.streaming.feeds import ingest, stamped

HITS = "seq long, attacker string, target string, damage_amount long, ability string"


def land(spark, folder, rows):
    spark.createDataFrame(rows, HITS).write.mode("append").parquet(folder)


def test_stored_stamps_survive_a_restart(spark):
    work, before = run_dir(spark, "stamps"), datetime.now(timezone.utc)

    def stored():
        ingest(stamped(spark, "damage_feed", f"{work}/in"), f"{work}/table", f"{work}/ckpt").awaitTermination()
        found = spark.read.schema(DAMAGE_SCHEMA).parquet(f"{work}/table").collect()
        assert len(found) == len({r.seq for r in found})
        return {r.seq: (r.ts.timestamp(), r.attacker, r.damage_amount) for r in found}

    land(spark, f"{work}/in", [(1, "oak", "ash", 5, "x"), (2, None, None, None, None)])
    first = stored()
    assert stored() == first
    land(spark, f"{work}/in", [(3, "oak", "ash", 5, "x")])
    second = stored()
    assert set(second) == {1, 2, 3} and {s: second[s] for s in first} == first
    assert before.timestamp() - 1 <= first[1][0] < second[3][0] <= datetime.now(timezone.utc).timestamp()


def test_a_failed_batch_repeats_its_stamps(spark):
    work, seen = run_dir(spark, "stamps"), []
    land(spark, f"{work}/in", [(1, "oak", "ash", 5, "x")])

    def take(batch, _):
        seen.append(batch.first().ts)
        if len(seen) == 1:
            raise RuntimeError("lost after reading")

    def run():
        (stamped(spark, "damage_feed", f"{work}/in").writeStream.foreachBatch(take)
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start().awaitTermination())

    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert len(seen) == 2 and seen[0] == seen[1]
