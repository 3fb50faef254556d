"""Results due once a key has gone quiet, on Spark's processing-time timers.

Event time stands still when events stop, so it can't close what is open then.
Here each key has a timer in Spark's own state store. It fires in micro-batches
without any rows too, so a result comes out although nothing arrives any more.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A key is quiet after so many seconds without a row, which is looked at this often.
QUIET_S = 65
CHECK_S = 5

_STATE = T.StructType().add("heard_ms", "long").add("held", "string")


def when_quiet(stream: DataFrame, key: str, out: T.StructType, fold: Callable[[Any, pd.DataFrame], Any],
               finish: Callable[[Any, Any], list[tuple]], quiet_s: float = QUIET_S, check_s: float = CHECK_S) -> DataFrame:
    """For each ``key``, the rows that ``finish(key, held)`` makes ``quiet_s`` after its last row.

    ``fold(held, rows)`` adds rows to what is held for a key (None at first),
    in any order; it has to fit JSON. The key then starts anew. Time in which
    the query doesn't run isn't quiet: after a restart every key gets the
    whole wait again, so that rows which have piled up come first.
    """
    started, quiet_ms, check_ms = int(time.time() * 1000), int(quiet_s * 1000), max(1, int(check_s * 1000))

    def step(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        heard, held = state.get if state.exists else (now, "null")
        if state.hasTimedOut:
            if now - max(heard, started) >= quiet_ms:
                state.remove()
                yield pd.DataFrame(finish(keys[0], json.loads(held)), columns=out.names)
                return
        else:
            found = json.loads(held)
            for rows in chunks:
                found = fold(found, rows)
            heard, held = now, json.dumps(found)
        state.update((heard, held))
        state.setTimeoutDuration(check_ms)

    # A restarted query runs no micro-batch, and so no timer, before one of its sources moves. This one always does, without rows.
    ticks = stream.sparkSession.readStream.format("rate").load().where(F.lit(False)).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema])
    return stream.unionByName(ticks).groupBy(key).applyInPandasWithState(step, out, _STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)


SILENCES = T.StructType().add("key", "string").add("ts_us", "long")


def silences(heard: DataFrame, key: str | None, quiet_s: float = QUIET_S, check_s: float = CHECK_S) -> DataFrame:
    """``key`` and the latest ``ts`` of each key that has gone quiet; without a key, the whole stream is one.

    ``heard`` should hold few rows per key and micro-batch, such as its latest ts.
    """
    rows = heard.select((F.col(key) if key else F.lit("")).alias("key"), F.unix_micros("ts").alias("ts_us"))
    quiet = when_quiet(rows, "key", SILENCES, lambda held, new: max(held or -(1 << 62), int(new["ts_us"].max())),
                       lambda name, held: [(name, held)], quiet_s, check_s)
    return quiet.select(*([F.col("key").alias(key)] if key else []), F.timestamp_micros("ts_us").alias("ts"))
