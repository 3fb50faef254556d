"""Event-time windows.

Window boundaries count from an origin instant (by default the game's epoch,
2026-01-01T00:00:00Z). They are computed on epoch microseconds, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window boundaries of the leaderboard and distance jobs count from this instant.
GAME_EPOCH = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Damage leaderboard: 30 s windows, one starting every 10 s.
LEADERBOARD_LENGTH_S = 30
LEADERBOARD_SLIDE_S = 10
# Distance travelled: 20 s tumbling windows.
DISTANCE_LENGTH_S = 20
# Event-time clock wait before a window closes, and before a row counts as late.
LATE_WAIT_S = 5
# Leaderboard size.
TOP_N = 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_offset_seconds(origin: datetime, slide_s: int) -> int:
    """Spark's ``startTime`` for windows of ``slide_s`` aligned to ``origin``."""
    return int(origin.timestamp()) % slide_s


def window(ts, length_s: int, slide_s: int | None = None, origin: datetime = GAME_EPOCH) -> Column:
    """The struct<start, end> windows holding ``ts``: tumbling or sliding.

    A sliding window expands each row into ceil(length / slide) rows.
    """
    slide_s = slide_s or length_s
    offset = start_offset_seconds(origin, slide_s)
    return F.window(_col(ts), f"{length_s} seconds", f"{slide_s} seconds", f"{offset} seconds")


def floor_to(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))


def hour_start(ts) -> Column:
    return floor_to(ts, 3600)


def minute_start(ts) -> Column:
    return floor_to(ts, 60)


def seconds_between(later, earlier) -> Column:
    """(later - earlier) in seconds as double, microsecond exact."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
