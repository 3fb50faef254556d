"""Game statistics as column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenastat.functions.formatting import round_half_even


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kda_ratio(kills="kills", deaths="deaths", assists="assists") -> Column:
    """(kills + assists / 2) / max(deaths, 1), rounded to 2 places half to even.

    An assist is worth half a kill; a player who never died is divided by 1.
    """
    value = (_col(kills) + _col(assists) / 2) / F.greatest(_col(deaths), F.lit(1))
    return round_half_even(value.cast("double"), 2)


def euclid(dx, dy) -> Column:
    """Length of the step (dx, dy), as sqrt(dx*dx + dy*dy)."""
    dx, dy = _col(dx), _col(dy)
    return F.sqrt(dx * dx + dy * dy)


# (ts, seq) packed into one DECIMAL(38,0) with the same order: microseconds
# times 10^20, plus seq shifted by 2^63 into [0, 2^64). A min or max of one
# decimal runs as a hash aggregate, where a struct would force a sort.
_SEQ_SHIFT = 2**63
_SEQ_SPAN = 10**20


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def first_key(ts="ts", seq="seq") -> Column:
    """Order-preserving DECIMAL(38,0) key of (ts, seq), for min/max aggregates."""
    us = F.unix_micros(_col(ts)).cast("decimal(38,0)")
    shifted = _col(seq).cast("decimal(38,0)") + _dec(_SEQ_SHIFT)
    return us * _dec(_SEQ_SPAN) + shifted


def key_ts(key) -> Column:
    """The ts of a packed key."""
    k = _col(key)
    rest = F.pmod(k, _dec(_SEQ_SPAN))
    return F.timestamp_micros(((k - rest) / _dec(_SEQ_SPAN)).cast("long"))


def key_seq(key) -> Column:
    """The seq of a packed key."""
    k = _col(key)
    rest = F.pmod(k, _dec(_SEQ_SPAN))
    return (rest - _dec(_SEQ_SHIFT)).cast("long")
