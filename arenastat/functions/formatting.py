"""Column expressions that render numbers, names and times as console text.

All of them run in the JVM inside whole-stage code generation; none needs a
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(c, decimals: int) -> Column:
    """``c`` with exactly ``decimals`` fraction digits and no grouping.

    The pattern form of ``format_number`` rounds the exact binary value half
    to even, as ``'%.1f' % x`` does in Python (0.25 gives 0.2, 0.35 gives
    0.3), and keeps the sign of values that round to zero (-0.04 gives -0.0).
    """
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern))


def round_half_even(c, decimals: int) -> Column:
    """``c`` rounded to ``decimals`` places on its exact binary value, as double.

    ``round`` and ``bround`` round the decimal text of a double and differ
    from the exact value in the last place (0.125 and 0.025).
    """
    return fixed(c, decimals).cast("double")


def shortest(c) -> Column:
    """A value rounded to at most two decimals in shortest round-trip form.

    Always has a decimal point and never uses an exponent: 2.0, 1.25, 0.12.
    """
    return F.call_function("format_number", _col(c), F.lit("0.0#"))


def pad_right(c, width: int) -> Column:
    """``c`` padded with spaces to ``width`` code points; longer text is kept whole."""
    c = _col(c)
    return F.concat(c, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(c))))


def hms(ts) -> Column:
    """``HH:mm:ss`` of a timestamp in UTC, whatever the session time zone."""
    second_of_day = F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )


def plain_int(c) -> Column:
    """An integer as plain decimal text, minus sign when negative."""
    return _col(c).cast("string")
