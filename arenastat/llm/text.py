"""Column expressions over whole texts, all built from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def n_words(text: Column) -> Column:
    """How many words a text has; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def computed_once(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """``docs`` with ``value`` as a new column ``name``, computed once per row whatever uses it later.

    The optimizer writes a column's expression into every later filter on it,
    and a word array that is built again for each of its elements takes
    quadratic time. It doesn't do so across an ``explode``, here of one element.
    """
    return docs.select("*", F.explode(F.array(value)).alias(name))
