"""Player-name normalisation.

Names are exact strings everywhere except where a job looks for variants of
one name: then a name is compared after Unicode NFC, trimming surrounding
white space and lower-casing. Spark has no NFC function, so this one helper
runs as an Arrow-batched pandas UDF; callers apply it to distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _normalise(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower(),
        na_action="ignore",
    )


def norm_name(c) -> Column:
    """NFC, surrounding white space removed, lower case."""
    return _normalise(F.col(c) if isinstance(c, str) else c)
