"""Training rows for the models of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The models are fitted on at most this many labelled documents, taken in hash order of their ids.
TRAINING_ROWS = 10_000


def labelled_documents(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, most: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` that have a non-null label, with a ``label`` column (double).

    At most ``most`` labels are used, which bounds the broadcast; the documents
    are only read, never shuffled.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(id_col).agg(F.max(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col).limit(most)
    )
    return docs.drop("label").join(F.broadcast(chosen), id_col)
