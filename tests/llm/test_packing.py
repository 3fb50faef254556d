"""How tightly documents are packed."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from arenastat.llm import packing


def test_search_empties_sequences_that_best_fit_leaves():
    fewer = 0
    for seed in range(60):
        sizes = np.random.default_rng(seed).integers(20, 120, 60)
        first, last = packing.best_fit(sizes, 200), packing.pack(sizes, 200)
        assert sorted(i for b in last for i in b) == list(range(60)) and max(sizes[b].sum() for b in last) <= 200
        before, after = (sum(int(sizes[b].sum()) ** 2 for b in bins) for bins in (first, packing.exchange(first, sizes.tolist(), 200)))
        assert after >= before and len(last) <= len(first)
        fewer += len(last) < len(first)
    assert fewer >= 5


def test_many_small_partitions_need_hardly_more_sequences(spark):
    sizes = np.minimum(np.random.default_rng(3).geometric(1 / 400, 6000), 2048).tolist()
    pieces = spark.createDataFrame([(i, n, "clash") for i, n in enumerate(sizes)], "doc_id long, length long, offset string").repartition(150)
    placed = packing.pack_sequences(pieces).cache()
    assert placed.select("doc_id").distinct().count() == placed.count() == len(sizes)
    fill = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("n > 2048 or n <> end").isEmpty()
    assert fill.count() <= 1.01 * sum(sizes) / 2048 + 1


def test_a_task_holds_a_bounded_number_of_tokens(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    read = []

    def batches():
        for _ in range(100):
            read.append(100 * 2048)
            yield pa.RecordBatch.from_pydict({"length": np.full(100, 2048)})

    next(packing._place(["length", "sequence_id", "offset"], 2048, 0, None)(batches()))
    assert sum(read) <= packing.GROUP_TOKENS + read[0]


def test_documents_are_cut_and_packed_in_one_pass(spark):
    texts = [None, "", *["made-up copy " * 40] * 3, *[f"made-up text {i} " * (30 * i) for i in range(40)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.cut_into_pieces(docs)
    placed = packing.pack_documents(docs).cache()
    assert sorted(placed.select(pieces.columns).collect()) == sorted(pieces.collect())
    fill = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("n > 2048 or n <> end").isEmpty()
