"""Encoding by certain fragments against the tokenizer library, and decoding back."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arenastat.llm import fragments
from arenastat.llm.tokens import tokenizer_dir

PATH = os.path.join(tokenizer_dir(), f"{fragments.VOCABULARY}.json")
# Made-up texts: odd spaces, scripts, combining marks, contractions, special tokens, long runs.
TEXTS = [
    None, "", " ", "it's 'S they'LL we’ve", "a\x1cb\x85c\xa0d\x00e\x0bf", "É É Σας ΣΑΣ İstanbul ŉ ß ﬁ ǅ ͅa a ́b", "x" * 5000, "ab" * 3000,
    "中文没有空格" * 300, "한한 5½² 123 1a2b", "<|endoftext|>x<|startoftext|> <|EndOfText|> <|endoftext|", "😀👨‍👩‍👧 ﻿　a", "Zürich, naïve—café… «ça»!!!",
]


def test_ids_and_texts_are_those_of_the_library(spark):
    official = Tokenizer.from_file(PATH)
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)
    got = fragments.decode_documents(fragments.encode_documents(table)).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = official.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded, row.text) == (ids, official.decode(ids, skip_special_tokens=False), TEXTS[row.doc_id])
    empty = table.limit(0)
    assert fragments.decode_documents(fragments.encode_documents(empty)).count() == 0
    assert fragments.decode_documents(table.select(F.lit(None).cast("array<int>").alias("ids"))).distinct().collect() == [(None, "")]


def test_ids_of_stored_documents(spark, sf001):
    official = Tokenizer.from_file(PATH)
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    encoded = fragments.encode_documents(spark.read.parquet(f"{sf001}/documents.parquet")).select("doc_id", "ids")
    for doc, ids in encoded.where("doc_id % 5 = 0").collect():
        assert ids == official.encode(texts[doc] or "", add_special_tokens=False).ids


def test_random_words_and_few_remembered_ones(monkeypatch):
    monkeypatch.setattr(fragments, "REMEMBERED", 50)
    official, encoder, draw = Tokenizer.from_file(PATH), fragments.FragmentEncoder(PATH), np.random.default_rng(7)
    for _ in range(60):
        texts = [" ".join("".join(draw.choice(list("aaabehtnio'é1!中"), draw.integers(1, 12))) for _ in range(20)) for _ in range(5)]
        assert [ids.tolist() for ids in encoder.encode(texts)] == [official.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(encoder.known) <= 50 + 100
