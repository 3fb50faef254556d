"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables), where ``tables`` is the folder of the
source tables, and returns what it keeps. ``run`` stores the result of each
stage as Parquet in the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenastat.llm.mixing import mix_sources, repeat_copies
from arenastat.llm.near_duplicates import near_duplicates
from arenastat.llm.packing import pack_documents
from arenastat.llm.quality_rules import WEB_POLICY, ledger, passes
from arenastat.llm.queries import read, weigh_in_turn
from arenastat.llm.site_quality import fit_text_model, score_quality
from arenastat.session import run_dir, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return ledger(docs).where(passes(WEB_POLICY)).select(docs.columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are probably bad, judged by a model of all labelled documents."""
    model = fit_text_model(read(spark, tables, "documents"), read(spark, tables, "labels"))
    return score_quality(docs, model).where("quality >= 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and every one without an id.

    The ids to drop are stored first, so that their size is known: while they
    are few, texts stay where they are and are not shuffled.
    """
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    copies = write_table(copies, run_dir(spark, "corpus-copies"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return repeat_copies(mix_sources(docs, weigh_in_turn)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the folder's documents."""
    folder, docs = run_dir(spark, "corpus"), read(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
