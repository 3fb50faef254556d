"""The corpus jobs: each reads its tables below a folder and runs one operator over all of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.llm.collocations import collocations
from arenastat.llm.fragments import decode_documents, encode_documents
from arenastat.llm.labels import labelled_documents
from arenastat.llm.mixing import mix_sources
from arenastat.llm.near_duplicates import near_duplicates
from arenastat.llm.nearest import nearest
from arenastat.llm.packing import cut_into_pieces, pack_sequences
from arenastat.llm.quality_rules import BASE_POLICY, WEB_POLICY, ledger, passes
from arenastat.llm.sharding import shuffle_into_shards
from arenastat.llm.site_quality import fit_text_model, score_quality
from arenastat.llm.toxicity import fit_severity, score_severity
from arenastat.llm.url_rules import SPAM_RULES, judge_urls, site_rule

# Sites whose pages are taken or left as a whole; the longest that fits a url decides.
SITES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def weigh_in_turn(sources: list[str | None]) -> list[float]:
    """Weights 3, 1 and 2, repeating over the sources."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    pieces = cut_into_pieces(read(spark, tables, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_sequences(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def site_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is good, from its text and its site; kept from one half up."""
    docs = read(spark, tables, "documents")
    model = fit_text_model(docs, read(spark, tables, "labels"))
    return score_quality(docs, model, columns=["doc_id"]).select(
        "doc_id", "text_odds", "site_rate", "quality", (F.col("quality") >= 0.5).alias("kept"))


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard out of 24 and its place there, in a uniformly random order."""
    return shuffle_into_shards(read(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """The expected severity of toxic language in each document, from 0 to 2."""
    docs = read(spark, tables, "documents")
    known = labelled_documents(docs.select("doc_id", "text"), read(spark, tables, "labels"), "doc_id", "toxic")
    return score_severity(docs, fit_severity(known))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id", "n_links")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    return nearest(read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def rule_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """What the quality rules measured in each document, which it failed, and whether it is kept."""
    held = ledger(read(spark, tables, "documents").select("doc_id", "text"))
    return held.select(
        "doc_id", *[f"measured.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(BASE_POLICY)).alias("base_failed"), passes(WEB_POLICY).alias("kept"), "failed")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page is taken, by its site or else by its host's name."""
    judged = judge_urls(read(spark, tables, "pages").select("page_id", "url"), (*SITES, *SPAM_RULES))
    named = F.col("rule").isin([site.name for site in SITES])
    return judged.select("page_id", "host", "path", F.when(named, F.col("rule")).alias("rule"), "verdict",
                         F.when(~named, F.col("rule")).alias("pattern"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, with sources at their target weights."""
    mixed = mix_sources(read(spark, tables, "documents").select("doc_id", "source", "text"), weigh_in_turn)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read(spark, tables, "documents").select("lang", "text"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = encode_documents(read(spark, tables, "documents").select("doc_id", "text")).drop("text")
    return decode_documents(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
