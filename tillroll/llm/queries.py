"""The corpus operators applied to whole tables of a folder; each query takes (spark, tables_dir)."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, extraction, filter_audit, licences, packing, quality, search, sharding, simhash, substrings, toxicity, warc,
)
from tillroll.session import run_dir
from tillroll.sources.tables import table_path

TOXIC_FROM = 0.3
SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """A toxicity model from the labels that are not held out."""
    labels = read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train(read(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    model = train_toxicity(spark, tables_dir)
    scored = read(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), toxicity.toxicity("text", model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.apply_quality_rules(read(spark, tables_dir, "documents")).drop("clean_text")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal bytes and equal texts side by side."""
    text = F.col("text")
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    ).checkpoint()
    return sharding.shard_by_bytes(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.licence_notices(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has them, and a digest of the rest."""
    cleaned = substrings.remove_repeated_passages(read(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.array_join(quality.words_of(F.col("text")), " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extraction.main_text(read(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to archives and read back: size, digest and, for copies, the page that holds the payload."""
    page_id, payload = F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.coalesce("html", F.lit(""))
    pages = read(spark, tables_dir, "pages").select(
        F.concat_ws(":", F.lit("urn:x-page"), page_id, F.sha1(payload)).alias("record_id"), "url", payload.alias("payload"), F.col("page_id").alias("sequence")
    )
    archives = run_dir(spark, "archives")
    warc.write_warc(warc.refer_to_copies(pages), archives, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def page_of(record: str) -> Column:
        return F.split_part(record, F.lit(":"), F.lit(3)).try_cast("long")

    return warc.read_warc(spark, archives).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"), "whole"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order: short, repetitive, shouting, symbol-ridden and copied texts."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", F.col("source").alias("part"), F.sha2(text, 256).alias("digest"), text.rlike("[#$%&*|]").alias("symbols"),
        filter_audit.text_measures("text").alias("counts"),
    ).select("*", "counts.*").drop("counts").checkpoint()
    failing = {
        "A": docs.where("words < 50"), "B": docs.where("100 * distinct_words < 65 * words"), "C": docs.where("100 * capitals > 5 * chars"),
        "D": docs.where("symbols"), "E": filter_audit.later_copies(docs),
    }
    labels = read(spark, tables_dir, "labels")
    return filter_audit.audit_orders(
        docs, {letter: rows.select("doc_id").checkpoint() for letter, rows in failing.items()},
        {"good_lost": labels.where("quality = 1"), "toxic_lost": labels.where("toxic = 1")},
    )
