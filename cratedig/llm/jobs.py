"""Ready-to-run corpus jobs: each reads the tables of one folder
(``documents.parquet``, ``pages.parquet``, …) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.config import fresh_output_dir
from cratedig.llm import byte_pairs, decontamination, divergence, near_duplicates, page_text, quality, repeated_spans, similarity_join, token_files, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by three-word shingles at a similarity of 0.85."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, similarity=0.85)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded bytes."""
    coded = byte_pairs.encode_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token files and read back where each document lies."""
    out = fresh_output_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), out)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_decisions(_table(spark, folder, "documents"))


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones."""
    cut = repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents never lends its labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_texts(_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages' items."""
    return decontamination.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents joined with those that share nine tenths of their three-word shingles."""
    return similarity_join.similar_documents(_table(spark, folder, "documents"), words=3, similarity=0.9)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
