"""From raw documents to token ids: quality rules, near-duplicates, repeated
spans, benchmark passages, then byte-level byte-pair encoding.

Each stage takes the documents that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cratedig.config import fresh_output_dir
from cratedig.llm import byte_pairs, stages


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return stages.good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return stages.distinct_documents(docs)


def repeated_spans(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return stages.without_repeated_spans(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return stages.clean_documents(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id, the token ids of each text, and the bytes decoded from them."""
    return byte_pairs.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated spans", repeated_spans),
    ("benchmark decontamination", decontamination),
    ("byte-pair encoding", byte_pair_encoding),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = fresh_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
