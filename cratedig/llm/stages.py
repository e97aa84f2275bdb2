"""Filters that take documents and return the ones to go on with, all columns kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root
from cratedig.llm import quality
from cratedig.llm.arrays import bound_batches
from cratedig.llm.decontamination import all_matches
from cratedig.llm.near_duplicates import near_duplicates
from cratedig.llm.repeated_spans import remove_repeated_spans

# Rows of a few short columns that are sent to every executor at most; beyond, tables are shuffled.
SMALL_TABLE = 1_000_000


def _small(table: DataFrame) -> DataFrame:
    """Write a table of short rows, and let joins broadcast it if it is small."""
    checkpoint_root(table.sparkSession)
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= SMALL_TABLE else table


def good_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass the quality rules."""
    bound_batches(docs.sparkSession)
    measure = quality.measures(F.col("text").cast("string")).alias("m")
    limits = _small(quality.adaptive_thresholds(docs.select("lang", "source", measure)))
    judged = quality.judge(docs.select(F.struct("*").alias("row"), "lang", "source", measure), limits)
    return judged.filter("kept").select("row.*")


def distinct_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    copies = near_duplicates(docs, words, similarity).filter("not kept").select("doc_id").distinct()
    return docs.join(_small(copies), "doc_id", "left_anti")


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """Texts without the spans of earlier documents; documents left empty by that go.

    Characters that a cut splits are dropped whole.  Rows that repeat a doc_id
    keep their own texts; rows without doc_id go on as they are.
    """
    named = docs.filter("doc_id is not null")
    broken = F.make_valid_utf8(F.col("kept").cast("string"))
    cut = (
        remove_repeated_spans(named).filter("n_removed < n_bytes or n_bytes = 0")
        .select("doc_id", "text_key", F.when(F.col("n_removed") > 0, F.replace(broken, F.lit("�"), F.lit(""))).otherwise(F.col("kept").cast("string")).alias("text"))
        .dropDuplicates(["doc_id", "text_key"])
    )
    key = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rest = named.select("doc_id", key.alias("text_key"), F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    joined = rest.join(cut, ["doc_id", "text_key"])
    fresh = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        fresh["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    columns = [fresh.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]
    return joined.select(columns).unionByName(docs.filter("doc_id is null"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = docs.select(F.struct("*").alias("row"), all_matches(docs, benchmark).alias("hits"))
    return found.filter(F.size("hits") == 0).select("row.*")
