"""Proposals for rows that nothing identifies yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.config import BASE_URL
from cratedig.functions.links import record_url
from cratedig.functions.text import strip
from cratedig.operators.links import LINK_KINDS, canonicalize_links
from cratedig.operators.metadata import artist_credit_columns


def _text_key(title: Column, artists: Column, year: Column) -> Column:
    """Title, artists and year without outer white space and case; null when one is missing."""
    parts = [F.lower(strip(c)) for c in (title, artists, year)]
    whole = (parts[0] != "") & (parts[1] != "") & (parts[2] != "")
    return F.when(whole, F.struct(*[part.alias(name) for part, name in zip(parts, ("title", "artists", "year"))]))


def suggest_links(scanned: DataFrame, records: DataFrame, base: str = BASE_URL) -> DataFrame:
    """A stored record for each row without a usable link that has the record's
    title, artists and year: masters before releases, then the smallest id.

    Records are reduced to one row per key before they meet the sheet, so a
    common title forms no pairs.
    """
    names, _ = artist_credit_columns(F.col("artists"))
    known = (
        records.select("kind", "id", _text_key(F.col("title"), names, F.col("year")).alias("key"))
        .filter("key is not null")
        .groupBy("key").agg(F.min(F.struct("kind", "id")).alias("best"), F.count(F.lit(1)).alias("candidates"))
    )
    unlinked = canonicalize_links(scanned, base).filter(~F.col("link_kind").isin(*LINK_KINDS)).select("row_id")
    rows = scanned.join(unlinked, "row_id", "left_semi").select("row_id", _text_key(F.col("album"), F.col("artist"), F.col("year")).alias("key"))
    return rows.filter("key is not null").join(known, "key").select(
        "row_id",
        F.col("best.kind").alias("link_kind"),
        F.col("best.id").alias("link_id"),
        record_url(base, F.col("best.kind"), F.col("best.id")).alias("discogs_url"),
        "candidates",
    )
