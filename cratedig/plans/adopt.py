"""Taking a newly published catalogue into one's own sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.config import BASE_URL, SHEET_COLUMNS
from cratedig.functions.links import with_link_key
from cratedig.functions.text import join_list, split_list, strip, unwrap_text
from cratedig.operators.links import LINK_KINDS
from cratedig.operators.ordering import dense_positions
from cratedig.sources.sheet import scan_sheet

TITLE = ("album", "artist", "year")


def _identified(rows: DataFrame, base: str) -> DataFrame:
    """Add ``_same``, equal for rows of one entry: the canonical link, else
    title, artists and year without wrappers and outer white space."""
    keyed = with_link_key(rows, F.col("discogs_url"), base, prefix="_")
    linked = F.col("_link_kind").isin(*LINK_KINDS)
    parts = [F.when(linked, F.col("_canonical_url")).otherwise(F.lit("")).alias("link")]
    parts += [F.when(linked, F.lit("")).otherwise(strip(unwrap_text(F.col(c)))).alias(c) for c in TITLE]
    return keyed.withColumn("_same", F.struct(*parts)).drop("_link_kind", "_link_id", "_canonical_url")


def _published_entries(published: DataFrame) -> DataFrame:
    """One row per identity: its first record's cells and line, and the distinct
    reasons of all its records in line order.

    Each reason is reduced to its first place before the reasons of an identity
    meet, so an array holds no more than the distinct reasons, however often
    an entry was published."""
    first = published.groupBy("_same").agg(F.min_by(F.struct("line", *SHEET_COLUMNS), "line").alias("first"))
    places = published.select("_same", "line", F.posexplode(split_list(F.col("reason"))).alias("place", "name"))
    reasons = (
        places.groupBy("_same", "name").agg(F.min(F.struct("line", "place")).alias("at"))
        .groupBy(F.col("_same").alias("_named")).agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("found"))
    )
    return first.join(reasons, F.col("_same") == F.col("_named"), "left").select(
        "_same", "first", F.coalesce(F.col("found.name"), F.array().cast("array<string>")).alias("published_reasons")
    )


def _with_missing(reason: Column, published: Column) -> Column:
    """The reason cell with the published reasons that it lacks at its end; as it is when it lacks none."""
    own = F.array_distinct(split_list(reason))
    missing = F.array_except(published, own)
    return F.when(F.size(missing) > 0, join_list(F.concat(own, missing))).otherwise(reason)


def adopt_published(own: DataFrame, published: DataFrame, base: str = BASE_URL) -> DataFrame:
    """The sheet ``own`` brought up to date with the published records
    (``line`` and the sheet's cells).

    Own rows keep their cells, scores and dates included, and gain the
    published reasons that they lack.  Entries that the sheet does not have
    follow after its largest ``row_id`` in line order, marked ``added``.
    Adopting the same records again changes nothing.
    """
    mine = _identified(scan_sheet(own, unwrap=False), base)
    # Numbering reads these rows more than once; the join to own rows also uses them.
    entries = _published_entries(_identified(published, base)).checkpoint()
    kept = mine.join(entries.select("_same", "published_reasons"), "_same", "left").select(
        "row_id",
        *[_with_missing(F.col(c), F.col("published_reasons")).alias(c) if c == "reason" else F.col(c) for c in SHEET_COLUMNS],
        F.lit(False).alias("added"),
    )
    new = entries.join(mine.select("_same").distinct(), "_same", "left_anti").select("first.*", "published_reasons")
    top = F.coalesce(own.select(F.max("row_id")).scalar(), F.lit(0))
    added = dense_positions(new, "line", "position").select(
        (top + F.col("position")).alias("row_id"),
        *[join_list(F.col("published_reasons")).alias(c) if c == "reason" else F.col(c) for c in SHEET_COLUMNS],
        F.lit(True).alias("added"),
    )
    return kept.unionByName(added)
