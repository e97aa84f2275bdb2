"""Enrichment from stored metadata: release dates, artwork and linked cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.config import BASE_URL
from cratedig.functions.numbers import partial_date
from cratedig.functions.text import protect_title, sorted_tag_set, wrap_image
from cratedig.functions.links import with_link_key
from cratedig.operators.metadata import artist_credit_columns, attach_records, store_records
from cratedig.operators.parse import annotate


def _january_first(year: Column) -> Column:
    ok = (year >= 1) & (year <= 9999)
    return F.when(ok, F.try_to_date(F.format_string("%04d-01-01", year), "yyyy-MM-dd"))


def release_date_column(
    master: Column,
    release: Column,
    sheet_year: Column,
    m_date: Column | None = None,
    r_date: Column | None = None,
    release_only: Column | None = None,
) -> Column:
    """Best release date of an album from its attached records.

    Both records: the release's ``released`` when it and the master's
    ``year`` parse to the same year.  Master only: its year.  Release only:
    its ``release`` key when present, else its year.  Anything unresolved
    falls back to 1 January of the sheet year.
    """
    fallback = _january_first(sheet_year)
    if m_date is None:
        m_date = partial_date(master["year"])
    if r_date is None:
        r_date = partial_date(release["released"])
    both = F.when(
        m_date.isNotNull() & r_date.isNotNull() & (F.year(m_date) == F.year(r_date)), r_date
    )
    if release_only is None:
        release_only = F.when(
            release["has_release_key"], partial_date(release["release"])
        ).otherwise(partial_date(release["year"]))
    return (
        F.when(master.isNotNull() & release.isNotNull(), F.coalesce(both, fallback))
        .when(master.isNotNull(), F.coalesce(m_date, fallback))
        .when(release.isNotNull(), F.coalesce(release_only, fallback))
        .otherwise(fallback)
    )


def enrichment_frame(
    scanned: DataFrame, store: DataFrame, base: str = BASE_URL, wrapped: bool = False
) -> DataFrame:
    """Every scanned row with its canonical link, validity, attached records
    and the values enrichment would write.

    ``wrapped`` says the cells still hold ``=T("…")`` wrappers (they are
    unwrapped for parsing only).
    """
    annotated = annotate(scanned, unwrap=wrapped)
    rows = with_link_key(annotated, F.col("discogs_url"), base).withColumn(
        "valid", F.col("error").isNull()
    )
    attached = attach_records(rows, store_records(store))
    master, release = F.col("master"), F.col("release")
    attached = attached.select(
        "*",
        partial_date(master["year"]).alias("_m_date"),
        partial_date(release["released"]).alias("_r_date"),
        F.when(release["has_release_key"], partial_date(release["release"]))
        .otherwise(partial_date(release["year"]))
        .alias("_r_only"),
    )
    m_image, r_image = master["image_uri"], release["image_uri"]
    picked = (
        F.when(m_image.isNotNull(), wrap_image(m_image))
        .when(r_image.isNotNull(), wrap_image(r_image))
    )
    frame = attached.select(
        "*",
        release_date_column(
            master, release, F.col("year_value"), F.col("_m_date"), F.col("_r_date"), F.col("_r_only")
        ).alias("release_date"),
        F.coalesce(picked, F.col("album_artwork")).alias("picked_artwork"),
        picked.isNotNull().alias("from_metadata"),
    )
    return frame.drop("_m_date", "_r_date", "_r_only")


def release_dates(scanned: DataFrame, store: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Best release date of every valid album."""
    frame = enrichment_frame(scanned, store, base)
    return frame.filter("valid").select("row_id", "release_date")


def year_conflicts(scanned: DataFrame, store: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Valid entries whose sheet year differs from their release date's year."""
    frame = enrichment_frame(scanned, store, base)
    return frame.filter(
        F.col("valid") & (F.year("release_date") != F.col("year_value"))
    ).select(
        "row_id",
        F.col("year_value").alias("sheet_year"),
        F.year("release_date").alias("release_year"),
    )


def pick_artwork(scanned_wrapped: DataFrame, store: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Cover artwork of each valid linked album: the master's first image,
    else the release's, else the sheet's own cell exactly as stored."""
    frame = enrichment_frame(scanned_wrapped, store, base, wrapped=True)
    return frame.filter(
        F.col("valid") & F.col("link_kind").isin("master", "release")
    ).select(
        "row_id", F.col("picked_artwork").alias("album_artwork"), "from_metadata"
    )


def usable_record(linked: Column) -> Column:
    return linked["title"].isNotNull() & (F.coalesce(F.size(linked["artists"]), F.lit(0)) > 0)


def enriched_cells(frame: DataFrame) -> list[Column]:
    """The nine refreshable cells of an enrichment frame row whose linked
    record is usable (title and at least one artist)."""
    linked = F.col("linked")
    names, ids = artist_credit_columns(linked["artists"])
    valid = F.col("valid")
    return [
        protect_title(linked["title"]).alias("album"),
        names.alias("artist"),
        F.when(valid, F.year("release_date").cast("string"))
        .otherwise(F.col("year"))
        .alias("year"),
        F.when(valid, F.col("picked_artwork")).otherwise(F.col("album_artwork")).alias(
            "album_artwork"
        ),
        F.col("canonical_url").alias("discogs_url"),
        ids.alias("main_artist_id"),
        sorted_tag_set(linked["genres"]).alias("genres"),
        sorted_tag_set(linked["styles"]).alias("styles"),
    ]


def enrich_linked(scanned_wrapped: DataFrame, store: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Linked rows rewritten from their own record (title, artists, ids,
    genres, styles), plus year and artwork when the row parses."""
    frame = enrichment_frame(scanned_wrapped, store, base, wrapped=True)
    return frame.filter(usable_record(F.col("linked"))).select(
        "row_id", *enriched_cells(frame)
    ).select(
        "row_id",
        "album",
        "artist",
        "year",
        "album_artwork",
        "discogs_url",
        "main_artist_id",
        "genres",
        "styles",
    )
