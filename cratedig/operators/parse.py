"""Typed entries and row validation.

A sheet row becomes an album when its cells parse.  The rules run in a fixed
order; the first error ends a row's checks, warnings do not.  Everything is a
per-row projection, so parsing never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.config import DROP_MARKERS, SHEET_COLUMNS
from cratedig.functions import sqltext as _sql
from cratedig.functions.numbers import parse_decimal, parse_int, parse_long, serial_to_date
from cratedig.functions.text import (
    IMAGE_FORMULA_START,
    split_list,
    strip,
    unwrap_image,
    unwrap_text,
)

# Album fields and the annotated columns they come from.
ALBUM_FIELDS = (
    ("row_id", "row_id"),
    ("score", "score_value"),
    ("note", "note"),
    ("listened_on", "listened_date"),
    ("album_name", "album_name"),
    ("album_artwork_url", "album_artwork_url"),
    ("cover_artists", "cover_artists"),
    ("discogs_url", "link"),
    ("year", "year_value"),
    ("reasons", "reasons"),
    ("genres", "genre_list"),
    ("styles", "style_list"),
    ("main_artists", "main_artists"),
)
ALBUM_COLUMNS = tuple(name for name, _ in ALBUM_FIELDS)


def album_fields(annotated: DataFrame) -> list[Column]:
    """The album columns of an annotated frame, under their album names."""
    return [F.col(src).alias(name) for name, src in ALBUM_FIELDS]
# Parsed list columns of an annotated frame by album field name.
LIST_SOURCES = {"reasons": "reasons", "genres": "genre_list", "styles": "style_list"}

_ISSUE = "struct<severity:string,code:string,value:string>"


def _issue(cond: Column, severity: str, code: str, value: Column) -> Column:
    return F.when(
        cond, F.struct(F.lit(severity).alias("severity"), F.lit(code).alias("code"), value.alias("value"))
    )


def annotate(scanned: DataFrame, unwrap: bool = False) -> DataFrame:
    """Keep the scanned cells and add the parsed album fields, ``error`` (the
    first error code, null for a valid row) and ``issues`` (warnings and the
    error as structs).  Pass ``unwrap=True`` when the cells still hold
    ``=T("…")`` wrappers: parsing always reads unwrapped text."""
    s = {c: f"s_{c}" for c in SHEET_COLUMNS}
    stripped = scanned.select(
        "*",
        *[
            strip(unwrap_text(F.col(c)) if unwrap else F.col(c)).alias(s[c])
            for c in SHEET_COLUMNS
        ],
    )
    score_txt, year_txt, date_txt = F.col(s["score"]), F.col(s["year"]), F.col(s["listened_on"])
    art_txt, ids_txt = F.col(s["album_artwork"]), F.col(s["main_artist_id"])

    typed = stripped.select(
        "*",
        parse_decimal(score_txt).alias("score_value"),
        F.when(score_txt.isin(*DROP_MARKERS), score_txt).alias("note"),
        F.when(year_txt == "", F.lit(1)).otherwise(parse_int(year_txt)).alias("year_value"),
        serial_to_date(date_txt).alias("listened_date"),
        F.transform(split_list(ids_txt), parse_long).alias("main_artists"),
    )
    score, year, listened_on = F.col("score_value"), F.col("year_value"), F.col("listened_date")
    has_date = date_txt != ""
    bad_ids = F.exists(F.col("main_artists"), lambda x: x.isNull())

    error = (
        F.when(year.isNull(), F.lit("bad_year"))
        .when(has_date & score.isNull(), F.lit("date_without_score"))
        .when(has_date & listened_on.isNull(), F.lit("bad_date"))
        .when(score.isNotNull() & ~has_date, F.lit("score_without_date"))
        .when(bad_ids, F.lit("bad_artist_id"))
    )
    error_value = (
        F.when(year.isNull(), year_txt)
        .when(has_date & score.isNull(), date_txt)
        .when(has_date & listened_on.isNull(), date_txt)
        .when(score.isNotNull() & ~has_date, date_txt)
        .when(bad_ids, ids_txt)
    )
    early_error = F.col("error").isNotNull() & (F.col("error") != "bad_artist_id")
    # The error columns come out of a one-row inline, so a filter on them is
    # not rewritten into copies of every parsing expression below.
    with_error = typed.select(
        "*", F.inline(F.array(F.struct(error.alias("error"), error_value.alias("error_value"))))
    )
    issues = F.array_compact(
        F.array(
            _issue(
                (score_txt != "") & score.isNull() & ~score_txt.isin(*DROP_MARKERS),
                "warning",
                "unexpected_score",
                score_txt,
            ),
            _issue(year_txt == "", "warning", "default_year", year_txt),
            _issue(
                ~early_error & ~art_txt.startswith(IMAGE_FORMULA_START),
                "warning",
                "no_artwork",
                art_txt,
            ),
            F.when(
                F.col("error").isNotNull(),
                F.struct(
                    F.lit("error").alias("severity"),
                    F.col("error").alias("code"),
                    F.col("error_value").alias("value"),
                ),
            ),
        )
    )
    return with_error.select(
        "*",
        issues.alias("issues"),
        F.col(s["album"]).alias("album_name"),
        F.col(s["artist"]).alias("cover_artists"),
        unwrap_image(art_txt).alias("album_artwork_url"),
        F.when(F.col(s["discogs_url"]) != "", F.col(s["discogs_url"])).alias("link"),
        split_list(F.col(s["reason"])).alias("reasons"),
        split_list(F.col(s["genres"])).alias("genre_list"),
        split_list(F.col(s["styles"])).alias("style_list"),
    )


def valid_annotated(scanned: DataFrame, unwrap: bool = False) -> DataFrame:
    """Annotated rows without an error (scanned cells and album fields)."""
    return annotate(scanned, unwrap).filter(F.col("error").isNull())


def parse_entries(scanned: DataFrame) -> DataFrame:
    """Valid rows as typed entries keyed by ``row_id``."""
    return valid_annotated(scanned).select(*album_fields(scanned))


def parse_issues(scanned: DataFrame, strict: bool = False) -> DataFrame:
    """One row per issue: each row's first error and its warnings.

    With ``strict`` the job fails when any row has an error.
    """
    issues = annotate(scanned).select(
        "row_id", F.inline(F.col("issues"))
    )
    if strict:
        fail_on_errors(scanned)
    return issues


def fail_on_errors(scanned: DataFrame) -> None:
    """Raise when any row has an error (an early action for strict jobs)."""
    bad = annotate(scanned).filter(F.col("error").isNotNull()).select("row_id", "error").limit(1).collect()
    if bad:
        raise ValueError(f"sheet row {bad[0]['row_id']} has error {bad[0]['error']}")


def listen_status(entries: DataFrame) -> DataFrame:
    """``dropped`` (note is a drop marker), ``listened`` (not dropped, with
    score and date) and ``dt`` (midnight of the listen date)."""
    dropped = F.coalesce(F.col("note").isin(*DROP_MARKERS), F.lit(False))
    listened = ~dropped & F.col("score").isNotNull() & F.col("listened_on").isNotNull()
    return entries.select(
        "*",
        dropped.alias("dropped"),
        listened.alias("listened"),
        F.col("listened_on").cast("timestamp_ntz").alias("dt"),
    )


def issue_counts(scanned: DataFrame) -> DataFrame:
    """Rows per (severity, code) plus ('ok', 'valid') for rows without an
    error; one scan and one partially aggregated shuffle."""
    valid = F.when(
        F.col("error").isNull(),
        F.array(F.struct(F.lit("ok").alias("severity"), F.lit("valid").alias("code"), F.lit(None).cast("string").alias("value"))),
    ).otherwise(F.array().cast(f"array<{_ISSUE}>"))
    entries = annotate(scanned).select(F.explode(F.concat(F.col("issues"), valid)).alias("i"))
    return entries.groupBy(
        F.col("i.severity").alias("severity"), F.col("i.code").alias("code")
    ).agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB, tables as views under their names).

_PARSED = f"WITH scanned AS ({_sql.scanned_cte()}), {_sql.parsed_cte()}"

SCAN_SHEET_SQL = _sql.scanned_cte()

PARSE_ISSUES_SQL = f"""{_PARSED}
SELECT row_id, 'warning' AS severity, 'unexpected_score' AS code, s_score AS value FROM p
 WHERE s_score <> '' AND score_value IS NULL AND s_score NOT IN ('nope', 'cant find')
UNION ALL SELECT row_id, 'warning', 'default_year', s_year FROM p WHERE s_year = ''
UNION ALL SELECT row_id, 'warning', 'no_artwork', s_album_artwork FROM p
 WHERE (error IS NULL OR error = 'bad_artist_id') AND NOT starts_with(s_album_artwork, '=IMAGE(')
UNION ALL SELECT row_id, 'error', error,
  CASE error WHEN 'bad_year' THEN s_year WHEN 'bad_artist_id' THEN s_main_artist_id
       ELSE s_listened_on END FROM p WHERE error IS NOT NULL"""

ISSUE_COUNTS_SQL = f"""SELECT severity, code, count(*) AS rows FROM ({PARSE_ISSUES_SQL}) i
GROUP BY severity, code
UNION ALL
SELECT 'ok', 'valid', count(*) FROM ({_PARSED} SELECT row_id FROM p WHERE error IS NULL) v"""

VALID_ENTRIES_SQL = f"""{_PARSED}
SELECT row_id, score_value AS score, note, listened_date AS listened_on, s_album AS album_name,
  CASE WHEN starts_with(s_album_artwork, '=IMAGE(')
       THEN trim(trim(s_album_artwork[8:length(s_album_artwork) - 1], '"'), '''')
       ELSE '' END AS album_artwork_url,
  s_artist AS cover_artists, NULLIF(s_discogs_url, '') AS discogs_url, year_value AS year,
  reasons, genre_list AS genres, style_list AS styles, main_artists
FROM p WHERE error IS NULL"""

LISTEN_STATUS_SQL = f"""WITH a AS ({VALID_ENTRIES_SQL})
SELECT row_id, coalesce(note IN ('nope', 'cant find'), false) AS dropped,
  (NOT coalesce(note IN ('nope', 'cant find'), false)) AND score IS NOT NULL
    AND listened_on IS NOT NULL AS listened,
  CAST(listened_on AS TIMESTAMP) AS dt
FROM a"""
