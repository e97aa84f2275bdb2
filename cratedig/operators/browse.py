"""Browsing the sheet: what to hear next, top-rated, filters and descriptors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.config import PERSONAL_REASONS, SHEET_COLUMNS
from cratedig.functions.text import WHITESPACE_CLASS, extract_name, is_blank, strip
from cratedig.functions import sqltext as _sql
from cratedig.operators.parse import (
    _PARSED,
    LIST_SOURCES,
    VALID_ENTRIES_SQL,
    album_fields,
    valid_annotated,
)

# Reason used by the descriptor filter job when none is given.
DEFAULT_DESCRIPTOR = "Critics Poll Top 500"
EXTRACT_CELLS = (
    "album",
    "artist",
    "year",
    "reason",
    "discogs_url",
    "main_artist_id",
    "genres",
    "styles",
)


def _queued(scanned: DataFrame) -> DataFrame:
    return scanned.filter(is_blank(F.col("score")))


def print_next(scanned: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows, in sheet order, whose score cell is blank.

    Plans as TakeOrderedAndProject: every task keeps its own ``n`` best rows
    and only those are merged, so the cost does not grow with the sheet.
    """
    return (
        _queued(scanned)
        .select("row_id", "album", "artist", "year")
        .orderBy("row_id")
        .limit(n)
    )


def print_next_random(scanned: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """``n`` queued rows drawn without replacement by a seeded hash order.

    The hash of (seed, row_id) gives each row a pseudo-random position
    independent of partitioning; the smallest ``n`` positions win.
    """
    return (
        _queued(scanned)
        .select(
            "row_id",
            "album",
            "artist",
            "year",
            F.xxhash64(F.lit(seed).cast("bigint"), "row_id").alias("_draw"),
        )
        .orderBy("_draw", "row_id")
        .limit(n)
        .drop("_draw")
    )


def top_rated(entries: DataFrame, t: float = 9, n: int = 5) -> DataFrame:
    """The first ``n`` entries in sheet order scoring at least ``t``."""
    return (
        entries.filter(F.col("score") >= t)
        .select(
            "row_id",
            F.concat(F.col("album_name"), F.lit(" - "), F.col("cover_artists")).alias("line"),
            "score",
        )
        .orderBy("row_id")
        .limit(n)
    )


def is_personal(reason):
    """A reason cell listing only personal reasons (split at commas and the
    white space touching them, compared lower-cased)."""
    parts = F.split(reason, f"{WHITESPACE_CLASS}*,{WHITESPACE_CLASS}*")
    return F.forall(parts, lambda p: F.lower(p).isin(*PERSONAL_REASONS))


def drop_personal(scanned: DataFrame) -> DataFrame:
    """Rows that are on the sheet for a chart, list or award, not only for
    personal reasons.  A filter: no shuffle, order and cells unchanged."""
    return scanned.filter(~is_personal(F.col("reason"))).select("row_id", *SHEET_COLUMNS)


def filter_by_descriptor(
    scanned: DataFrame, value: str, column: str = "reasons"
) -> DataFrame:
    """Valid rows whose parsed ``column`` list holds ``value`` exactly."""
    source = LIST_SOURCES[column]
    return valid_annotated(scanned).filter(F.array_contains(F.col(source), value)).select(
        "row_id", *EXTRACT_CELLS
    )


def distinct_descriptors(entries: DataFrame, column: str = "reasons") -> DataFrame:
    """Distinct elements of a list column over all valid entries."""
    return entries.select(F.explode(F.col(column)).alias("value")).distinct()


def next_up_by_reason(scanned: DataFrame, n: int = 10) -> DataFrame:
    """For every reason, its ``n`` queued entries with the smallest row_id.

    ``row_number() <= n`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a reason held by a third of the sheet still moves only
    ``n`` rows per task.
    """
    annotated = valid_annotated(scanned).filter(strip(F.col("score")) == "")
    fields = annotated.select(*album_fields(annotated))
    per_reason = fields.select(
        F.explode(F.array_distinct("reasons")).alias("reason"),
        "row_id",
        "album_name",
        "cover_artists",
        "year",
    )
    w = Window.partitionBy("reason").orderBy("row_id")
    return (
        per_reason.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("reason", "rank", "row_id", "album_name", "cover_artists", "year")
    )


def fallback_key_duplicates(scanned: DataFrame) -> DataFrame:
    """Rows sharing stripped title, artist and year with another row.

    Groups are summarised by a partially aggregated ``groupBy`` (one row per
    key) and joined back, so a key held by a huge number of rows never has
    to sit in one task; AQE splits a skewed join partition.
    """
    keyed = scanned.select(
        "row_id",
        strip(F.col("album")).alias("k_album"),
        strip(F.col("artist")).alias("k_artist"),
        strip(F.col("year")).alias("k_year"),
    )
    keys = ["k_album", "k_artist", "k_year"]
    groups = (
        keyed.groupBy(*keys)
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    return keyed.join(groups, keys, "inner").select("row_id", "first_row_id", "group_size")


def extract_name_collisions(entries: DataFrame) -> DataFrame:
    """Extract names reached by two or more distinct reasons."""
    reasons = distinct_descriptors(entries, "reasons")
    return (
        reasons.select(extract_name(F.col("value")).alias("name"), F.col("value"))
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("value")).alias("reasons"))
        .filter(F.size("reasons") >= 2)
    )


# Reference SQL (DuckDB, tables as views under their names).
_SCANNED = f"WITH scanned AS ({_sql.scanned_cte()})"

PRINT_NEXT_SQL = f"""{_SCANNED}
SELECT row_id, album, artist, year FROM scanned WHERE {_sql.strip('score')} = ''
ORDER BY row_id LIMIT 10"""

TOP_RATED_SQL = f"""WITH a AS ({VALID_ENTRIES_SQL})
SELECT row_id, album_name || ' - ' || cover_artists AS line, score FROM a
WHERE score >= 9 ORDER BY row_id LIMIT 5"""

_PERSONAL_PARTS = (
    f"regexp_split_to_array(reason, {_sql.q(WHITESPACE_CLASS + '*,' + WHITESPACE_CLASS + '*')})"
)
DROP_PERSONAL_SQL = f"""{_SCANNED}
SELECT * FROM scanned
WHERE NOT list_bool_and(list_transform({_PERSONAL_PARTS},
  lambda x: lower(x) IN ('manual', 'relation', 'recommendation')))"""

FILTER_BY_DESCRIPTOR_SQL = f"""{_PARSED}
SELECT row_id, album, artist, year, reason, discogs_url, main_artist_id, genres, styles
FROM p WHERE error IS NULL AND list_contains(reasons, {_sql.q(DEFAULT_DESCRIPTOR)})"""

DISTINCT_DESCRIPTORS_SQL = f"""WITH a AS ({VALID_ENTRIES_SQL})
SELECT DISTINCT unnest(reasons) AS value FROM a"""

NEXT_UP_BY_REASON_SQL = f"""WITH e AS (
  SELECT DISTINCT unnest(reasons) AS reason, row_id, s_album AS album_name,
         s_artist AS cover_artists, year_value AS year
  FROM ({_PARSED} SELECT * FROM p WHERE error IS NULL AND s_score = '') q),
r AS (SELECT *, row_number() OVER (PARTITION BY reason ORDER BY row_id) AS rank FROM e)
SELECT reason, CAST(rank AS INTEGER) AS rank, row_id, album_name, cover_artists, year
FROM r WHERE rank <= 10"""

FALLBACK_KEY_DUPLICATES_SQL = f"""{_SCANNED},
k AS (SELECT row_id, {_sql.strip('album')} AS a, {_sql.strip('artist')} AS b,
             {_sql.strip('year')} AS y FROM scanned),
g AS (SELECT *, min(row_id) OVER (PARTITION BY a, b, y) AS first_row_id,
             count(*) OVER (PARTITION BY a, b, y) AS group_size FROM k)
SELECT row_id, first_row_id, group_size FROM g WHERE group_size >= 2"""

EXTRACT_NAME_COLLISIONS_SQL = f"""WITH d AS ({DISTINCT_DESCRIPTORS_SQL}),
n AS (SELECT regexp_replace(value, {_sql.q(WHITESPACE_CLASS + '|[&/]')}, '_', 'g') AS name, value FROM d)
SELECT name, list_sort(list(value)) AS reasons FROM n GROUP BY name HAVING count(*) >= 2"""
