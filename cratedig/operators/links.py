"""Link clean-up: canonical links, list cells and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import BASE_URL
from cratedig.functions import sqltext as _sql
from cratedig.functions.links import record_url, spread_null, with_link_key
from cratedig.functions.text import is_blank, normalize_list

LINK_KINDS = ("master", "release")


def canonicalize_links(scanned: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Every row's link in canonical ``{base}/{kind}/{id}`` form with its
    (kind, id) join key; blank links stay blank, unknown links pass."""
    keyed = with_link_key(scanned.select("row_id", "discogs_url"), F.col("discogs_url"), base)
    return keyed.select(
        "row_id", "link_kind", "link_id", F.col("canonical_url").alias("discogs_url")
    )


def unknown_link_issues(links: DataFrame) -> DataFrame:
    """Issues for links that are neither master nor release links."""
    return links.filter(F.col("link_kind") == "unknown").select(
        "row_id",
        F.lit("error").alias("severity"),
        F.lit("unknown_link").alias("code"),
        F.col("discogs_url").alias("value"),
    )


def normalize_lists(scanned: DataFrame) -> DataFrame:
    """List cells in canonical ``a; b`` form: reasons on every row, genres
    and styles on rows without a link."""
    unlinked = is_blank(F.col("discogs_url"))
    return scanned.select(
        "row_id",
        normalize_list(F.col("reason")).alias("reason"),
        F.when(unlinked, normalize_list(F.col("genres"))).otherwise(F.col("genres")).alias("genres"),
        F.when(unlinked, normalize_list(F.col("styles"))).otherwise(F.col("styles")).alias("styles"),
    )


def resolve_to_master(
    links: DataFrame, records: DataFrame, base: str = BASE_URL
) -> DataFrame:
    """Release links whose stored release record names a master become that
    master's link.  One equi-join on the release id against the store."""
    releases = records.filter(
        (F.col("kind") == "release") & F.col("master_id").isNotNull()
    ).select(F.col("id").alias("_rid"), F.col("master_id").alias("_master"))
    linked = links.filter(F.col("link_kind").isin(*LINK_KINDS))
    joined = linked.join(
        releases,
        spread_null(F.when(F.col("link_kind") == "release", F.col("link_id")), F.col("row_id")) == F.col("_rid"),
        "left",
    )
    resolved = F.col("_master").isNotNull()
    return joined.select(
        "row_id",
        F.when(resolved, record_url(base, F.lit("master"), F.col("_master")))
        .otherwise(F.col("discogs_url"))
        .alias("discogs_url"),
        resolved.alias("resolved"),
    )


def duplicate_links(compared: DataFrame) -> DataFrame:
    """Rows whose link already appeared on a row with a smaller row_id.

    ``compared`` holds (row_id, discogs_url) of master and release links.
    The first row of each link comes from a partially aggregated ``groupBy``
    that is joined back, so a link repeated on a third of the sheet never
    lands in a single task.
    """
    firsts = compared.groupBy("discogs_url").agg(F.min("row_id").alias("first_row_id"))
    return (
        compared.join(firsts, "discogs_url", "inner")
        .filter(F.col("row_id") > F.col("first_row_id"))
        .select("row_id", "discogs_url", "first_row_id")
    )


# Reference SQL (DuckDB, tables as views under their names).
_KIND, _ID = _sql.canonical_key("u")
_LINKS = f"""WITH scanned AS ({_sql.scanned_cte()}),
l AS (SELECT row_id, {_sql.strip('discogs_url')} AS u FROM scanned),
k AS (SELECT row_id, u, {_KIND} AS link_kind, {_ID} AS id FROM l)"""

CANONICALIZE_LINKS_SQL = f"""{_LINKS}
SELECT row_id, link_kind, CASE WHEN link_kind IN ('master', 'release') THEN id END AS link_id,
  CASE WHEN link_kind IN ('master', 'release') THEN {_sql.q(BASE_URL + '/')} || link_kind || '/' || id
       WHEN link_kind = 'none' THEN '' ELSE u END AS discogs_url
FROM k"""

NORMALIZE_LISTS_SQL = f"""WITH scanned AS ({_sql.scanned_cte()})
SELECT row_id, array_to_string({_sql.split_list('reason')}, '; ') AS reason,
  CASE WHEN {_sql.strip('discogs_url')} = '' THEN array_to_string({_sql.split_list('genres')}, '; ')
       ELSE genres END AS genres,
  CASE WHEN {_sql.strip('discogs_url')} = '' THEN array_to_string({_sql.split_list('styles')}, '; ')
       ELSE styles END AS styles
FROM scanned"""

DUPLICATE_LINKS_SQL = f"""WITH c AS ({CANONICALIZE_LINKS_SQL}),
f AS (SELECT row_id, discogs_url, min(row_id) OVER (PARTITION BY discogs_url) AS first_row_id
      FROM c WHERE link_kind IN ('master', 'release'))
SELECT row_id, discogs_url, first_row_id FROM f WHERE row_id > first_row_id"""
