"""Cover images: point artwork at the mirror, plan uploads, maintain the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import MIRROR_PREFIX
from cratedig.functions import sqltext as _sql
from cratedig.functions.links import url_path
from cratedig.functions.text import (
    IMAGE_FORMULA_START,
    album_slug,
    slug,
    strip,
    unwrap_image,
    wrap_image,
)

INDEX_COLUMNS = ("album_id", "object_key", "not_found")
# Content type of each image extension that may be mirrored.
CONTENT_TYPES = {"jpg": "image/jpg", "jpeg": "image/jpg", "png": "image/png"}


def with_slug(rows: DataFrame) -> DataFrame:
    """Add ``album_id``: the image-index key of each row's stored cells."""
    return rows.withColumn(
        "album_id",
        album_slug(F.col("album"), F.col("artist"), F.col("year"), F.col("discogs_url")),
    )


def mirrored_artwork(rows: DataFrame, index: DataFrame, prefix: str = MIRROR_PREFIX) -> DataFrame:
    """Rows with ``album_id``, the new ``album_artwork`` and ``rewritten``.

    A left equi-join on the slug against the index, which is unique on
    album_id, so row counts never change.
    """
    mirrored = index.filter(~F.col("not_found") & F.col("object_key").isNotNull()).select(
        F.col("album_id").alias("_slug"), F.col("object_key").alias("_key")
    )
    keyed = with_slug(rows)
    joined = keyed.join(mirrored, F.col("album_id") == F.col("_slug"), "left")
    formula = strip(F.col("album_artwork")).startswith(IMAGE_FORMULA_START)
    rewrite = formula & F.col("_key").isNotNull()
    target = wrap_image(F.concat(F.lit(prefix.rstrip("/") + "/"), F.col("_key")))
    return joined.withColumn(
        "album_artwork", F.when(rewrite, target).otherwise(F.col("album_artwork"))
    ).withColumn("rewritten", rewrite).drop("_slug", "_key")


def rewrite_artwork(rows: DataFrame, index: DataFrame, prefix: str = MIRROR_PREFIX) -> DataFrame:
    """Artwork pointed at the image mirror where the row's slug is indexed."""
    return mirrored_artwork(rows, index, prefix).select(
        "row_id", "album_id", "album_artwork", "rewritten"
    )


def plan_uploads(rows: DataFrame, index: DataFrame) -> DataFrame:
    """The upload manifest: artwork whose slug is not indexed, one per slug
    from its first eligible row, with source URL, object key and type."""
    keyed = with_slug(rows)
    url = unwrap_image(strip(F.col("album_artwork")))
    path = url_path(url)
    last_segment = F.substring_index(path, "/", -1)
    ext = F.regexp_extract(last_segment, r"\A.*\.([^.]*)\z", 1)
    types = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])
    candidates = (
        keyed.filter(strip(F.col("album_artwork")).startswith(IMAGE_FORMULA_START))
        .select(
            "album_id",
            "row_id",
            url.alias("source_url"),
            slug(F.translate(path, "/", "_"), allow_period=True).alias("object_key"),
            F.try_element_at(types, ext).alias("content_type"),
        )
        .filter((F.col("source_url") != "") & F.col("content_type").isNotNull())
        .join(index.select("album_id"), "album_id", "left_anti")
    )
    first = candidates.groupBy("album_id").agg(
        F.min(F.struct("row_id", "source_url", "object_key", "content_type")).alias("f")
    )
    return first.select("album_id", "f.row_id", "f.source_url", "f.object_key", "f.content_type")


def event_summary(events: DataFrame) -> DataFrame:
    """Per album_id: first upload time, last upload (time, key) and last
    override time.  Plain min/max aggregates, so they combine map-side and
    do not depend on arrival order."""
    upload = F.col("action") == "upload"
    override = F.col("action") == "override"
    return events.groupBy("album_id").agg(
        F.min(F.when(upload, F.col("done_at"))).alias("first_upload_at"),
        F.max(F.when(upload, F.struct("done_at", "object_key"))).alias("last_upload"),
        F.max(F.when(override, F.col("done_at"))).alias("last_override_at"),
    )


def apply_event_summary(index: DataFrame, summary: DataFrame) -> DataFrame:
    """The index after every event of ``summary`` took effect in done_at order
    (ties: upload before override, then object key).

    An override is valid when the slug was indexed before it: present in the
    given index or uploaded no later than the override.  The entry ends as
    the last valid event left it.
    """
    base = index.select(*INDEX_COLUMNS, F.lit(True).alias("_indexed"))
    joined = base.join(summary, "album_id", "full_outer")
    indexed = F.coalesce(F.col("_indexed"), F.lit(False))
    last_override = F.col("last_override_at")
    override_valid = last_override.isNotNull() & (
        indexed | (F.col("first_upload_at") <= last_override)
    )
    last_upload = F.col("last_upload")
    override_last = override_valid & (
        last_upload.isNull() | (last_override >= last_upload["done_at"])
    )
    key = (
        F.when(override_last, F.col("album_id"))
        .when(last_upload.isNotNull(), last_upload["object_key"])
        .otherwise(F.col("object_key"))
    )
    touched = override_last | last_upload.isNotNull()
    return joined.filter(indexed | touched).select(
        "album_id",
        key.alias("object_key"),
        F.when(touched, F.lit(False)).otherwise(F.col("not_found")).alias("not_found"),
    )


def upsert_image_index(index: DataFrame, events: DataFrame) -> DataFrame:
    """Apply finished uploads and manual overrides to the image index."""
    return apply_event_summary(index, event_summary(events))


def rejected_overrides(index: DataFrame, events: DataFrame) -> DataFrame:
    """Overrides of slugs that were not indexed when they happened."""
    first_upload = events.filter(F.col("action") == "upload").groupBy("album_id").agg(
        F.min("done_at").alias("first_upload_at")
    )
    overrides = events.filter(F.col("action") == "override")
    return (
        overrides.join(index.select("album_id"), "album_id", "left_anti")
        .join(first_upload, "album_id", "left")
        .filter(F.col("first_upload_at").isNull() | (F.col("first_upload_at") > F.col("done_at")))
        .select("album_id", "done_at")
    )


def override_image_upload(index: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Manual overrides checked against the index as given.

    Returns (decisions, new index): one decision per override row, accepted
    when the slug is in the index; accepted slugs get their own slug as the
    object key and ``not_found`` false.
    """
    overrides = events.filter(F.col("action") == "override").select("album_id", "done_at")
    known = index.select("album_id", F.lit(True).alias("_known"))
    decisions = overrides.join(known, "album_id", "left").select(
        "album_id", "done_at", F.coalesce(F.col("_known"), F.lit(False)).alias("accepted")
    )
    accepted = decisions.filter("accepted").select("album_id").distinct().withColumn("_hit", F.lit(True))
    updated = index.join(accepted, "album_id", "left").select(
        "album_id",
        F.when(F.col("_hit"), F.col("album_id")).otherwise(F.col("object_key")).alias("object_key"),
        F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("not_found")).alias("not_found"),
    )
    return decisions, updated


def image_index_orphans(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Index entries whose slug matches no current sheet row (anti-join)."""
    slugs = with_slug(rows).select("album_id")
    return index.join(slugs, "album_id", "left_anti").select(*INDEX_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names).
def _slug_sql(raw: str) -> str:
    kept = f"regexp_replace({_sql.strip(raw)}, '[^A-Za-z0-9 ]', '', 'g')"
    return f"lower(replace({kept}, ' ', '_'))"


_STORED = f"""WITH scanned AS ({_sql.scanned_cte(unwrap_cells=False)}),
s AS (SELECT *, {_slug_sql(
    "CASE WHEN " + _sql.strip("discogs_url") + " = '' THEN concat_ws(' ', album, artist, year) "
    "ELSE concat_ws(' ', album, artist, year, string_split(discogs_url, '/')[-1]) END"
)} AS album_id FROM scanned)"""

IMAGE_INDEX_ORPHANS_SQL = f"""{_STORED}
SELECT album_id, object_key, not_found FROM image_index
WHERE album_id NOT IN (SELECT album_id FROM s)"""

REWRITE_ARTWORK_SQL = f"""{_STORED},
m AS (SELECT album_id, object_key FROM image_index WHERE NOT not_found AND object_key IS NOT NULL)
SELECT s.row_id, s.album_id,
  CASE WHEN starts_with({_sql.strip('s.album_artwork')}, '=IMAGE(') AND m.object_key IS NOT NULL
       THEN '=IMAGE("' || {_sql.q(MIRROR_PREFIX + '/')} || m.object_key || '")'
       ELSE s.album_artwork END AS album_artwork,
  coalesce(starts_with({_sql.strip('s.album_artwork')}, '=IMAGE(') AND m.object_key IS NOT NULL, false)
    AS rewritten
FROM s LEFT JOIN m ON s.album_id = m.album_id"""
