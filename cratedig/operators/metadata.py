"""The metadata store: newest valid fetch per record, work lists and credits."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.config import BASE_URL, METADATA_MAX_AGE_DAYS
from cratedig.functions import sqltext as _sql
from cratedig.functions.links import record_url, spread_null
from cratedig.functions.text import strip
from cratedig.operators.links import LINK_KINDS
from cratedig.sources.kept import KeptTable, table_keys
from cratedig.sources.metadata import classify_metadata, parse_payload

STORE_SCHEMA = "kind string, id bigint, url string, payload string, fetched_at timestamp_ntz"
DEFAULT_AS_OF = _dt.datetime(2025, 7, 1)


def upsert_metadata(raw: DataFrame) -> DataFrame:
    """One row per (kind, id): the valid fetch with the greatest
    ``fetched_at``, ties broken by the greatest payload text.

    ``max`` over a (fetched_at, payload, url) struct is an ordinary
    aggregate, so it is combined map-side before the shuffle and a record
    fetched very many times costs no more than any other.  Invalid rows
    never reach the store.  Idempotent: store plus input gives the store.
    """
    return newest_fetches(classify_metadata(raw).filter(F.col("problem").isNull()))


def newest_fetches(valid: DataFrame) -> DataFrame:
    """One row per (kind, id) of valid fetches or stored records: the newest."""
    keys = table_keys(valid, "kind", "id")
    newest = valid.groupBy(*keys).agg(F.max(F.struct("fetched_at", "payload", "url")).alias("w"))
    return newest.select(*keys, "w.url", "w.payload", "w.fetched_at")


def replaced_fetches(raw: DataFrame, newer: DataFrame, since: Column) -> DataFrame:
    """What the store held before ``since`` of the records ``newer``, the (kind, id)
    of those that it fetched from then on.

    All other records are as they were, so only the earlier fetches of these few
    are compared, and the payloads of the others stay where they are.
    """
    earlier = classify_metadata(raw.filter(F.col("fetched_at") < since)).filter(F.col("problem").isNull())
    return newest_fetches(earlier.join(newer, ["kind", "id"], "left_semi"))


def metadata_store(spark: SparkSession, path: str) -> KeptTable:
    """The metadata store as a table that is kept at ``path``."""
    return KeptTable(spark, path, STORE_SCHEMA, ["kind", "id"], newest_fetches)


def store_records(store: DataFrame) -> DataFrame:
    """Typed fields of every stored record (the store is already valid)."""
    return parse_payload(store)


def wanted_keys(links: DataFrame, records: DataFrame) -> DataFrame:
    """(kind, id) of every sheet link plus the main release of each linked
    master that has a record, once each, with ``from_sheet`` telling which
    keys came from a sheet link."""
    sheet_keys = (
        links.filter(F.col("link_kind").isin(*LINK_KINDS))
        .select(F.col("link_kind").alias("kind"), F.col("link_id").alias("id"))
        .distinct()
    )
    masters = records.filter(F.col("kind") == "master").select(
        F.col("id").alias("mid"), "main_release"
    )
    main_releases = (
        sheet_keys.filter(F.col("kind") == "master")
        .join(masters, F.col("id") == F.col("mid"))
        .filter(F.col("main_release").isNotNull())
        .select(F.lit("release").alias("kind"), F.col("main_release").alias("id"))
    )
    return (
        sheet_keys.withColumn("from_sheet", F.lit(True))
        .unionByName(main_releases.withColumn("from_sheet", F.lit(False)))
        .groupBy("kind", "id")
        .agg(F.max("from_sheet").alias("from_sheet"))
    )


def plan_fetches(
    links: DataFrame,
    store: DataFrame,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    refresh: bool = False,
    base: str = BASE_URL,
) -> DataFrame:
    """The fetch work list: wanted records that are missing or stale (older
    than 224 days at ``as_of``); with ``refresh`` also every sheet link with
    a fresh record.  A new master takes two rounds: its main release becomes
    wanted once the master itself is stored."""
    records = store_records(store)
    wanted = wanted_keys(links, records)
    cutoff = F.lit(as_of.isoformat(" ")).cast("timestamp_ntz") - F.expr(f"INTERVAL {METADATA_MAX_AGE_DAYS} DAYS")
    have = store.select("kind", "id", "fetched_at")
    joined = wanted.join(have, ["kind", "id"], "left")
    status = (
        F.when(F.col("fetched_at").isNull(), F.lit("missing"))
        .when(F.col("fetched_at") < cutoff, F.lit("stale"))
        .when(F.lit(refresh) & F.col("from_sheet"), F.lit("refresh"))
    )
    return (
        joined.select("kind", "id", status.alias("status"))
        .filter(F.col("status").isNotNull())
        .select("kind", "id", record_url(base, F.col("kind"), F.col("id")).alias("url"), "status")
    )


def metadata_orphans(links: DataFrame, store: DataFrame) -> DataFrame:
    """Stored records no sheet row needs, for cache clean-up (anti-join)."""
    needed = wanted_keys(links, store_records(store)).select("kind", "id")
    return store.join(needed, ["kind", "id"], "left_anti").select(
        "kind", "id", "url", "fetched_at"
    )


def artist_credit_columns(artists):
    """(cover_artists, main_artist_id) text of a record's artists array."""
    names = F.transform(
        artists, lambda a: strip(F.regexp_replace(a["name"], r"\(\d+\)\z", ""))
    )
    ids = F.filter(F.transform(artists, lambda a: a["id"]), lambda i: i != 0)
    return (
        F.array_join(F.array_distinct(names), ", "),
        F.array_join(F.transform(ids, lambda i: i.cast("string")), "; "),
    )


def artist_credits(records: DataFrame) -> DataFrame:
    """Cover-artist text and artist-id list of every record with artists."""
    names, ids = artist_credit_columns(F.col("artists"))
    return records.filter(F.size("artists") > 0).select(
        "kind", "id", names.alias("cover_artists"), ids.alias("main_artist_id")
    )


# What dates and pictures an entry, of its master and its release alike.
DATED_FIELDS = ("image_uri", "year", "released", "release", "has_release_key")
RECORD_FIELDS = ("title", "artists", "genres", "styles", "main_release", *DATED_FIELDS)


def attach_records(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Rows with ``linked``, the record that their link names, and with the
    ``DATED_FIELDS`` of their ``master`` and ``release`` (null when absent).

    ``rows`` carries row_id, link_kind and link_id.  A master link gets its
    master and that master's main release; a release link gets its release;
    other rows get neither.  Masters meet their main releases first, with few
    fields, and by the one key that the rows are then joined by, so that rows and
    records move only once.  The store is unique on (kind, id), so no row is added
    or lost.
    """
    dated = F.struct(*DATED_FIELDS)
    releases = records.filter("kind = 'release'").select(F.col("id").alias("main_release"), dated.alias("_main"))
    main_releases = (
        records.filter("kind = 'master' AND main_release IS NOT NULL").select(F.col("id").alias("_id"), "main_release")
        .join(releases, "main_release")
        .select(F.concat(F.lit("master "), "_id").alias("_link"), "_main")
    )
    own = records.select(F.concat_ws(" ", "kind", "id").alias("_link"), F.struct(*RECORD_FIELDS).alias("linked"))
    by_link = own.join(main_releases, "_link", "left")
    link = F.concat_ws(" ", "link_kind", spread_null(F.col("link_id"), F.col("row_id")))
    own_dated = F.when(F.col("linked").isNotNull(), F.struct(*[F.col("linked")[c].alias(c) for c in DATED_FIELDS]))
    return rows.join(by_link, link == F.col("_link"), "left").withColumns({
        "master": F.when(F.col("link_kind") == "master", own_dated),
        "release": F.when(F.col("link_kind") == "release", own_dated).otherwise(F.col("_main")),
    }).drop("_link", "_main")


def attach_metadata(links: DataFrame, store: DataFrame) -> DataFrame:
    """Master and release ids attached to every linked row."""
    linked = links.filter(F.col("link_kind").isin(*LINK_KINDS))
    attached = attach_records(linked, store_records(store))
    master_id = F.when(F.col("master").isNotNull(), F.col("link_id"))
    release_id = F.when(
        F.col("release").isNotNull(),
        F.when(F.col("link_kind") == "master", F.col("linked.main_release")).otherwise(
            F.col("link_id")
        ),
    )
    return attached.select(
        "row_id",
        "link_kind",
        "link_id",
        master_id.alias("master_id"),
        release_id.alias("release_id"),
        master_id.isNotNull().alias("has_master"),
        release_id.isNotNull().alias("has_release"),
    )


# Reference SQL (DuckDB, tables as views under their names).
_PATH = (
    "regexp_extract(url, "
    + _sql.q(r"\A(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)")
    + ", 1)"
)
_CLASSIFIED = f"""WITH c AS (
  SELECT url, payload, fetched_at,
    CASE WHEN regexp_full_match({_PATH}, '/(master|release)/([0-9]+)/?')
         AND TRY_CAST(regexp_extract({_PATH}, '/(?:master|release)/([0-9]+)', 1) AS BIGINT) IS NOT NULL
         THEN regexp_extract({_PATH}, '/(master|release)/', 1) END AS kind,
    TRY_CAST(regexp_extract({_PATH}, '\\A/(?:master|release)/([0-9]+)/?\\z', 1) AS BIGINT) AS id,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_keys(payload) END AS keys
  FROM metadata_raw),
k AS (
  SELECT *, CASE WHEN kind IS NULL THEN 'bad_url'
                 WHEN keys IS NULL THEN 'bad_json'
                 WHEN len(keys) <= 3 THEN 'too_few_keys'
                 WHEN kind = 'master' AND NOT list_contains(keys, 'main_release') THEN 'no_main_release'
            END AS problem
  FROM c)"""

METADATA_REJECTS_SQL = f"""{_CLASSIFIED}
SELECT url, fetched_at, problem FROM k WHERE problem IS NOT NULL"""

UPSERT_METADATA_SQL = f"""{_CLASSIFIED},
r AS (SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at DESC, payload DESC) AS rn
      FROM k WHERE problem IS NULL)
SELECT kind, id, url, payload, fetched_at FROM r WHERE rn = 1"""
