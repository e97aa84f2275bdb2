"""Refreshing only the rows that new metadata and new images change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import BASE_URL, MIRROR_PREFIX, SHEET_COLUMNS
from cratedig.operators.images import INDEX_COLUMNS, with_slug
from cratedig.operators.links import canonicalize_links
from cratedig.operators.metadata import store_records, wanted_keys
from cratedig.plans.refresh import refresh
from cratedig.sources.sheet import scan_sheet


@dataclass
class Affected:
    """Rows that differ from the earlier refresh, and the whole refreshed sheet."""

    rows: DataFrame
    snapshot: DataFrame


def _rows_of_records(links: DataFrame, records: DataFrame, changed: DataFrame) -> DataFrame:
    """row_id of the rows that read one of the ``changed`` records: by their
    link, or because it is the main release of the master they link to."""
    releases = changed.filter("kind = 'release'").select(F.col("id").alias("main_release"))
    masters = records.filter("kind = 'master'").join(releases, "main_release", "left_semi").select("kind", "id")
    keys = changed.unionByName(masters).select(F.col("kind").alias("link_kind"), F.col("id").alias("link_id"))
    return links.join(keys, ["link_kind", "link_id"], "left_semi").select("row_id")


def refresh_affected(
    sheet: DataFrame,
    refreshed: DataFrame,
    store: DataFrame,
    changed: DataFrame,
    index: DataFrame,
    old_index: DataFrame,
    prefix: str = MIRROR_PREFIX,
    base: str = BASE_URL,
) -> Affected:
    """Bring ``refreshed``, an earlier refresh of ``sheet``, up to date.

    ``changed`` has (kind, id) of the records that are new or newer in
    ``store`` than they were then.  Changed records and index entries are looked
    up the other way round, from them to the sheet rows they reach, and only
    these rows are refreshed again, against the records that they need.  Equal
    to a full refresh with duplicates reported.
    """
    scanned = scan_sheet(sheet, unwrap=False)
    links, records = canonicalize_links(scanned, base), store_records(store)
    entries = index.join(old_index, [F.equal_null(index[c], old_index[c]) for c in INDEX_COLUMNS], "left_anti").select("album_id")
    by_image = with_slug(refreshed).join(entries, "album_id", "left_semi").select("row_id")
    reached = _rows_of_records(links, records, changed).unionByName(by_image).distinct().checkpoint()

    # Counted before use, so that Spark knows how few they are and leaves the store's payloads in place.
    needed = wanted_keys(links.join(reached, "row_id", "left_semi"), records).select("kind", "id").persist()
    needed.count()
    again = refresh(sheet.join(reached, "row_id", "left_semi"), store.join(needed, ["kind", "id"], "left_semi"), index, on_duplicate="report", prefix=prefix, base=base).rows
    needed.unpersist()
    before = refreshed.join(reached, "row_id", "left_semi").select("row_id", F.struct(*SHEET_COLUMNS).alias("before"))
    differing = again.join(before, "row_id").filter(F.struct(*SHEET_COLUMNS) != F.col("before")).drop("before")
    return Affected(rows=differing, snapshot=refreshed.join(reached, "row_id", "left_anti").unionByName(again))
