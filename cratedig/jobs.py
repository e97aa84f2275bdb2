"""Ready-to-run jobs: each reads the catalogue tables of one folder
(``sheet_rows.parquet``, ``metadata_raw.parquet``, …) and returns its result
as a DataFrame.  Jobs that publish files write them to a new folder under the
session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.config import fresh_output_dir
from cratedig.operators import browse, diff, enrich, exports, graph, history, images, links
from cratedig.operators import merge
from cratedig.operators import metadata as meta
from cratedig.operators import parse, predict, requests, similar, suggest
from cratedig.plans import adopt, affected, daily
from cratedig.plans import refresh as plans
from cratedig.sources import metadata as meta_source
from cratedig.sources.files import read_json_dump as read_dump
from cratedig.sources.kept import follow_files, kept_path
from cratedig.sources.metadata import classify_metadata
from cratedig.sources.sheet import scan_sheet as scan
from cratedig.sources.tables import SCHEMAS, read_table, table_path
from cratedig.streaming import stores

log = logging.getLogger(__name__)



def _sheet(spark, d, unwrap=True):
    return scan(read_table(spark, d, "sheet_rows"), unwrap=unwrap)


def _prior(spark, d, unwrap=True):
    return scan(read_table(spark, d, "sheet_prior"), unwrap=unwrap)


def _store(spark, d):
    """The metadata store, kept between jobs: only fetch files that it has not seen are read."""
    raw = read_table(spark, d, "metadata_raw")
    kept = meta.metadata_store(spark, kept_path(spark, "metadata", table_path(d, "metadata_raw")))
    return follow_files(kept, raw, lambda rows: classify_metadata(rows).filter("problem is null"))


def _saved(spark, rows, name):
    """Write rows to a new folder of job outputs and read them back."""
    path = fresh_output_dir(spark, name)
    rows.write.parquet(path)
    log.info("%s written to %s", name, path)
    return spark.read.parquet(path)


def _entries(spark, d):
    return parse.parse_entries(_sheet(spark, d))


# --- scans and validation -------------------------------------------------

def scan_sheet(spark: SparkSession, d: str) -> DataFrame:
    return _sheet(spark, d)


def parse_entries(spark: SparkSession, d: str) -> DataFrame:
    return _entries(spark, d)


def parse_issues(spark: SparkSession, d: str) -> DataFrame:
    return parse.parse_issues(_sheet(spark, d))


def issue_counts(spark: SparkSession, d: str) -> DataFrame:
    return parse.issue_counts(_sheet(spark, d))


def listen_status(spark: SparkSession, d: str) -> DataFrame:
    return parse.listen_status(_entries(spark, d)).select("row_id", "dropped", "listened", "dt")


def scan_metadata(spark: SparkSession, d: str) -> DataFrame:
    return meta_source.scan_metadata(read_table(spark, d, "metadata_raw"))


def metadata_rejects(spark: SparkSession, d: str) -> DataFrame:
    return meta_source.metadata_rejects(read_table(spark, d, "metadata_raw"))


# --- browsing -------------------------------------------------------------

def print_next(spark: SparkSession, d: str) -> DataFrame:
    return browse.print_next(_sheet(spark, d))


def print_next_random(spark: SparkSession, d: str) -> DataFrame:
    return browse.print_next_random(_sheet(spark, d), seed=0)


def top_rated(spark: SparkSession, d: str) -> DataFrame:
    return browse.top_rated(_entries(spark, d))


def drop_personal(spark: SparkSession, d: str) -> DataFrame:
    return browse.drop_personal(_sheet(spark, d))


def filter_by_descriptor(spark: SparkSession, d: str) -> DataFrame:
    return browse.filter_by_descriptor(_sheet(spark, d), browse.DEFAULT_DESCRIPTOR)


def distinct_descriptors(spark: SparkSession, d: str) -> DataFrame:
    return browse.distinct_descriptors(_entries(spark, d))


def next_up_by_reason(spark: SparkSession, d: str) -> DataFrame:
    return browse.next_up_by_reason(_sheet(spark, d))


def fallback_key_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return browse.fallback_key_duplicates(_sheet(spark, d))


def extract_name_collisions(spark: SparkSession, d: str) -> DataFrame:
    return browse.extract_name_collisions(_entries(spark, d))


# --- links and lists ------------------------------------------------------

def canonicalize_links(spark: SparkSession, d: str) -> DataFrame:
    """Canonical links; unknown ones are also written as issues."""
    canonical = links.canonicalize_links(_sheet(spark, d))
    _saved(spark, links.unknown_link_issues(canonical), "unknown_links")
    return canonical


def normalize_lists(spark: SparkSession, d: str) -> DataFrame:
    return links.normalize_lists(_sheet(spark, d))


def resolve_to_master(spark: SparkSession, d: str) -> DataFrame:
    return links.resolve_to_master(
        links.canonicalize_links(_sheet(spark, d)), meta.store_records(_store(spark, d))
    )


def duplicate_links(spark: SparkSession, d: str) -> DataFrame:
    canon = links.canonicalize_links(_sheet(spark, d))
    compared = canon.filter(F.col("link_kind").isin(*links.LINK_KINDS)).select("row_id", "discogs_url")
    return links.duplicate_links(compared)


def merge_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """The sheet with one row per link; the rows merged away are written beside it."""
    sheet = _sheet(spark, d, unwrap=False)
    merged = _saved(spark, merge.merge_duplicates(sheet), "merged_sheet")
    _saved(spark, sheet.join(merged.select("row_id"), "row_id", "left_anti"), "merged_away")
    return merged


# --- metadata store -------------------------------------------------------

def upsert_metadata(spark: SparkSession, d: str) -> DataFrame:
    return _saved(spark, _store(spark, d), "metadata_store")


def suggest_links(spark: SparkSession, d: str) -> DataFrame:
    return suggest.suggest_links(_sheet(spark, d), meta.store_records(_store(spark, d)))


def plan_fetches(spark: SparkSession, d: str) -> DataFrame:
    fetches = meta.plan_fetches(links.canonicalize_links(_sheet(spark, d)), _store(spark, d))
    return _saved(spark, fetches, "fetches")


def metadata_orphans(spark: SparkSession, d: str) -> DataFrame:
    return meta.metadata_orphans(links.canonicalize_links(_sheet(spark, d)), _store(spark, d))


def artist_credits(spark: SparkSession, d: str) -> DataFrame:
    return meta.artist_credits(meta.store_records(_store(spark, d)))


def attach_metadata(spark: SparkSession, d: str) -> DataFrame:
    return meta.attach_metadata(links.canonicalize_links(_sheet(spark, d)), _store(spark, d))


# --- enrichment -----------------------------------------------------------

def release_dates(spark: SparkSession, d: str) -> DataFrame:
    return enrich.release_dates(_sheet(spark, d), _store(spark, d))


def year_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return enrich.year_conflicts(_sheet(spark, d), _store(spark, d))


def pick_artwork(spark: SparkSession, d: str) -> DataFrame:
    return enrich.pick_artwork(_sheet(spark, d, unwrap=False), _store(spark, d))


def enrich_linked(spark: SparkSession, d: str) -> DataFrame:
    return enrich.enrich_linked(_sheet(spark, d, unwrap=False), _store(spark, d))


# --- images ---------------------------------------------------------------

def rewrite_artwork(spark: SparkSession, d: str) -> DataFrame:
    return images.rewrite_artwork(_sheet(spark, d, unwrap=False), read_table(spark, d, "image_index"))


def plan_uploads(spark: SparkSession, d: str) -> DataFrame:
    uploads = images.plan_uploads(_sheet(spark, d, unwrap=False), read_table(spark, d, "image_index"))
    return _saved(spark, uploads, "uploads")


def upsert_image_index(spark: SparkSession, d: str) -> DataFrame:
    """The new image index; refused overrides are written beside it."""
    index, events = read_table(spark, d, "image_index"), read_table(spark, d, "upload_results")
    _saved(spark, images.rejected_overrides(index, events), "refused_overrides")
    return _saved(spark, images.upsert_image_index(index, events), "image_index")


def override_image_upload(spark: SparkSession, d: str) -> DataFrame:
    decisions, updated = images.override_image_upload(
        read_table(spark, d, "image_index"), read_table(spark, d, "upload_results")
    )
    updated.write.mode("overwrite").parquet(fresh_output_dir(spark, "image_index"))
    return decisions


def image_index_orphans(spark: SparkSession, d: str) -> DataFrame:
    return images.image_index_orphans(_sheet(spark, d, unwrap=False), read_table(spark, d, "image_index"))


# --- snapshots ------------------------------------------------------------

def diff_rows(spark: SparkSession, d: str) -> DataFrame:
    return diff.diff_rows(_prior(spark, d), _sheet(spark, d))


def change_counts(spark: SparkSession, d: str) -> DataFrame:
    return diff.change_counts(_prior(spark, d), _sheet(spark, d))


def score_changes(spark: SparkSession, d: str) -> DataFrame:
    return diff.score_changes(_prior(spark, d), _sheet(spark, d))


# --- requests -------------------------------------------------------------

def _listen_matches(spark, d):
    """Listen requests matched once with the sheet, for every output of a job."""
    return _saved(spark, requests.listen_matches(_sheet(spark, d), read_table(spark, d, "listen_requests")), "listen_matches")


def mark_listened(spark: SparkSession, d: str) -> DataFrame:
    """The marked rows; the updated sheet and the refused requests are written beside them."""
    matches = _listen_matches(spark, d)
    _saved(spark, requests.sheet_after_listens(read_table(spark, d, "sheet_rows"), matches), "sheet")
    _saved(spark, requests.refused_listens(matches), "refused_listens")
    return _saved(spark, requests.listen_marks(_sheet(spark, d), matches), "listens")


def sheet_after_listens(spark: SparkSession, d: str) -> DataFrame:
    """The whole sheet after the listen requests; the refused ones are written beside it."""
    matches = _listen_matches(spark, d)
    _saved(spark, requests.refused_listens(matches), "refused_listens")
    return _saved(spark, requests.sheet_after_listens(read_table(spark, d, "sheet_rows"), matches), "sheet")


def unmatched_listens(spark: SparkSession, d: str) -> DataFrame:
    return requests.unmatched_listens(_sheet(spark, d), read_table(spark, d, "listen_requests"))


def suggest_listen_matches(spark: SparkSession, d: str) -> DataFrame:
    """The most similar rows for each listen request that matches none."""
    asked, sheet = read_table(spark, d, "listen_requests"), _sheet(spark, d)
    lost = requests.unmatched_listens(sheet, asked).filter("problem = 'no_match'")
    unmatched = requests.one_per_seq(asked).join(lost.select("seq"), "seq", "left_semi")
    return similar.suggest_listen_matches(parse.valid_annotated(sheet), unmatched)


def add_entries(spark: SparkSession, d: str) -> DataFrame:
    return requests.add_entries(
        read_table(spark, d, "sheet_rows"), read_table(spark, d, "addition_requests"), _store(spark, d)
    )


def duplicate_additions(spark: SparkSession, d: str) -> DataFrame:
    return requests.duplicate_additions(
        _sheet(spark, d), read_table(spark, d, "addition_requests"), _store(spark, d)
    )


# --- history and statistics -----------------------------------------------

def listen_history(spark: SparkSession, d: str) -> DataFrame:
    return history.listen_history(_entries(spark, d))


def monthly_listens(spark: SparkSession, d: str) -> DataFrame:
    return history.monthly_listens(_entries(spark, d))


def reason_progress(spark: SparkSession, d: str) -> DataFrame:
    return history.reason_progress(_entries(spark, d))


def approx_distinct_artists(spark: SparkSession, d: str) -> DataFrame:
    return history.approx_distinct_artists(_entries(spark, d))


def approx_score_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return history.approx_score_quantiles(_entries(spark, d))


def favorites_style_match(spark: SparkSession, d: str) -> DataFrame:
    return history.favorites_style_match(_entries(spark, d))


def artist_components(spark: SparkSession, d: str) -> DataFrame:
    return graph.artist_components(_entries(spark, d))


def predict_scores(spark: SparkSession, d: str) -> DataFrame:
    predictions, report = predict.predict_scores(
        _entries(spark, d), seed=0, model_dir=fresh_output_dir(spark, "score_model")
    )
    log.info("score model: %s", report)
    return predictions


# --- published files ------------------------------------------------------

def export_json(spark: SparkSession, d: str) -> DataFrame:
    """The JSON dump; rows left out for an error are written as issues beside it."""
    sheet = _sheet(spark, d)
    _saved(spark, parse.parse_issues(sheet).filter("severity = 'error'"), "export_errors")
    return exports.export_json(sheet, fresh_output_dir(spark, "entries_json"))


def read_json_dump(spark: SparkSession, d: str) -> DataFrame:
    path = fresh_output_dir(spark, "entries_json")
    exports.export_json(_sheet(spark, d), path)
    return read_dump(spark, path)


def export_catalog_csv(spark: SparkSession, d: str) -> DataFrame:
    return exports.export_catalog_csv(_sheet(spark, d), fresh_output_dir(spark, "all_csv"))


def export_by_descriptor(spark: SparkSession, d: str) -> DataFrame:
    return exports.export_by_descriptor(_sheet(spark, d), fresh_output_dir(spark, "reasons"))


def read_extracts(spark: SparkSession, d: str) -> DataFrame:
    path = fresh_output_dir(spark, "reasons")
    exports.export_by_descriptor(_sheet(spark, d), path)
    return exports.read_extracts(spark, path)


def generate_public_csv(spark: SparkSession, d: str) -> DataFrame:
    return exports.generate_public_csv(_sheet(spark, d), fresh_output_dir(spark, "public_csv"))


def import_public_csv(spark: SparkSession, d: str) -> DataFrame:
    path = fresh_output_dir(spark, "public_csv")
    exports.generate_public_csv(_sheet(spark, d), path)
    return exports.import_public_csv(spark, path)


def adopt_published(spark: SparkSession, d: str) -> DataFrame:
    """The earlier sheet, as one's own copy, after taking in what the current one publishes."""
    published = exports.generate_public_csv(_sheet(spark, d), fresh_output_dir(spark, "public_csv"))
    return _saved(spark, adopt.adopt_published(read_table(spark, d, "sheet_prior"), published), "sheet")


def update_csv_datafiles(spark: SparkSession, d: str) -> DataFrame:
    return exports.update_csv_datafiles(_sheet(spark, d), fresh_output_dir(spark, "datafiles"))


# --- refresh pipelines ----------------------------------------------------

def _refresh_inputs(spark, d):
    return read_table(spark, d, "sheet_rows"), _store(spark, d), read_table(spark, d, "image_index")


def refresh_sheet(spark: SparkSession, d: str) -> DataFrame:
    """The refreshed sheet; its changes and the first duplicate link are written beside it."""
    sheet, store, index = _refresh_inputs(spark, d)
    result = plans.refresh(sheet, store, index, changes=True)
    _saved(spark, plans.report_changes(result), "refresh_report")
    return result.rows


def refresh_report(spark: SparkSession, d: str) -> DataFrame:
    return plans.refresh_report(read_table(spark, d, "sheet_rows"), _store(spark, d))


def refresh_affected(spark: SparkSession, d: str, since: str = "2025-06-01 00:00:00") -> DataFrame:
    """Rows that fetches from ``since`` on and finished uploads change; the whole refreshed sheet is written beside them."""
    sheet, store, old_index = _refresh_inputs(spark, d)
    start = F.lit(since).cast("timestamp_ntz")
    newer = _saved(spark, store.filter(F.col("fetched_at") >= start).select("kind", "id"), "newer_records")
    replaced = _saved(spark, meta.replaced_fetches(read_table(spark, d, "metadata_raw"), newer, start), "replaced_records")
    old_store = store.filter(F.col("fetched_at") < start).unionByName(replaced)
    earlier = _saved(spark, plans.refresh(sheet, old_store, old_index, on_duplicate="report").rows, "sheet")
    index = _saved(spark, images.upsert_image_index(old_index, read_table(spark, d, "upload_results")), "image_index")
    found = affected.refresh_affected(sheet, earlier, store, newer, index, old_index)
    _saved(spark, found.snapshot, "sheet")
    return found.rows


def daily_run(spark: SparkSession, d: str) -> DataFrame:
    """The sheet after all requests, uploads and a refresh; snapshot, image index and reports are written beside it."""
    sheet, store, index = _refresh_inputs(spark, d)
    batches = [read_table(spark, d, name) for name in ("addition_requests", "listen_requests", "upload_results")]
    return daily.daily_run(sheet, index, store, *batches, fresh_output_dir(spark, "daily")).rows


def refresh_until_stable(spark: SparkSession, d: str) -> DataFrame:
    """The sheet once a refresh changes nothing more, as a new snapshot."""
    rows, rounds = plans.refresh_until_stable(*_refresh_inputs(spark, d))
    log.info("refresh stable after %d rounds", rounds)
    return _saved(spark, rows, "sheet")


def metadata_update(spark: SparkSession, d: str) -> DataFrame:
    sheet, store, index = _refresh_inputs(spark, d)
    update = plans.metadata_update(sheet, store, index, fresh_output_dir(spark, "metadata_update"))
    log.info("cells written: %d", update.cells_written)
    _saved(spark, update.first_duplicate, "first_duplicate")
    return update.snapshot


def write_back(spark: SparkSession, d: str) -> DataFrame:
    snapshot, cells = plans.write_back(
        read_table(spark, d, "sheet_rows"),
        read_table(spark, d, "sheet_prior"),
        _store(spark, d),
        read_table(spark, d, "image_index"),
        fresh_output_dir(spark, "sheet"),
    )
    log.info("cells written: %d", cells)
    return snapshot


def publish(spark: SparkSession, d: str) -> DataFrame:
    sheet, store, index = _refresh_inputs(spark, d)
    return plans.publish(sheet, store, index, fresh_output_dir(spark, "publish"))


# --- streams --------------------------------------------------------------

def _stream(spark, d, name):
    """Stream a table from its own path, a file or a folder of part files.

    A batch takes all files that have arrived, as every batch is looked up in
    the whole sheet or store.  A stream takes a single file only by a pattern,
    so the path's last letter is written as one."""
    path = table_path(d, name)
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{path[:-1]}[{path[-1]}]")


def stream_metadata_upsert(spark: SparkSession, d: str) -> DataFrame:
    return stores.stream_metadata_upsert(
        spark, _stream(spark, d, "metadata_raw"), fresh_output_dir(spark, "metadata_store")
    )


def stream_listen_requests(spark: SparkSession, d: str) -> DataFrame:
    return stores.stream_listen_requests(
        spark, _sheet(spark, d), _stream(spark, d, "listen_requests"), fresh_output_dir(spark, "listens")
    )


def stream_listen_rejects(spark: SparkSession, d: str) -> DataFrame:
    state = fresh_output_dir(spark, "listens")
    stores.stream_listen_requests(spark, _sheet(spark, d), _stream(spark, d, "listen_requests"), state)
    return stores.read_listen_rejects(spark, state)


def stream_additions(spark: SparkSession, d: str) -> DataFrame:
    return stores.stream_additions(
        spark,
        read_table(spark, d, "sheet_rows"),
        _stream(spark, d, "addition_requests"),
        _store(spark, d),
        fresh_output_dir(spark, "additions"),
    )


def stream_upload_index(spark: SparkSession, d: str) -> DataFrame:
    """The image index after all events; refused overrides are written beside it."""
    index, state = read_table(spark, d, "image_index"), fresh_output_dir(spark, "image_index_stream")
    current = stores.stream_upload_index(spark, index, _stream(spark, d, "upload_results"), state)
    _saved(spark, stores.read_refused_overrides(spark, index, state), "refused_overrides")
    return current
