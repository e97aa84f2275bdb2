"""Every job with reference SQL must equal it, as a multiset, in DuckDB."""

import math
import os

import duckdb
import pytest

from cratedig import jobs
from cratedig.operators import browse, diff, history, images, links, metadata, parse

TABLES = (
    "sheet_rows",
    "sheet_prior",
    "metadata_raw",
    "image_index",
    "upload_results",
    "listen_requests",
    "addition_requests",
)
CASES = [
    ("scan_sheet", parse.SCAN_SHEET_SQL),
    ("parse_issues", parse.PARSE_ISSUES_SQL),
    ("issue_counts", parse.ISSUE_COUNTS_SQL),
    ("parse_entries", parse.VALID_ENTRIES_SQL),
    ("listen_status", parse.LISTEN_STATUS_SQL),
    ("print_next", browse.PRINT_NEXT_SQL),
    ("top_rated", browse.TOP_RATED_SQL),
    ("drop_personal", browse.DROP_PERSONAL_SQL),
    ("filter_by_descriptor", browse.FILTER_BY_DESCRIPTOR_SQL),
    ("distinct_descriptors", browse.DISTINCT_DESCRIPTORS_SQL),
    ("next_up_by_reason", browse.NEXT_UP_BY_REASON_SQL),
    ("fallback_key_duplicates", browse.FALLBACK_KEY_DUPLICATES_SQL),
    ("extract_name_collisions", browse.EXTRACT_NAME_COLLISIONS_SQL),
    ("canonicalize_links", links.CANONICALIZE_LINKS_SQL),
    ("normalize_lists", links.NORMALIZE_LISTS_SQL),
    ("duplicate_links", links.DUPLICATE_LINKS_SQL),
    ("diff_rows", diff.DIFF_ROWS_SQL),
    ("change_counts", diff.CHANGE_COUNTS_SQL),
    ("score_changes", diff.SCORE_CHANGES_SQL),
    ("listen_history", history.LISTEN_HISTORY_SQL),
    ("monthly_listens", history.MONTHLY_LISTENS_SQL),
    ("metadata_rejects", metadata.METADATA_REJECTS_SQL),
    ("upsert_metadata", metadata.UPSERT_METADATA_SQL),
    ("image_index_orphans", images.IMAGE_INDEX_ORPHANS_SQL),
    ("rewrite_artwork", images.REWRITE_ARTWORK_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, data_root, name, sql, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = sorted((_norm(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    want = sorted((_norm(tuple(r)) for r in _duck(folder).sql(sql).fetchall()), key=repr)
    assert got == want
