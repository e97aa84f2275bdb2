"""Plans stay JVM-side and never pair rows: no Python UDF, cartesian product
or nested-loop join in any non-writing job."""

import os

import pytest

from cratedig import jobs

JOBS = [
    "scan_sheet", "parse_entries", "parse_issues", "issue_counts", "listen_status", "scan_metadata",
    "metadata_rejects", "print_next", "print_next_random", "top_rated", "drop_personal",
    "filter_by_descriptor", "distinct_descriptors", "next_up_by_reason", "fallback_key_duplicates",
    "extract_name_collisions", "canonicalize_links", "normalize_lists", "resolve_to_master",
    "duplicate_links", "upsert_metadata", "plan_fetches", "metadata_orphans", "artist_credits",
    "attach_metadata", "release_dates", "year_conflicts", "pick_artwork", "enrich_linked",
    "rewrite_artwork", "plan_uploads", "upsert_image_index", "image_index_orphans", "diff_rows",
    "change_counts", "score_changes", "mark_listened", "unmatched_listens", "duplicate_additions",
    "listen_history", "monthly_listens", "approx_distinct_artists", "approx_score_quantiles",
    "favorites_style_match",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_pairing_or_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.print_next(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_id), Not(EqualTo(row_id,1))]" in plan
    assert "ReadSchema: struct<row_id:bigint,score:string,album:string,artist:string,year:string>" in plan
