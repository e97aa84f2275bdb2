"""Merging rows with the same link."""

from conftest import sheet_df

from cratedig import jobs
from cratedig.operators.links import canonicalize_links, duplicate_links
from cratedig.operators.merge import merge_duplicates
from cratedig.sources.sheet import scan_sheet

LINK = "https://www.recordbase.example/master/12"


def test_rows_of_one_link_become_its_first_row(spark):
    rows = [
        {"row_id": 2, "discogs_url": LINK, "reason": "B; A", "score": " ", "listened_on": "1"},
        {"row_id": 3, "discogs_url": "", "reason": "x;x", "score": "4"},
        {"row_id": 4, "discogs_url": f"{LINK}-Title", "reason": "C|A", "score": "8", "listened_on": "45000"},
        {"row_id": 5, "discogs_url": f"{LINK}?a=1", "reason": None, "score": "9", "listened_on": "45001"},
        {"row_id": 6, "discogs_url": "", "reason": "y"},
    ]
    found = {r.row_id: r for r in merge_duplicates(scan_sheet(sheet_df(spark, rows), unwrap=False)).collect()}
    assert {i: (r.reason, r.score, r.listened_on, r.merged) for i, r in found.items()} == {
        2: ("B; A; C", "8", "45000", 3),
        3: ("x;x", "4", "", 1),
        6: ("y", "", "", 1),
    }


def test_a_merged_sheet_has_no_duplicates_and_merges_no_further(spark, sf001):
    merged = jobs.merge_duplicates(spark, sf001)
    before = jobs.scan_sheet(spark, sf001).count()
    assert merged.count() < before == merged.groupBy().sum("merged").first()[0]
    links = canonicalize_links(merged).filter("link_kind in ('master', 'release')")
    assert duplicate_links(links.select("row_id", "discogs_url")).count() == 0
    again = merge_duplicates(merged.drop("merged")).drop("merged")
    assert again.exceptAll(merged.drop("merged")).count() == 0
