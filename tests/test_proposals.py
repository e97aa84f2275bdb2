"""Taking in a published catalogue, and similar rows for misspelt requests."""

from collections import defaultdict

import pytest
from conftest import sheet_df
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.config import SHEET_COLUMNS
from cratedig.operators.exports import generate_public_csv
from cratedig.operators.parse import parse_entries, valid_annotated
from cratedig.operators.predict import predict_scores
from cratedig.plans.adopt import adopt_published
from cratedig.sources.sheet import scan_sheet
from cratedig.sources.tables import read_table


def by_row(df):
    return {r.row_id: (r.added, {c: r[c] for c in SHEET_COLUMNS}) for r in df.collect()}


def test_adopted_entries_and_reasons(spark, scratch):
    row = {"album": "a", "artist": "b", "year": "1990"}
    own = sheet_df(spark, [
        {"row_id": 1, "album": "Album"},
        {**row, "row_id": 2, "discogs_url": "/master/1-x", "score": "7", "reason": "X|X"},
        {**row, "row_id": 3, "album": '=T("99")', "reason": "Y; X"},
        {**row, "row_id": 9, "album": "mine", "reason": "Q|Q"},
    ])
    news = sheet_df(spark, [
        {**row, "row_id": 2, "album": "new", "reason": "Z; X", "genres": "g", "score": "4"},
        {**row, "row_id": 3, "discogs_url": "/master/view/1", "reason": "W; X; V"},
        {**row, "row_id": 4, "album": " new ", "reason": "X; U; U"},
        {**row, "row_id": 5, "album": "99", "reason": "X"},
        {**row, "row_id": 6, "discogs_url": "/release/1", "reason": ""},
    ])
    published = generate_public_csv(scan_sheet(news), f"{scratch}/public")
    after = adopt_published(own, published)
    found = by_row(after)
    assert {i: (added, c["album"], c["reason"], c["score"]) for i, (added, c) in found.items()} == {
        2: (False, "a", "X; W; V", "7"), 3: (False, '=T("99")', "Y; X", ""), 9: (False, "mine", "Q|Q", ""),
        10: (True, "new", "Z; X; U", ""), 11: (True, "a", "", ""),
    }
    again = by_row(adopt_published(after.drop("added"), published))
    assert {i: c for i, (_, c) in again.items()} == {i: c for i, (_, c) in found.items()}


def test_adopting_twice_changes_nothing(spark, odd, scratch):
    after = jobs.adopt_published(spark, odd)
    published = generate_public_csv(scan_sheet(read_table(spark, odd, "sheet_rows")), f"{scratch}/public")
    again = adopt_published(after.drop("added"), published)
    assert after.filter("added").count() > 0 and again.filter("added").count() == 0
    assert again.drop("added").exceptAll(after.drop("added")).count() == 0


def pieces(*parts):
    text = "|".join(" ".join((p or "").lower().split()) for p in parts)
    return {text[i : i + 3] for i in range(len(text) - 2)}


def plain_matches(rows, requests):
    """Every request against every row."""
    held = [(r, pieces(r.album, r.artist, r.year)) for r in rows]
    found = defaultdict(list)
    for q in requests:
        asked = pieces(q.album_name, q.cover_artists, None if q.year is None else str(q.year))
        for r, own in held:
            if asked and own and 2 * len(asked & own) >= len(asked | own):
                found[q.seq].append((-len(asked & own) / len(asked | own), r.row_id))
    return {(seq, n, row_id, -s) for seq, all_of in found.items() for n, (s, row_id) in enumerate(sorted(all_of)[:3], 1)}


def test_predictions_do_not_depend_on_partitions(spark, odd):
    entries = parse_entries(scan_sheet(read_table(spark, odd, "sheet_rows"))).persist()
    one, other = ({r.row_id: r.predicted for r in predict_scores(entries.repartition(n, F.rand(n)))[0].collect()} for n in (1, 7))
    entries.unpersist()
    assert one and one == other
