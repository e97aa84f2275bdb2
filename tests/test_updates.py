"""Daily runs, partial refreshes, reports and proposals on small sheets."""

import datetime as dt

import pytest
from conftest import sheet_df
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.config import SHEET_COLUMNS
from cratedig.operators.enrich import pick_artwork
from cratedig.operators.history import reason_progress
from cratedig.operators.metadata import store_records, upsert_metadata
from cratedig.operators.ordering import dense_positions
from cratedig.operators.parse import parse_entries
from cratedig.operators.suggest import suggest_links
from cratedig.plans import daily
from cratedig.plans import refresh as plans
from cratedig.sources.sheet import scan_sheet
from cratedig.sources.tables import ADDITION_REQUESTS_SCHEMA, IMAGE_INDEX_SCHEMA, LISTEN_REQUESTS_SCHEMA, UPLOAD_RESULTS_SCHEMA, read_table

BASE = "https://www.recordbase.example"


def record(kind, key, title, artist="Ann", year=1999, **more):
    """A made-up fetch of a stored record."""
    import json

    body = {"id": key, "title": title, "artists": [{"id": 9, "name": artist}], "genres": ["Rock"], "year": year, **more}
    return (f"{BASE}/{kind}/{key}", json.dumps(body), dt.datetime(2024, 1, 1))


def store_of(spark, *records):
    return upsert_metadata(spark.createDataFrame(list(records), "url string, payload string, fetched_at timestamp_ntz"))


def cells(df):
    return {r.row_id: tuple(r[c] for c in SHEET_COLUMNS) for r in df.collect()}


def test_write_back_keeps_wrappers_of_rows_only_in_the_current_sheet(spark, scratch):
    old = sheet_df(spark, [{"row_id": 2, "album": "Old", "artist": "A", "year": "1990"}])
    new = sheet_df(spark, [{"row_id": 2, "album": "Newer", "score": "7"}, {"row_id": 3, "album": '=T("1999")', "score": "8"}])
    index = spark.createDataFrame([], IMAGE_INDEX_SCHEMA)
    snapshot, written = plans.write_back(new, old, store_of(spark, record("master", 1, "T", main_release=2)), index, f"{scratch}/sheet")
    found = {r.row_id: (r.album, r.score) for r in snapshot.collect()}
    assert found == {2: ("Old", "7"), 3: ('=T("1999")', "8")} and written == 9


def test_artwork_cells_stay_as_stored(spark):
    padded = ' =IMAGE("https://img.recordbase.example/a.png") '
    row = {"row_id": 2, "album": "A", "artist": "B", "year": "1990", "reason": "List", "genres": "Rock", "main_artist_id": "1", "album_artwork": padded}
    rows = [{**row, "discogs_url": f"{BASE}/master/1"}, {**row, "row_id": 3, "discogs_url": f"{BASE}/master/2"}]
    store = store_of(spark, record("master", 1, "A", main_release=5), record("master", 2, "A", main_release=6, images=[{"uri": "u"}]))
    found = pick_artwork(scan_sheet(sheet_df(spark, rows), unwrap=False), store).collect()
    assert sorted(map(tuple, found)) == [(2, padded, False), (3, '=IMAGE("u")', True)]


def test_positions_are_dense_for_values_far_apart(spark):
    rows = spark.range(1, 500).select((F.col("id") * F.col("id") * 1_000_003).alias("seq")).repartition(7)
    found = dense_positions(rows, "seq", "place").orderBy("seq").collect()
    assert [r.place for r in found] == list(range(1, 500))


def listens(spark, *rows):
    return spark.createDataFrame(list(rows), LISTEN_REQUESTS_SCHEMA)


def test_refresh_report_lists_changes_and_duplicates(spark):
    row = {"album": "a", "artist": "b", "year": "1990", "reason": "List| Other", "genres": "Rock", "main_artist_id": "1"}
    rows = [{**row, "row_id": i, "discogs_url": link} for i, link in ((2, "/master/1-x"), (3, "/release/7"), (4, "/master/1"), (5, " "), (6, " "))]
    store = store_of(spark, record("master", 1, "It's", main_release=5))
    sheet = sheet_df(spark, rows)
    found = sorted(map(tuple, plans.refresh_report(sheet, store).filter("field in ('album', 'duplicate', 'discogs_url')").collect()))
    link = f"{BASE}/master/1"
    assert found == [
        (2, "album", "a", '=T("It\'s")'), (2, "discogs_url", "/master/1-x", link), (3, "discogs_url", "/release/7", f"{BASE}/release/7"),
        (4, "album", "a", '=T("It\'s")'), (4, "discogs_url", "/master/1", link), (4, "duplicate", None, link),
        (5, "discogs_url", " ", ""), (6, "discogs_url", " ", ""),
    ]
    stopped = plans.refresh_report(sheet, store, on_duplicate="stop")
    assert {r.row_id for r in stopped.collect()} == {2, 3, 4}


def test_suggested_links(spark):
    store = store_of(
        spark, record("release", 3, "One "), record("release", 2, "one"), record("master", 8, "ONE", main_release=2),
        record("release", 4, "Two", artist="Ann (2)"), record("release", 5, ""), record("release", 6, "One", artist="Bob"),
    )
    row = {"artist": "ann", "year": "1999"}
    names = [("one", ""), ("Two", "elsewhere"), ("one", f"{BASE}/release/77"), ("", ""), ("O ne", ""), (" One\t", None)]
    sheet = scan_sheet(sheet_df(spark, [{**row, "row_id": i, "album": a, "discogs_url": u} for i, (a, u) in enumerate(names, 2)]))
    found = {tuple(r) for r in suggest_links(sheet, store_records(store)).collect()}
    assert found == {(i, "master", 8, f"{BASE}/master/8", 3) for i in (2, 7)} | {(3, "release", 4, f"{BASE}/release/4", 1)}


def test_reason_progress_counts_each_entry_once_per_reason(spark, odd):
    entries = parse_entries(scan_sheet(read_table(spark, odd, "sheet_rows")))
    expected = {}
    for r in entries.collect():
        dropped = r.note in ("nope", "cant find")
        heard = not dropped and r.score is not None and r.listened_on is not None
        for reason in set(r.reasons):
            expected.setdefault(reason, []).append(("dropped" if dropped else "listened" if heard else "open", r.score))
    found = {r.reason: r for r in reason_progress(entries).collect()}
    assert set(found) == set(expected)
    for reason, entries in expected.items():
        states = [state for state, _ in entries]
        scores = [score for state, score in entries if state == "listened"]
        r = found[reason]
        assert (r.total, r.listened, r.dropped, r.open) == (len(entries), *[states.count(s) for s in ("listened", "dropped", "open")])
        assert r.mean_score == (pytest.approx(sum(scores) / len(scores)) if scores else None)


def test_refresh_of_affected_rows_equals_a_full_refresh(spark, odd):
    since = F.lit("2025-03-01").cast("timestamp_ntz")
    sheet, raw, index = (read_table(spark, odd, name) for name in ("sheet_rows", "metadata_raw", "image_index"))
    found = cells(jobs.refresh_affected(spark, odd, "2025-03-01"))
    old = cells(plans.refresh(sheet, upsert_metadata(raw.filter(F.col("fetched_at") < since)), index, on_duplicate="report").rows)
    new = cells(plans.refresh(sheet, upsert_metadata(raw), jobs.upsert_image_index(spark, odd), on_duplicate="report").rows)
    assert found and found == {i: row for i, row in new.items() if row != old[i]}


@pytest.fixture()
def start(spark):
    """A small sheet with its records, an empty image index, and requests against them."""
    row = {"album": "a", "artist": "b", "year": "1990", "reason": "List", "genres": "Rock", "main_artist_id": "1"}
    sheet = sheet_df(spark, [{"row_id": 1, "album": "Album"}, {**row, "row_id": 2, "discogs_url": f"{BASE}/master/1"}, {**row, "row_id": 40, "album": "c"}])
    store = store_of(spark, record("master", 1, "One", main_release=5), record("release", 7, "Rel", master_id=1), record("release", 9, "Nine"))
    index = spark.createDataFrame([], IMAGE_INDEX_SCHEMA)
    additions = [(30, f"{BASE}/release/9-x", None), (4, f"{BASE}/release/7", " A;B"), (4, f"{BASE}/release/7", " A;B"), (5, "elsewhere", "C")]
    heard = [(1, f"{BASE}/release/9", None, None, None, 6.0, dt.date(2024, 1, 1)), (2, None, "c", "b", 1990, 7.0, None), (3, None, "zz", "b", 1990, 7.0, None)]
    uploads = [("x", "x.png", "upload", dt.datetime(2024, 1, 1)), ("y", "y", "override", dt.datetime(2024, 1, 1))]
    return sheet, index, store, spark.createDataFrame(additions, ADDITION_REQUESTS_SCHEMA), listens(spark, *heard), spark.createDataFrame(uploads, UPLOAD_RESULTS_SCHEMA)


def test_daily_run_applies_requests_once(spark, start, scratch, monkeypatch):
    sheet, index, store, additions, heard, uploads = start
    first = daily.daily_run(sheet, index, store, additions.limit(0), heard.limit(0), uploads.limit(0), f"{scratch}/none")
    assert cells(first.rows) == cells(plans.refresh(sheet, store, index, on_duplicate="report").rows)

    # Stopped before its end, a run leaves nothing behind that the next one would build on.
    with monkeypatch.context() as stopped:
        stopped.setattr(daily, "plan_fetches", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.daily_run(*start, f"{scratch}/state")
    assert daily.last_run(spark, f"{scratch}/state") is None

    run = daily.daily_run(*start, f"{scratch}/state")
    found = {r.row_id: (r.album, r.reason, r.score, r.listened_on, r.discogs_url) for r in run.rows.collect()}
    assert found == {
        2: ("One", "List", "", "", f"{BASE}/master/1"), 40: ("c", "List", "7", "", ""),
        41: ("One", "A; B", "", "", f"{BASE}/master/1"), 42: ("Nine", "Manual", "6", "45292", f"{BASE}/release/9"),
    }
    assert run.read("sheet").filter("row_id = 1").count() == 1
    assert [r.album_id for r in run.read("image_index").collect()] == ["x"]
    assert [[r[0] for r in run.read(name).collect()] for name in ("rejected_additions", "refused_listens", "refused_overrides", "duplicates")] == [[5], [3], ["y"], [41]]

    again = daily.daily_run(*start, f"{scratch}/state")
    assert {r.row_id for r in again.rows.collect()} == set(found)
    assert again.read("applied").count() == run.read("applied").count() == 5
