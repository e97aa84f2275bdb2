"""Refresh, write-back and publish laws on the odd-data tables."""

import pytest
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.operators.diff import diff_rows
from cratedig.operators.metadata import attach_records, store_records
from cratedig.operators.parse import annotate
from cratedig.plans import refresh as plans
from cratedig.sources.sheet import scan_sheet
from cratedig.sources.tables import read_table
from conftest import sheet_df


def _inputs(spark, folder):
    return read_table(spark, folder, "sheet_rows"), jobs._store(spark, folder), read_table(spark, folder, "image_index")


def _cells(df):
    return {r.row_id: tuple(r)[1:] for r in df.collect()}


def test_refresh_keeps_scores_and_converges(spark, odd):
    sheet, store, index = _inputs(spark, odd)
    original = _cells(scan_sheet(sheet, unwrap=False))
    first = plans.refresh(sheet, store, index, on_duplicate="report").rows.checkpoint()
    once = _cells(first)
    assert set(once) == set(original)
    for row_id, cells in once.items():
        assert (cells[0], cells[4]) == (original[row_id][0], original[row_id][4])
    second = _cells(plans.refresh(first, store, index, on_duplicate="report").rows)
    # Rows valid before and after the first refresh must not change again; a
    # row whose bad artist ids the refresh repaired gains year and artwork on
    # the next run, because enrichment reads validity from the input row.
    def valid_ids(df):
        return {r.row_id for r in annotate(df, unwrap=True).filter("error IS NULL").select("row_id").collect()}

    valid = valid_ids(first) & valid_ids(scan_sheet(sheet, unwrap=False))
    changed = [row_id for row_id in valid if second[row_id] != once[row_id]]
    assert changed == []


@pytest.mark.parametrize("resolve", [False, True])
def test_changes_are_listed_without_joining_the_sheet_again(spark, resolve):
    """Made-up rows: a spelt-out release link of a known master, and an untidy list."""
    link = "https://www.recordbase.example/release/5-Songs"
    sheet = sheet_df(spark, [{"row_id": 2, "album": "Old", "artist": "A", "discogs_url": link}, {"row_id": 3, "album": "B", "reason": "x;;y"}, {"row_id": 4, "album": "C"}])
    payload = '{"id": 5, "title": "Songs", "artists": [{"id": 1, "name": "A"}], "master_id": 7, "uri": "u"}'
    raw = spark.createDataFrame([(link, payload, "2024-01-01")], "url string, payload string, day string")
    store = raw.select(F.lit("release").alias("kind"), F.lit(5).cast("long").alias("id"), "url", "payload", F.col("day").cast("timestamp_ntz").alias("fetched_at"))
    index = spark.createDataFrame([], "album_id string, object_key string, not_found boolean")
    result = plans.refresh(sheet, store, index, resolve, on_duplicate="report", changes=True)
    assert "Join" not in result.changes._jdf.queryExecution().executedPlan().toString()
    expected = diff_rows(scan_sheet(sheet, unwrap=False), result.rows).collect()
    found = result.changes.collect()
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    assert (2, "discogs_url", link) in [tuple(r)[:3] for r in found] and (3, "reason", "x;;y", "x; y") in [tuple(r) for r in found]


def test_rows_move_once_to_the_records_of_their_links(spark):
    """Made-up rows and records; joins must not be broadcast, as those of large stores are not."""
    payload = '{"id": %d, "title": "%s", "artists": [{"id": 1, "name": "A"}], "year": 1990, "released": "1990-02-03", "uri": "u"%s}'
    stored = [("master", 1, payload % (1, "M", ', "main_release": 5')), ("master", 2, payload % (2, "N", ', "main_release": 6')), ("release", 5, payload % (5, "R", "")), ("release", 1, payload % (1, "S", ""))]
    store = spark.createDataFrame(stored, "kind string, id bigint, payload string")
    links = [(1, "master", 1), (2, "master", 2), (3, "release", 1), (4, "release", 9), (5, "none", None), (6, "master", 1), (7, "unknown", None)]
    rows = spark.createDataFrame(links, "row_id bigint, link_kind string, link_id bigint")
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        attached = attach_records(rows, store_records(store))
        found = attached.select("row_id", "linked.title", F.col("master").isNotNull(), "release.released").orderBy("row_id").collect()
        todo, moves = [attached._jdf.queryExecution().executedPlan()], 0
        while todo:
            node = todo.pop()
            moves += node.nodeName() == "Exchange" and "row_id" in node.output().mkString(" ")
            todo += [node.children().apply(i) for i in range(node.children().size())]
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    day = "1990-02-03"
    assert [tuple(r) for r in found] == [(1, "M", True, day), (2, "N", True, None), (3, "S", False, day), (4, None, False, None), (5, None, False, None), (6, "M", True, day), (7, None, False, None)]
    assert moves == 1


def test_stop_leaves_rows_after_first_duplicate(spark, odd):
    sheet, store, index = _inputs(spark, odd)
    result = plans.refresh(sheet, store, index, on_duplicate="stop")
    first = result.first_duplicate.collect()
    assert len(first) == 1
    cutoff = first[0].row_id
    original = _cells(scan_sheet(sheet, unwrap=False))
    rows = _cells(result.rows)
    assert all(rows[r] == original[r] for r in rows if r > cutoff)


def test_refresh_until_stable_is_a_fixed_point(spark, odd):
    sheet, store, index = _inputs(spark, odd)
    rows, rounds = plans.refresh_until_stable(sheet, store, index)
    if rounds < plans.MAX_STABLE_ROUNDS:
        again = plans.refresh(rows, store, index, on_duplicate="report").rows
        assert _cells(again) == _cells(rows)


def test_publish_writes_every_output(spark, sf001, scratch):
    sheet, store, index = _inputs(spark, sf001)
    outputs = {r.output: r.rows for r in plans.publish(sheet, store, index, scratch).collect()}
    data_rows = sheet.filter(F.col("row_id") != 1).count()
    assert outputs["sheet"] == data_rows
    assert "public" in outputs and "all" in outputs
    assert any(name.startswith("reason:") for name in outputs)


def test_write_back_keeps_current_scores(spark, odd, scratch):
    current = read_table(spark, odd, "sheet_rows")
    snapshot, cells = plans.write_back(
        current, read_table(spark, odd, "sheet_prior"), jobs._store(spark, odd),
        read_table(spark, odd, "image_index"), f"{scratch}/sheet",
    )
    now = _cells(scan_sheet(current))
    got = _cells(snapshot)
    assert set(got) == set(now)
    assert all((got[r][0], got[r][4]) == (now[r][0], now[r][4]) for r in got)
    prior_ids = {r.row_id for r in scan_sheet(read_table(spark, odd, "sheet_prior")).select("row_id").collect()}
    assert cells == 9 * len(prior_ids & set(now))
