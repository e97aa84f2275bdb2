"""The kept metadata store, and the streams that end equal to their batch jobs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.operators.metadata import STORE_SCHEMA, metadata_store, newest_fetches, replaced_fetches, upsert_metadata
from cratedig.sources.kept import KeptTable, follow_files, read_written
from cratedig.sources.metadata import classify_metadata
from cratedig.sources.tables import read_table
from cratedig.streaming.stores import run_until_caught_up

PAYLOAD = '{"id": %d, "title": "%s", "uri": "u", "year": 1999, "main_release": 5}'


def fetches(spark, rows):
    """Made-up fetches from (master id, title, day)."""
    cells = [(f"https://www.recordbase.example/master/{i}", PAYLOAD % (i, title), f"2024-01-{day:02}") for i, title, day in rows]
    return spark.createDataFrame(cells, "url string, payload string, day string").select("url", "payload", F.col("day").cast("timestamp_ntz").alias("fetched_at"))


def valid(raw):
    return classify_metadata(raw).filter("problem is null")


def rows_of(df):
    return sorted(map(repr, df.collect()))


def named(spark, name):
    return spark.createDataFrame([(name,)], "source string")


def test_an_intake_rewrites_only_the_buckets_it_touches(spark, scratch):
    store = metadata_store(spark, scratch)
    first = fetches(spark, [(i, "old", 2) for i in range(200)])
    assert len(store.take_in(valid(first), named(spark, "a"))) > 30
    folders = {r.bucket: r.folder for r in store.log().filter("bucket is not null").collect()}
    later = fetches(spark, [(7, "new", 3), (8, "late", 1), (7, "newest", 4)])
    touched = store.take_in(valid(later), named(spark, "b"))
    assert 1 <= len(touched) <= 2
    current = store.log().filter("bucket is not null").groupBy("bucket").agg(F.max_by("folder", "version").alias("folder")).collect()
    assert {r.bucket for r in current if folders[r.bucket] != r.folder} == set(touched)
    assert rows_of(store.read()) == rows_of(upsert_metadata(first.unionByName(later)))
    store.take_in(valid(later), named(spark, "b"))
    assert rows_of(store.read()) == rows_of(upsert_metadata(first.unionByName(later)))


def test_the_earlier_store_compares_only_the_records_fetched_since(spark):
    raw = fetches(spark, [(1, "old", 1), (1, "older", 2), (1, "new", 9), (2, "same", 2), (2, "late", 1), (3, "first", 9), (4, "both", 3), (4, "two", 3), (4, "new", 8)])
    since = F.lit("2024-01-05").cast("timestamp_ntz")
    store = upsert_metadata(raw)
    newer = store.filter(F.col("fetched_at") >= since).select("kind", "id")
    replaced = replaced_fetches(raw, newer, since)
    assert sorted(r.id for r in replaced.collect()) == [1, 4]
    earlier = store.filter(F.col("fetched_at") < since).unionByName(replaced)
    assert rows_of(earlier) == rows_of(upsert_metadata(raw.filter(F.col("fetched_at") < since)))


def test_a_stopped_intake_leaves_the_store_as_it_was(spark, scratch, monkeypatch):
    store = metadata_store(spark, scratch)
    store.take_in(valid(fetches(spark, [(1, "old", 2), (2, "old", 2)])), named(spark, "a"))
    before = rows_of(store.read())
    newer = valid(fetches(spark, [(1, "new", 3)]))
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "path", f"{scratch}/other")  # the rows are written where no log names them
        store.take_in(newer, named(spark, "b"))
    assert rows_of(store.read()) == before
    store.take_in(newer, named(spark, "b"))
    assert [r.payload for r in store.read().filter("id = 1").collect()] == [PAYLOAD % (1, "new")]


def test_only_new_files_are_read_and_a_rewritten_table_starts_afresh(spark, scratch):
    raw, store = f"{scratch}/raw", metadata_store(spark, f"{scratch}/store")
    seen = []

    def prepare(rows):
        seen.append(rows.count())
        return valid(rows)

    def current():
        return rows_of(follow_files(store, spark.read.schema("url string, payload string, fetched_at timestamp_ntz").parquet(raw), prepare))

    first, second = fetches(spark, [(1, "a", 1), (2, "b", 1)]), fetches(spark, [(2, "c", 2)])
    first.coalesce(1).write.parquet(raw)
    assert current() == rows_of(upsert_metadata(first)) and current()
    second.coalesce(1).write.mode("append").parquet(raw)
    assert current() == rows_of(upsert_metadata(first.unionByName(second)))
    second.coalesce(1).write.mode("overwrite").parquet(raw)
    assert current() == rows_of(upsert_metadata(second))
    assert seen == [2, 1, 1]


def test_a_first_intake_merges_and_writes_its_rows_once(spark, scratch):
    merges = []

    def merge(rows):
        merges.append(1)
        return newest_fetches(rows)

    raw = fetches(spark, [(1, "a", 1), (1, "b", 2), (2, "c", 1)])
    store = KeptTable(spark, scratch, STORE_SCHEMA, ["kind", "id"], merge)
    store.take_in(valid(raw), named(spark, "a"))
    assert len(merges) == 1 and len(os.listdir(f"{scratch}/rows")) == 1
    assert rows_of(store.read()) == rows_of(upsert_metadata(raw))


def test_an_intake_deals_its_rows_out_before_it_sorts_them(spark, scratch):
    """Sorting whole payloads before the shuffle as well would spill on large files."""
    plans = []

    def merge(rows):
        merged = newest_fetches(rows)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    store = KeptTable(spark, scratch, STORE_SCHEMA, ["kind", "id"], merge)
    store.take_in(valid(fetches(spark, [(1, "a", 1), (1, "b", 2), (2, "c", 1)])), named(spark, "a"))
    above, below = plans[0].split("Exchange ")
    assert "Aggregate" in above and "Aggregate" not in below


def test_rows_of_new_files_are_picked_without_a_shuffle(spark, scratch):
    fetches(spark, [(1, "a", 1), (2, "b", 1)]).write.parquet(f"{scratch}/raw")
    raw = spark.read.schema("url string, payload string, fetched_at timestamp_ntz").parquet(f"{scratch}/raw")
    plans = []

    def prepare(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return valid(rows)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    follow_files(metadata_store(spark, f"{scratch}/store"), raw, prepare)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_jobs_share_one_store(spark, odd):
    jobs.upsert_metadata(spark, odd)
    plan = jobs.artist_credits(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan


def test_read_written_reports_other_errors(spark, scratch):
    assert read_written(spark, f"{scratch}/none", "a int").count() == 0
    with pytest.raises(Exception, match="PARSE"):
        read_written(spark, scratch, "a no type")


@pytest.mark.parametrize("parts", [0, 3])
@pytest.mark.parametrize(
    "stream, batch, key",
    [
        ("stream_metadata_upsert", "upsert_metadata", None),
        ("stream_listen_requests", "mark_listened", None),
        ("stream_listen_rejects", "unmatched_listens", None),
        ("stream_additions", "add_entries", ["seq", "discogs_url", "reason"]),
        ("stream_upload_index", "upsert_image_index", None),
    ],
)
def test_streams_end_equal_to_batch_jobs(spark, odd, scratch, stream, batch, key, parts):
    """On tables of one file each, and on folders of part files."""
    for name in ("sheet_rows", "metadata_raw", "image_index", "upload_results", "listen_requests", "addition_requests"):
        if parts:
            read_table(spark, odd, name).repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
        else:
            shutil.copy(os.path.join(odd, f"{name}.parquet"), scratch)
    found, expected = (getattr(jobs, job)(spark, scratch) for job in (stream, batch))
    columns = key or expected.columns
    assert rows_of(found.select([F.col(c).cast("string") for c in columns])) == rows_of(expected.select([F.col(c).cast("string") for c in columns]))


@pytest.mark.parametrize("name", ["listen_requests", "upload_results"])
def test_a_stream_takes_all_arrived_files_in_one_batch(spark, odd, scratch, name):
    rows = read_table(spark, odd, name)
    rows.repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    batches = []
    run_until_caught_up(jobs._stream(spark, scratch, name), lambda batch, _: batches.append(batch.count()), f"{scratch}/progress")
    assert batches == [rows.count()]
