"""Stores, requests and streams: brute-force and batch-split checks."""

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from cratedig import jobs
from cratedig.operators import images
from cratedig.operators.graph import artist_components
from cratedig.operators.history import approx_score_quantiles
from cratedig.operators.parse import listen_status, parse_entries
from cratedig.sources.tables import SCHEMAS, read_table
from cratedig.streaming import stores


def _apply_events_in_order(index_rows, events):
    """Straightforward replay of upload / override events in done_at order."""
    entries = {a: (k, nf) for a, k, nf in index_rows}
    order = sorted(events, key=lambda e: (e[3], 0 if e[2] == "upload" else 1, e[1]))
    for album_id, key, action, _ in order:
        if action == "upload":
            entries[album_id] = (key, False)
        elif album_id in entries:
            entries[album_id] = (album_id, False)
    return {(a, k, nf) for a, (k, nf) in entries.items()}


def test_upsert_image_index_matches_replay(spark, odd):
    index = read_table(spark, odd, "image_index")
    events = read_table(spark, odd, "upload_results")
    got = {tuple(r) for r in images.upsert_image_index(index, events).collect()}
    want = _apply_events_in_order([tuple(r) for r in index.collect()], [tuple(r) for r in events.collect()])
    assert got == want


def test_upsert_image_index_order_cases(spark):
    t = dt.datetime(2025, 1, 1)
    index = spark.createDataFrame([("a", "a.jpg", True)], "album_id string, object_key string, not_found boolean")
    events = spark.createDataFrame(
        [
            ("b", "b", "override", t),  # before b is uploaded: refused
            ("b", "b1.jpg", "upload", t + dt.timedelta(days=1)),
            ("c", "c1.jpg", "upload", t),
            ("c", "c", "override", t),  # same time as the upload: applies after it
            ("a", "a", "override", t),
        ],
        "album_id string, object_key string, action string, done_at timestamp_ntz",
    )
    got = {tuple(r) for r in images.upsert_image_index(index, events).collect()}
    assert got == {("a", "a", False), ("b", "b1.jpg", False), ("c", "c", False)}
    refused = [tuple(r)[0] for r in images.rejected_overrides(index, events).collect()]
    assert refused == ["b"]


def _union_find(entries):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in entries:
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {i: find(i) for i in parent}
    sizes = pd.Series(list(comp.values())).value_counts().to_dict()
    return {(i, c, sizes[c]) for i, c in comp.items()}


def test_artist_components_match_union_find(spark, sf001):
    entries = parse_entries(jobs._sheet(spark, sf001))
    got = {tuple(r) for r in artist_components(entries).collect()}
    lists = [r.main_artists for r in entries.select("main_artists").collect() if r.main_artists]
    assert got == _union_find(lists)


def test_quantiles_within_rank_tolerance(spark, sf001):
    entries = parse_entries(jobs._sheet(spark, sf001))
    got = {r.genre: r for r in approx_score_quantiles(entries).collect()}
    listened = listen_status(entries).filter("listened").select("genres", "score").toPandas()
    per_genre = {}
    for genres, score in zip(listened.genres, listened.score):
        for g in set(genres):
            per_genre.setdefault(g, []).append(score)
    assert set(got) == set(per_genre)
    for g, scores in per_genre.items():
        s = sorted(scores)
        n = len(s)
        assert got[g].listened == n
        for q, value in ((0.5, got[g].p50), (0.9, got[g].p90)):
            target = max(1, math.ceil(round(q * n, 9)))
            tol = max(1, n // 100)
            ranks = [i + 1 for i, v in enumerate(s) if v == value]
            assert any(abs(r - target) <= tol for r in ranks)


def _brute_force_marks(sheet_rows, reqs):
    """Row-by-row reading of the listen matching rules."""
    import re

    def strip(x):
        return (x or "").strip()

    def canon(url):
        path = re.match(r"(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", url or "").group(1)
        for kind in ("master", "release"):
            m = re.search(rf"/{kind}/(?:view/)?([0-9]+)", path)
            if m:
                return f"{kind}/{int(m.group(1))}"
        return None

    def unwrap(x):
        m = re.fullmatch(r'=T\("(.*)"\)', x or "", re.S)
        return m.group(1) if m else (x or "")

    rows = sorted((r for r in sheet_rows if r["row_id"] != 1), key=lambda r: r["row_id"])
    by_seq = {}
    for r in reqs:
        by_seq[r["seq"]] = r
    marks = {}
    for seq, r in sorted(by_seq.items()):
        if r["score"] is None or not (0 <= r["score"] <= 10):
            continue
        link = canon(strip(r["discogs_url"])) if strip(r["discogs_url"]) else None
        hit = None
        for row in rows:
            if link and canon(strip(row["discogs_url"])) == link:
                hit = row["row_id"]
                break
        for row in rows:
            # A request without a title, artists or year has no title key.
            complete = None not in (r["year"], r["album_name"], r["cover_artists"])
            if complete and (
                strip(unwrap(row["album"])), strip(unwrap(row["artist"])), strip(unwrap(row["year"]))
            ) == (strip(r["album_name"]), strip(r["cover_artists"]), str(r["year"])):
                hit = row["row_id"] if hit is None else min(hit, row["row_id"])
                break
        if hit is not None:
            marks.setdefault(hit, []).append(r)
    return {
        row_id: (max(rs, key=lambda x: x["seq"])["seq"], max(rs, key=lambda x: x["seq"])["score"])
        for row_id, rs in marks.items()
    }


def test_mark_listened_matches_brute_force(spark, odd):
    sheet = read_table(spark, odd, "sheet_rows")
    reqs = read_table(spark, odd, "listen_requests")
    got = {r.row_id: (r.seq, r.score) for r in jobs.mark_listened(spark, odd).collect()}
    want = _brute_force_marks([r.asDict() for r in sheet.collect()], [r.asDict() for r in reqs.collect()])
    assert got == want


def _split_table(spark, folder, name, target, parts):
    """Write a table as ``parts`` shuffled files so a stream sees many batches."""
    df = read_table(spark, folder, name).withColumn("_part", (F.rand(7) * parts).cast("int"))
    for p in random.Random(3).sample(range(parts), parts):
        df.filter(F.col("_part") == p).drop("_part").write.mode("append").parquet(f"{target}/{name}.parquet")


def _stream(spark, folder, name):
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{folder}/{name}.parquet")
    )


def test_streams_equal_batch(spark, odd, scratch):
    for name in ("metadata_raw", "listen_requests", "addition_requests", "upload_results"):
        _split_table(spark, odd, name, scratch, 4)
    store = stores.stream_metadata_upsert(spark, _stream(spark, scratch, "metadata_raw"), f"{scratch}/meta")
    assert {tuple(r) for r in store.collect()} == {tuple(r) for r in jobs.upsert_metadata(spark, odd).collect()}
    # A second run over the same checkpoint applies nothing twice.
    again = stores.stream_metadata_upsert(spark, _stream(spark, scratch, "metadata_raw"), f"{scratch}/meta")
    assert again.count() == store.count()

    marks = stores.stream_listen_requests(
        spark, jobs._sheet(spark, odd), _stream(spark, scratch, "listen_requests"), f"{scratch}/listens"
    )
    assert {tuple(r) for r in marks.collect()} == {tuple(r) for r in jobs.mark_listened(spark, odd).collect()}

    added = stores.stream_additions(
        spark,
        read_table(spark, odd, "sheet_rows"),
        _stream(spark, scratch, "addition_requests"),
        jobs._store(spark, odd),
        f"{scratch}/adds",
    )
    batch = jobs.add_entries(spark, odd)
    assert {(r.seq, r.discogs_url, r.reason) for r in added.collect()} == {
        (r.seq, r.discogs_url, r.reason) for r in batch.collect()
    }
    top = read_table(spark, odd, "sheet_rows").agg(F.max("row_id")).first()[0]
    ids = [r.row_id for r in added.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > top

    index = stores.stream_upload_index(
        spark, read_table(spark, odd, "image_index"), _stream(spark, scratch, "upload_results"), f"{scratch}/idx"
    )
    assert {tuple(r) for r in index.collect()} == {tuple(r) for r in jobs.upsert_image_index(spark, odd).collect()}


def test_predicted_scores_beat_the_mean(spark, sf001):
    from cratedig.operators.predict import predict_scores

    entries = parse_entries(jobs._sheet(spark, sf001))
    predictions, report = predict_scores(entries)
    assert report.holdout_mae <= 0.9 * report.baseline_mae
    values = predictions.agg(F.min("predicted"), F.max("predicted"), F.count("*")).first()
    assert 0 <= values[0] and values[1] <= 10
    assert values[2] == listen_status(entries).filter(~F.col("dropped")).count()
