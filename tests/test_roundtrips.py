"""Published files read back exactly what was written."""

import json
import os

from pyspark.sql import functions as F

from conftest import sheet_df
from cratedig.operators import exports
from cratedig.operators.parse import parse_entries
from cratedig.sources.files import DUMP_FIELDS, read_json_dump
from cratedig.sources.sheet import scan_sheet

# Made-up rows with the awkward cells real sheets hold: doubled quotes,
# digit titles, trailing spaces, U+3000, line breaks and underscore reasons.
ODD_ROWS = [
    dict(row_id=2, score="", album='12" Mix ', artist="A\tB", year="1999", reason="_mu_ Bossa Nova",
         album_artwork='=IMAGE("https://img.example/a.jpg")', discogs_url="https://h/master/1"),
    dict(row_id=3, score="8", album='=T("4:30")', artist="C", year="2001", listened_on="43000",
         reason="A/B; A&B; Prize", album_artwork='=IMAGE("https://img.example/b.png")'),
    dict(row_id=4, score="", album="夜の　歌", artist="Lamp", year="2004", reason="Prize; Prize",
         album_artwork='=IMAGE("u.gif")', genres="Folk, World, & Country"),
    dict(row_id=5, score="", album="Two\nLines", artist="D", year="", reason="Manual",
         album_artwork=""),
    dict(row_id=6, score="bad", album="E", year="x", reason="Prize"),
]


def test_json_dump_round_trip(spark, scratch):
    sheet = scan_sheet(sheet_df(spark, ODD_ROWS))
    back = exports.export_json(sheet, f"{scratch}/dump")
    expected = parse_entries(sheet).select(*DUMP_FIELDS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    # Every line holds every key, sorted, with nulls written out.
    lines = [
        line
        for name in os.listdir(f"{scratch}/dump")
        if name.endswith(".json")
        for line in open(f"{scratch}/dump/{name}", encoding="utf-8")
    ]
    for line in lines:
        assert list(json.loads(line)) == sorted(DUMP_FIELDS)
    # The same records as one JSON array read back alike.
    os.makedirs(f"{scratch}/array")
    with open(f"{scratch}/array/dump.json", "w", encoding="utf-8") as out:
        out.write("[" + ",".join(line.strip() for line in lines) + "]")
    arr = read_json_dump(spark, f"{scratch}/array", array=True)
    assert sorted(map(tuple, arr.collect()), key=repr) == sorted(map(tuple, back.collect()), key=repr)


def test_catalog_csv_round_trip(spark, scratch):
    sheet = scan_sheet(sheet_df(spark, ODD_ROWS))
    back = exports.export_catalog_csv(sheet, f"{scratch}/all").orderBy("line").collect()
    assert [r.line for r in back] == [1, 2, 3, 4]
    assert back[0].album == '12" Mix ' and back[0].artist == "A\tB"
    assert back[1].album == "4:30" and back[2].album == "夜の　歌" and back[3].album == "Two\nLines"
    raw = "".join(
        open(f"{scratch}/all/{n}", encoding="utf-8").read()
        for n in sorted(os.listdir(f"{scratch}/all"))
        if n.endswith(".csv")
    )
    assert raw.startswith('"12"" Mix ","A\tB","1999"')


def test_public_csv_round_trip(spark, scratch):
    sheet = scan_sheet(sheet_df(spark, ODD_ROWS))
    written = exports.generate_public_csv(sheet, f"{scratch}/public").orderBy("line").collect()
    assert [r.album for r in written] == ['12" Mix ', "4:30", "夜の　歌", "E"]
    assert all(r.score == "" and r.listened_on == "" for r in written)
    imported = exports.import_public_csv(spark, f"{scratch}/public").orderBy("row_id").collect()
    assert [r.row_id for r in imported] == [2, 3, 4, 5]
    assert [tuple(r)[1:] for r in imported] == [tuple(r)[1:] for r in written]


def test_extracts_keep_underscore_names(spark, scratch):
    sheet = scan_sheet(sheet_df(spark, ODD_ROWS))
    written = exports.export_by_descriptor(sheet, f"{scratch}/reasons")
    back = exports.read_extracts(spark, f"{scratch}/reasons")
    names = {r.name for r in back.select("name").distinct().collect()}
    assert "_mu__Bossa_Nova" in names and "A_B" in names
    # A/B and A&B share one extract; the row appears there once.
    assert back.filter(F.col("name") == "A_B").count() == 1
    assert back.filter(F.col("name") == "Prize").count() == 2
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, written.drop("row_id").collect()), key=repr
    )


def test_update_csv_datafiles_counts(spark, sf001, scratch):
    from cratedig.jobs import _sheet

    counts = {(r.kind, r.name): r.rows for r in exports.update_csv_datafiles(_sheet(spark, sf001), scratch).collect()}
    entries = parse_entries(_sheet(spark, sf001))
    assert counts[("all", "all")] == entries.count()
    per_reason = exports.descriptor_rows(_sheet(spark, sf001)).groupBy("name").count().collect()
    assert {("reason", r["name"]): r["count"] for r in per_reason} == {
        k: v for k, v in counts.items() if k[0] == "reason"
    }
