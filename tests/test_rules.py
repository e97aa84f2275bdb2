"""Cell rules, validation and per-row decisions on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sheet_df
from cratedig.functions.links import link_key
from cratedig.functions.text import album_slug, extract_name, protect_title, split_list, unwrap_image, unwrap_text
from cratedig.functions.numbers import partial_date
from cratedig.operators.browse import drop_personal
from cratedig.operators.enrich import release_date_column
from cratedig.operators.metadata import artist_credits
from cratedig.operators.parse import annotate, listen_status, parse_entries, parse_issues
from cratedig.sources.sheet import scan_sheet


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "cell,parts",
    [
        ("a; b;; a", ["a", "b", "a"]),
        ("a|b", ["a", "b"]),
        ("a|b; c", ["a|b", "c"]),
        ("a, b", ["a, b"]),
        ("", []),
        ("Folk, World, & Country", ["Folk, World, & Country"]),
        (" x 　;\ty ", ["x", "y"]),
    ],
)
def test_split_list(spark, cell, parts):
    assert one(spark, split_list, cell) == parts


@pytest.mark.parametrize(
    "cell,text",
    [('=T("4:30")', "4:30"), ('=T("Don\'t")', "Don't"), ("Vol. 2", "Vol. 2"), ('=T("a\nb")', "a\nb")],
)
def test_unwrap_text(spark, cell, text):
    assert one(spark, unwrap_text, cell) == text


@pytest.mark.parametrize("title,stored", [("4:30", '=T("4:30")'), ("Don't", '=T("Don\'t")'), ("Vol. 2", "Vol. 2")])
def test_protect_title(spark, title, stored):
    assert one(spark, protect_title, title) == stored


@pytest.mark.parametrize(
    "cell,url",
    [('=IMAGE("http://h/a.jpg")', "http://h/a.jpg"), ("=IMAGE('http://h/b.png')", "http://h/b.png"), ("http://h/a.jpg", "")],
)
def test_unwrap_image(spark, cell, url):
    assert one(spark, unwrap_image, cell) == url


@pytest.mark.parametrize(
    "url,kind,key",
    [
        ("https://www.recordbase.example/A-B/master/view/12?x=1", "master", 12),
        ("/release/7-A b", "release", 7),
        ("https://h/artist/3?r=/master/9", "unknown", None),
        ("recordbase.example/master/5-Slug", "master", 5),
        ("", "none", None),
    ],
)
def test_link_key(spark, url, kind, key):
    row = spark.createDataFrame([(url,)], "v string").select(*[c for c in link_key(F.col("v"))]).first()
    assert (row[0], row[1]) == (kind, key)


def test_album_slug(spark):
    df = spark.createDataFrame(
        [('=T("21")', "Some One", "2011", "https://h/master/55"), ("夜の歌", "Lamp", "2004", "")],
        "a string, b string, y string, u string",
    )
    got = [r[0] for r in df.select(album_slug(F.col("a"), F.col("b"), F.col("y"), F.col("u"))).collect()]
    assert got == ["t21_some_one_2011_55", "_lamp_2004"]


def test_extract_name(spark):
    assert one(spark, extract_name, "/x/ Soul/R&B") == "_x__Soul_R_B"


@pytest.mark.parametrize(
    "text,day",
    [
        ("1991", dt.date(1991, 1, 1)),
        ("1991-00-00", dt.date(1991, 1, 1)),
        ("1991-09-23", dt.date(1991, 9, 23)),
        ("1991-02-30", None),
        ("0000", None),
        ("1991-09", None),
        ("0", None),
    ],
)
def test_partial_date(spark, text, day):
    assert one(spark, partial_date, text) == day


# Made-up sheet rows covering every validation rule.
RULE_ROWS = [
    dict(row_id=2, score="7.5", album="A", year="1954", listened_on="43515", album_artwork='=IMAGE("u.jpg")'),
    dict(row_id=3, score="0", album="B", year="1954", listened_on="43515", album_artwork='=IMAGE("u.jpg")'),
    dict(row_id=4, score="", album="C", year="", listened_on="", album_artwork='=IMAGE("u.jpg")'),
    dict(row_id=5, score="nope", album="D", year="1999", listened_on="", album_artwork='=IMAGE("u.jpg")'),
    dict(row_id=6, score="Nope", album="E", year="1999", listened_on="", album_artwork='=IMAGE("u.jpg")'),
    dict(row_id=7, score="8", album="F", year="199x", listened_on=""),
    dict(row_id=8, score="nope", album="G", year="1999", listened_on="43515"),
    dict(row_id=9, score="8", album="H", year="1999", listened_on="2019-02-19"),
    dict(row_id=10, score="8", album="I", year="1999", listened_on=""),
    dict(row_id=11, score="", album="J", year="1999", listened_on="", main_artist_id="5; x1"),
    dict(row_id=12, score="7,5", album="K", year=" 2001 ", listened_on=""),
    dict(row_id=1, score="Score", album="Album", year="Year"),
]


def test_validation_rules(spark):
    sheet = scan_sheet(sheet_df(spark, RULE_ROWS))
    issues = {(r.row_id, r.code) for r in parse_issues(sheet).collect()}
    assert issues == {
        (4, "default_year"),
        (6, "unexpected_score"),
        (7, "bad_year"),
        (8, "date_without_score"),
        (9, "bad_date"),
        (10, "score_without_date"),
        (11, "no_artwork"),
        (11, "bad_artist_id"),
        (12, "unexpected_score"),
        (12, "no_artwork"),
    }
    entries = {r.row_id: r for r in parse_entries(sheet).collect()}
    assert sorted(entries) == [2, 3, 4, 5, 6, 12]
    assert entries[2].listened_on == dt.date(2019, 2, 19) and entries[2].score == 7.5
    assert entries[3].score == 0.0
    assert entries[4].year == 1 and entries[12].year == 2001
    status = {r.row_id: r for r in listen_status(parse_entries(sheet)).collect()}
    assert status[5].dropped and not status[5].listened
    assert not status[6].dropped and not status[6].listened
    assert status[2].listened and status[2].dt == dt.datetime(2019, 2, 19)


def test_each_row_is_album_or_has_one_error(spark, odd):
    from cratedig.jobs import _sheet

    errors = annotate(_sheet(spark, odd)).groupBy("row_id").agg(
        F.sum(F.when(F.col("error").isNotNull(), 1).otherwise(0)).alias("e")
    )
    assert errors.filter("e > 1").count() == 0


def test_drop_personal(spark):
    rows = [
        dict(row_id=2, reason="Manual"),
        dict(row_id=3, reason="relation , MANUAL"),
        dict(row_id=4, reason="Manual; Relation"),
        dict(row_id=5, reason="Manual, Prize"),
        dict(row_id=6, reason=""),
        dict(row_id=7, reason="relation "),
    ]
    kept = [r.row_id for r in drop_personal(scan_sheet(sheet_df(spark, rows))).orderBy("row_id").collect()]
    assert kept == [4, 5, 6, 7]


def test_artist_credits(spark):
    records = spark.createDataFrame(
        [("master", 1, [(5, "A (2)"), (0, "B"), (5, "A")]), ("master", 2, [])],
        "kind string, id bigint, artists array<struct<id:bigint,name:string>>",
    )
    got = artist_credits(records).collect()
    assert [(r.id, r.cover_artists, r.main_artist_id) for r in got] == [(1, "A, B", "5; 5")]


REC = "struct<year:string,released:string,release:string,has_release_key:boolean>"


@pytest.mark.parametrize(
    "master,release,expected",
    [
        (("1991", None, None, False), (None, "1991-09-23", None, False), dt.date(1991, 9, 23)),
        (("1991", None, None, False), (None, "1991-00-00", None, False), dt.date(1991, 1, 1)),
        (("1991", None, None, False), (None, "1992-01-05", None, False), dt.date(1990, 1, 1)),
        (("1991", None, None, False), (None, "1991-09", None, False), dt.date(1990, 1, 1)),
        (("1991", None, None, False), None, dt.date(1991, 1, 1)),
        (None, ("1991", "1991-09-23", None, False), dt.date(1991, 1, 1)),
        (None, ("0", None, None, False), dt.date(1990, 1, 1)),
        (None, ("1991", None, "1985", True), dt.date(1985, 1, 1)),
    ],
)
def test_release_date_rules(spark, master, release, expected):
    df = spark.createDataFrame([(master, release, 1990)], f"m {REC}, r {REC}, y int")
    got = df.select(release_date_column(F.col("m"), F.col("r"), F.col("y"))).first()[0]
    assert got == expected
