"""Tables of many part files, line breaks in cells, session time zones and long chains."""

from cratedig import jobs
from cratedig.operators.graph import connected_components
from cratedig.sources import files
from cratedig.sources.tables import read_table


def test_stream_reads_a_table_of_part_files(spark, odd, scratch):
    read_table(spark, odd, "metadata_raw").repartition(3).write.parquet(f"{scratch}/metadata_raw.parquet")
    batch = jobs.upsert_metadata(spark, scratch).count()
    assert batch > 0
    assert jobs.stream_metadata_upsert(spark, scratch).count() == batch


def test_line_breaks_in_cells_survive_csv(spark, scratch):
    cells = [(1, "a\rb"), (2, "a\nb"), (3, "a\r\nb")]
    files.write_ordered_csv(spark.createDataFrame(cells, "n long, album string"), f"{scratch}/csv", "n", ["album"])
    back = files.read_numbered_csv(spark, f"{scratch}/csv", "album string")
    assert sorted(tuple(r) for r in back.collect()) == cells


def test_lines_are_numbered_over_more_than_a_thousand_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "MAX_RECORDS_PER_FILE", 1)
    rows = spark.range(1, 1103).selectExpr("id", "cast(id as string) as album").coalesce(1)
    files.write_ordered_csv(rows, f"{scratch}/csv", "id", ["album"])
    back = files.read_numbered_csv(spark, f"{scratch}/csv", "album string")
    assert all(r.line == int(r.album) for r in back.collect())


def test_fetch_plan_does_not_depend_on_the_session_time_zone(spark, odd):
    plans = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        plans.append({tuple(r) for r in jobs.plan_fetches(spark, odd).collect()})
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert plans[0] == plans[1]


def test_a_long_chain_in_unfavourable_order_is_one_component(spark):
    order = [1, *range(200, 1, -1)]
    found = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")).collect()
    assert {tuple(r) for r in found} == {(n, 1) for n in range(1, 201)}
