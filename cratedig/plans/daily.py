"""One run that takes in all requests and uploads and stores a new snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.config import BASE_URL, MIRROR_PREFIX, SHEET_COLUMNS
from cratedig.operators.images import rejected_overrides, upsert_image_index
from cratedig.operators.links import canonicalize_links
from cratedig.operators.metadata import plan_fetches
from cratedig.operators.ordering import dense_positions
from cratedig.operators.requests import listen_matches, one_per_seq, refused_listens, resolved_additions, sheet_after_listens
from cratedig.plans.refresh import OUTPUT_COLUMNS, refresh
from cratedig.sources.kept import read_written
from cratedig.sources.sheet import HEADER_ROW_ID, header_row, scan_sheet

_RUNS = "run long, folder string"
REPORTS = ("rejected_additions", "refused_listens", "refused_overrides", "duplicates", "fetches")


@dataclass
class DailyRun:
    """What one run has written under ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """``sheet``, ``image_index``, ``applied`` or one of ``REPORTS``."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @property
    def rows(self) -> DataFrame:
        return self.read("sheet").filter(F.col("row_id") != HEADER_ROW_ID)


def last_run(spark: SparkSession, state_dir: str) -> DailyRun | None:
    """The last run that came to its end."""
    runs = read_written(spark, f"{state_dir}/runs", _RUNS).orderBy(F.desc("run")).limit(1).collect()
    return DailyRun(spark, runs[0].folder) if runs else None


def _names(kind: str, *keys: str) -> Column:
    return F.concat_ws(" ", F.lit(kind), *keys).alias("request")


def appended_rows(sheet: DataFrame, additions: DataFrame) -> DataFrame:
    """Sheet rows for accepted additions, numbered in seq order after the
    sheet's largest row_id; only link and reason are filled."""
    top = sheet.agg(F.max("row_id")).first()[0] or 0
    cells = {"discogs_url": F.col("discogs_url"), "reason": F.col("given_reason")}
    return dense_positions(additions, "seq", "position").select(
        (F.col("position") + top).alias("row_id"), *[cells.get(c, F.lit("")).alias(c) for c in SHEET_COLUMNS]
    )


def daily_run(
    sheet: DataFrame,
    index: DataFrame,
    store: DataFrame,
    additions: DataFrame,
    listens: DataFrame,
    events: DataFrame,
    state_dir: str,
    prefix: str = MIRROR_PREFIX,
    base: str = BASE_URL,
) -> DailyRun:
    """Take in finished uploads, append requested entries, record listens, then
    refresh every row, reporting duplicates.

    Each run writes to a folder of its own, with the requests that it applied;
    its last step names that folder in the list of runs.  The next run starts
    from there and leaves out requests already applied.  A run that was stopped
    has no place in the list, so nothing is lost or applied twice.  Requests
    that were rejected are tried again.  ``sheet`` and ``index`` are where the
    first run starts.
    """
    spark = sheet.sparkSession
    before = last_run(spark, state_dir)
    number = read_written(spark, f"{state_dir}/runs", _RUNS).count() + 1
    applied = spark.createDataFrame([], "request string")
    if before:
        sheet, index, applied = before.read("sheet"), before.read("image_index"), before.read("applied")
    run = DailyRun(spark, f"{state_dir}/run-{number}")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{run.folder}/{name}")
        return run.read(name)

    event_name = _names("upload", "album_id", "action", "done_at", "object_key")
    events = events.withColumn("request", event_name).join(applied, "request", "left_anti")
    refused_events = save(rejected_overrides(index, events), "refused_overrides")
    new_index = save(upsert_image_index(index, events), "image_index")

    additions = one_per_seq(additions).withColumn("request", _names("addition", "seq")).join(applied, "request", "left_anti")
    resolved = resolved_additions(additions, store, base).checkpoint()
    accepted = resolved.filter("accepted")
    save(resolved.filter("not accepted").select("seq", "discogs_url", F.col("given_reason").alias("reason")), "rejected_additions")
    longer = sheet.select(*OUTPUT_COLUMNS).unionByName(appended_rows(sheet, accepted)).checkpoint()

    listens = listens.withColumn("request", _names("listen", "seq")).join(applied, "request", "left_anti")
    matches = listen_matches(scan_sheet(longer), listens, base).checkpoint()
    save(refused_listens(matches), "refused_listens")
    heard = sheet_after_listens(longer, matches)

    result = refresh(heard, store, new_index, on_duplicate="report", prefix=prefix, base=base)
    new_sheet = save(header_row(heard).unionByName(result.rows), "sheet")
    save(result.duplicates, "duplicates")
    links = canonicalize_links(scan_sheet(new_sheet), base)
    save(plan_fetches(links, store, base=base), "fetches")

    taken = events.join(refused_events.select("album_id", "done_at", F.lit("override").alias("action")), ["album_id", "done_at", "action"], "left_anti").select("request")
    taken = taken.unionByName(accepted.select(_names("addition", "seq")))
    taken = taken.unionByName(matches.filter(~F.col("bad_score") & F.col("row_id").isNotNull()).select(_names("listen", "seq")))
    save(applied.unionByName(taken).distinct(), "applied")
    spark.createDataFrame([(number, run.folder)], _RUNS).coalesce(1).write.mode("append").parquet(f"{state_dir}/runs")
    return run
