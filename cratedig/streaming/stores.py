"""Streaming jobs over the catalogue's request and fetch tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.config import BASE_URL, checkpoint_root
from cratedig.operators.images import apply_event_summary, event_summary
from cratedig.operators.metadata import metadata_store
from cratedig.operators.requests import listen_matches, refused_listens, resolved_additions
from cratedig.functions.numbers import serial_to_date
from cratedig.functions.text import strip
from cratedig.sources.kept import KeptTable, read_written, table_keys
from cratedig.sources.metadata import classify_metadata


def write_partial(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch's partial result in its own partition, replacing a
    previous attempt of the same batch."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All partials written so far (empty before the first batch)."""
    return read_written(spark, path, schema + ", batch_id bigint")


def run_until_caught_up(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now, batch by batch, then stop.  Progress
    is kept in ``checkpoint``, so a later run continues where this one ended."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- metadata store -------------------------------------------------------

_REJECT_SCHEMA = "url string, fetched_at timestamp_ntz, problem string"


def _batch_name(spark: SparkSession, batch_id: int) -> DataFrame:
    return spark.createDataFrame([(f"batch {batch_id}",)], "source string")


def metadata_batch(store: KeptTable, store_dir: str) -> Callable[[DataFrame, int], None]:
    """Per batch: merge the valid fetches into the store, and keep the others in quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_metadata(batch)
        store.take_in(classified.filter(F.col("problem").isNull()), _batch_name(batch.sparkSession, batch_id))
        rejects = classified.filter(F.col("problem").isNotNull()).select("url", "fetched_at", "problem")
        write_partial(rejects, f"{store_dir}/quarantine", batch_id)

    return handle


def read_metadata_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_partials(spark, f"{store_dir}/quarantine", _REJECT_SCHEMA).drop("batch_id")


def stream_metadata_upsert(spark: SparkSession, fetches: DataFrame, store_dir: str) -> DataFrame:
    """Fold a stream of fetch results into the metadata store at ``store_dir``.

    Reading the store costs the same after any number of batches."""
    checkpoint_root(spark)
    store = metadata_store(spark, f"{store_dir}/store")
    run_until_caught_up(fetches, metadata_batch(store, store_dir), f"{store_dir}/_checkpoint")
    return store.read()


# --- listen requests ------------------------------------------------------

_LISTEN_PARTIAL = (
    "row_id bigint, s struct<seq:bigint,score:double>, "
    "d struct<seq:bigint,listened_on:date>"
)
_LISTEN_REJECT = "seq bigint, problem string, album_name string, discogs_url string"


def listen_batch(scanned: DataFrame, state_dir: str, base: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        m = listen_matches(scanned, batch, base).checkpoint()
        ok = m.filter(~F.col("bad_score") & F.col("row_id").isNotNull())
        partial = ok.groupBy("row_id").agg(
            F.max(F.struct("seq", "score")).alias("s"),
            F.max(F.when(F.col("listened_on").isNotNull(), F.struct("seq", "listened_on"))).alias("d"),
        )
        write_partial(partial, f"{state_dir}/marks", batch_id)
        rejects = refused_listens(m)
        write_partial(rejects, f"{state_dir}/rejected", batch_id)

    return handle


def read_listen_marks(spark: SparkSession, scanned: DataFrame, state_dir: str) -> DataFrame:
    """Score and date per matched row over all partials (greatest seq wins)."""
    partials = read_partials(spark, f"{state_dir}/marks", _LISTEN_PARTIAL)
    winners = partials.groupBy("row_id").agg(F.max("s").alias("s"), F.max("d").alias("d"))
    own = scanned.select(
        F.col("row_id").alias("_rid"), serial_to_date(strip(F.col("listened_on"))).alias("_own")
    )
    return winners.join(own, F.col("row_id") == F.col("_rid"), "left").select(
        "row_id",
        F.col("s.seq").alias("seq"),
        F.col("s.score").alias("score"),
        F.coalesce(F.col("d.listened_on"), F.col("_own")).alias("listened_on"),
    )


def read_listen_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    return (
        read_partials(spark, f"{state_dir}/rejected", _LISTEN_REJECT)
        .drop("batch_id")
        .dropDuplicates(["seq"])
    )


def stream_listen_requests(
    spark: SparkSession, scanned: DataFrame, requests: DataFrame, state_dir: str, base: str = BASE_URL
) -> DataFrame:
    """Apply a stream of listen requests against a sheet snapshot."""
    checkpoint_root(spark)
    run_until_caught_up(requests, listen_batch(scanned, state_dir, base), f"{state_dir}/_checkpoint")
    return read_listen_marks(spark, scanned, state_dir)


# --- additions ------------------------------------------------------------

_ADD_PARTIAL = "seq bigint, row_id bigint, discogs_url string, reason string"
_ADD_REJECT = "seq bigint"


def additions_batch(first_free_row: int, store: DataFrame, state_dir: str, base: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = resolved_additions(batch, store, base).checkpoint()
        appended = resolved.filter("accepted").select(
            "seq", (F.lit(first_free_row) + F.col("seq")).alias("row_id"), "discogs_url", "reason"
        )
        write_partial(appended, f"{state_dir}/appended", batch_id)
        write_partial(resolved.filter(~F.col("accepted")).select("seq"), f"{state_dir}/rejected", batch_id)

    return handle


def stream_additions(
    spark: SparkSession,
    sheet: DataFrame,
    additions: DataFrame,
    store: DataFrame,
    state_dir: str,
    base: str = BASE_URL,
) -> DataFrame:
    """Append rows for a stream of addition requests.

    A request's row_id is the sheet's largest row_id plus its seq: unique,
    above every existing row, and the same whichever batch carries it.
    """
    checkpoint_root(spark)
    top = sheet.agg(F.max("row_id")).first()[0] or 0
    run_until_caught_up(additions, additions_batch(int(top), store, state_dir, base), f"{state_dir}/_checkpoint")
    return (
        read_partials(spark, f"{state_dir}/appended", _ADD_PARTIAL)
        .drop("batch_id")
        .dropDuplicates(["seq"])
    )


def read_rejected_additions(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_partials(spark, f"{state_dir}/rejected", _ADD_REJECT).drop("batch_id").distinct()


# --- image index ----------------------------------------------------------

_UPLOAD_PARTIAL = (
    "album_id string, first_upload_at timestamp_ntz, "
    "last_upload struct<done_at:timestamp_ntz,object_key:string>, last_override_at timestamp_ntz"
)


def _merged_events(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*table_keys(summaries, "album_id")).agg(
        F.min("first_upload_at").alias("first_upload_at"),
        F.max("last_upload").alias("last_upload"),
        F.max("last_override_at").alias("last_override_at"),
    )


def upload_events(spark: SparkSession, state_dir: str) -> KeptTable:
    """First and last events of every slug so far, kept at ``state_dir``."""
    return KeptTable(spark, f"{state_dir}/events", _UPLOAD_PARTIAL, ["album_id"], _merged_events)


def upload_batch(events: KeptTable, state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        events.take_in(event_summary(batch), _batch_name(batch.sparkSession, batch_id))
        overrides = batch.filter(F.col("action") == "override").select("album_id", "done_at")
        write_partial(overrides, f"{state_dir}/overrides", batch_id)

    return handle


def stream_upload_index(
    spark: SparkSession, index: DataFrame, events: DataFrame, state_dir: str
) -> DataFrame:
    """Keep the image index current as upload and override events arrive; the
    events seen so far take effect in the order in which they happened."""
    checkpoint_root(spark)
    seen = upload_events(spark, state_dir)
    run_until_caught_up(events, upload_batch(seen, state_dir), f"{state_dir}/_checkpoint")
    return apply_event_summary(index, seen.read())


def read_refused_overrides(spark: SparkSession, index: DataFrame, state_dir: str) -> DataFrame:
    """Streamed overrides of slugs that were not indexed when they happened."""
    overrides = read_partials(spark, f"{state_dir}/overrides", "album_id string, done_at timestamp_ntz")
    firsts = upload_events(spark, state_dir).read().select("album_id", "first_upload_at")
    return (
        overrides.drop("batch_id")
        .join(index.select("album_id"), "album_id", "left_anti")
        .join(firsts, "album_id", "left")
        .filter(F.col("first_upload_at").isNull() | (F.col("first_upload_at") > F.col("done_at")))
        .select("album_id", "done_at")
    )
