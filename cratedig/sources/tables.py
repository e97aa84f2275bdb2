"""Declared schemas of the catalogue tables and a reader for a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHEET_SCHEMA = (
    "row_id bigint, score string, album string, artist string, year string, "
    "listened_on string, reason string, album_artwork string, discogs_url string, "
    "main_artist_id string, genres string, styles string"
)
METADATA_RAW_SCHEMA = "url string, payload string, fetched_at timestamp_ntz"
IMAGE_INDEX_SCHEMA = "album_id string, object_key string, not_found boolean"
UPLOAD_RESULTS_SCHEMA = (
    "album_id string, object_key string, action string, done_at timestamp_ntz"
)
LISTEN_REQUESTS_SCHEMA = (
    "seq bigint, discogs_url string, album_name string, cover_artists string, "
    "year int, score double, listened_on date"
)
ADDITION_REQUESTS_SCHEMA = "seq bigint, discogs_url string, reason string"

SCHEMAS = {
    "sheet_rows": SHEET_SCHEMA,
    "sheet_prior": SHEET_SCHEMA,
    "metadata_raw": METADATA_RAW_SCHEMA,
    "image_index": IMAGE_INDEX_SCHEMA,
    "upload_results": UPLOAD_RESULTS_SCHEMA,
    "listen_requests": LISTEN_REQUESTS_SCHEMA,
    "addition_requests": ADDITION_REQUESTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a catalogue folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
