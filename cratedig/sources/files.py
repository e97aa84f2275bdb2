"""Published files: quoted header-less CSV extracts and JSON album dumps.

Writers produce ordered part files (range-partitioned on the order key and
sorted inside each part), so concatenating the parts in name order gives the
file in order without funnelling the data through one task.  Readers number
lines from file metadata, again without a single-task pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Options that make Spark's CSV writer emit every field quoted, quotes
# doubled, ends untrimmed, UTF-8, LF line ends and no header.
CSV_WRITE_OPTIONS = {
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "header": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# Rows per written part file; each part is read back by one task.
MAX_RECORDS_PER_FILE = 1_000_000

EXTRACT_SCHEMA = (
    "album string, artist string, year string, reason string, discogs_url string, "
    "main_artist_id string, genres string, styles string"
)
PUBLIC_SCHEMA = (
    "score string, album string, artist string, year string, listened_on string, "
    "reason string, album_artwork string, discogs_url string, main_artist_id string, "
    "genres string, styles string"
)
DUMP_SCHEMA = (
    "album_artwork_url string, album_name string, cover_artists string, "
    "discogs_url string, genres array<string>, listened_on date, "
    "main_artists array<bigint>, note string, reasons array<string>, score double, "
    "styles array<string>, year int"
)
DUMP_FIELDS = tuple(f.split(" ")[0] for f in DUMP_SCHEMA.split(", "))


def _schema_columns(schema: str) -> list[str]:
    return [f.strip().split(" ")[0] for f in schema.split(",")]


def write_ordered_csv(df: DataFrame, path: str, order_col: str, columns: list[str]) -> None:
    """Write ``columns`` as quoted CSV in ``order_col`` order, replacing
    whatever ``path`` held (the commit protocol publishes all or nothing)."""
    (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .select(*columns)
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .csv(path)
    )


def read_csv_cells(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read quoted CSV with a text schema; empty fields become ''."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _schema_columns(schema)])


def read_numbered_csv(spark: SparkSession, path: str, schema: str, line_col: str = "line") -> DataFrame:
    """Read quoted CSV part files and number their records from 1 in file
    order (part number, then file sequence, then position in the file).

    Multi-line records keep a part file in one split, so the position inside
    a file is its reading order; per-file counts (one row per file) give the
    offsets.
    """
    raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    cols = _schema_columns(schema)
    name = F.col("_metadata.file_name")
    tagged = raw.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols],
        F.regexp_extract(name, r"part-(\d+)", 1).cast("bigint").alias("_part"),
        F.regexp_extract(name, r"-c(\d+)\.", 1).try_cast("bigint").alias("_seq"),
        name.alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    in_file = tagged.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_file").orderBy("_pos"))
    )
    files = tagged.groupBy("_file", "_part", "_seq").agg(F.count(F.lit(1)).alias("_count"))
    offsets = files.select(
        "_file",
        F.coalesce(
            F.sum("_count").over(
                Window.orderBy("_part", "_seq", "_file").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return in_file.join(offsets, "_file").select(
        (F.col("_offset") + F.col("_n")).alias(line_col), *cols
    )


def write_json_dump(entries: DataFrame, path: str) -> None:
    """JSON Lines: one object per album, keys sorted, nulls written, dates ISO."""
    (
        entries.select(*DUMP_FIELDS)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_json_dump(spark: SparkSession, path: str, array: bool = False) -> DataFrame:
    """Read an album dump with the fixed schema, as JSON Lines or (``array``)
    as files each holding one JSON array; no validation."""
    reader = spark.read.schema(DUMP_SCHEMA).option("dateFormat", "yyyy-MM-dd")
    if array:
        reader = reader.option("multiLine", "true")
    return reader.json(path).select(*DUMP_FIELDS)
