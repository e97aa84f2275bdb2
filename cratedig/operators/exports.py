"""Publishing: the JSON dump, the catalogue and per-reason CSV extracts and
the shareable public sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.config import SHEET_COLUMNS
from cratedig.functions.text import extract_name
from cratedig.operators.browse import EXTRACT_CELLS, drop_personal
from cratedig.operators.parse import album_fields, fail_on_errors, valid_annotated
from cratedig.sources.files import (
    EXTRACT_SCHEMA,
    PUBLIC_SCHEMA,
    read_csv_cells,
    read_json_dump,
    read_numbered_csv,
    write_json_dump,
    write_ordered_csv,
)


def export_json(scanned: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write every valid album to ``path`` as JSON Lines and return the dump
    read back.  With ``strict`` any error row fails the job before writing."""
    if strict:
        fail_on_errors(scanned)
    annotated = valid_annotated(scanned)
    write_json_dump(annotated.select(*album_fields(annotated)), path)
    return read_json_dump(scanned.sparkSession, path)


def export_catalog_csv(scanned: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the catalogue extract (valid rows, eight cells, sheet order) and
    return it read back with line numbers."""
    if strict:
        fail_on_errors(scanned)
    valid = valid_annotated(scanned).select("row_id", *EXTRACT_CELLS)
    write_ordered_csv(valid, path, "row_id", list(EXTRACT_CELLS))
    return read_numbered_csv(scanned.sparkSession, path, EXTRACT_SCHEMA)


def descriptor_rows(scanned: DataFrame) -> DataFrame:
    """(name, row_id, eight cells): each valid row once under the extract
    name of every distinct reason it lists."""
    valid = valid_annotated(scanned)
    return (
        valid.select(
            F.explode(F.array_distinct(F.transform("reasons", extract_name))).alias("name"),
            "row_id",
            *EXTRACT_CELLS,
        )
    )


def export_by_descriptor(scanned: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write one extract per reason name under ``path/name=<name>/`` and
    return the written rows.

    Rows are range-partitioned on (name, row_id), so a reason held by a third
    of the catalogue is spread over many tasks, each writing an ordered part
    of that name's folder.  The whole output is replaced; folder names start
    with ``name=``, so names beginning with ``_`` are never hidden.
    """
    if strict:
        fail_on_errors(scanned)
    rows = descriptor_rows(scanned)
    (
        rows.repartitionByRange("name", "row_id")
        .sortWithinPartitions("name", "row_id")
        .select("name", *EXTRACT_CELLS)
        .write.mode("overwrite")
        .partitionBy("name")
        .options(
            quoteAll="true",
            quote='"',
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            header="false",
            encoding="UTF-8",
            lineSep="\n",
            emptyValue='""',
        )
        .csv(path)
    )
    return rows


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every extract under ``path`` with its extract name."""
    cells = spark.read.schema(EXTRACT_SCHEMA + ", name string").options(
        quote='"', escape='"', header="false", multiLine="true", mode="FAILFAST",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", lineSep="\n",
    ).option("basePath", path).csv(path)
    return cells.select(
        F.col("name"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXTRACT_CELLS],
    )


def generate_public_csv(scanned: DataFrame, path: str) -> DataFrame:
    """Write the shareable sheet (no personal rows, score and listen date
    blanked, no validation) and return it read back with line numbers."""
    public = drop_personal(scanned).select(
        "row_id",
        *[
            (F.lit("") if c in ("score", "listened_on") else F.col(c)).alias(c)
            for c in SHEET_COLUMNS
        ],
    )
    write_ordered_csv(public, path, "row_id", list(SHEET_COLUMNS))
    return read_numbered_csv(scanned.sparkSession, path, PUBLIC_SCHEMA)


def import_public_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the public CSV back as a sheet snapshot: row_id is 1 plus the
    record number, so the first album is row 2."""
    numbered = read_numbered_csv(spark, path, PUBLIC_SCHEMA, line_col="_line")
    return numbered.select((F.col("_line") + 1).alias("row_id"), *SHEET_COLUMNS)


def extract_line_counts(spark: SparkSession, reasons_path: str, all_path: str) -> DataFrame:
    """Line count of every written extract file set (kind, name, rows)."""
    per_reason = read_extracts(spark, reasons_path).groupBy("name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = read_csv_cells(spark, all_path, EXTRACT_SCHEMA).agg(F.count(F.lit(1)).alias("rows"))
    return per_reason.select(F.lit("reason").alias("kind"), "name", "rows").unionByName(
        total.select(F.lit("all").alias("kind"), F.lit("all").alias("name"), "rows")
    )


def update_csv_datafiles(scanned: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Regenerate the per-reason extracts (``out_dir/reasons``) and the
    catalogue extract (``out_dir/all``) from one read of the sheet; returns
    one row per written extract with its line count."""
    from cratedig.config import checkpoint_root

    if strict:
        fail_on_errors(scanned)
    checkpoint_root(scanned.sparkSession)
    snapshot = scanned.checkpoint()
    export_by_descriptor(snapshot, f"{out_dir}/reasons")
    export_catalog_csv(snapshot, f"{out_dir}/all")
    return extract_line_counts(scanned.sparkSession, f"{out_dir}/reasons", f"{out_dir}/all")
