"""The sheet as stored: ordered rows of eleven text cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import SHEET_COLUMNS
from cratedig.functions.text import unwrap_text

HEADER_ROW_ID = 1


def scan_sheet(sheet: DataFrame, unwrap: bool = True) -> DataFrame:
    """Ordered eleven-cell rows keyed by ``row_id``, header row skipped.

    Absent (null) cells become ''.  With ``unwrap`` a ``=T("…")`` cell becomes
    the text inside; nothing else changes — no trimming, no de-duplication.
    A narrow projection: no shuffle, and the header filter reaches the scan.
    """
    cells = []
    for name in SHEET_COLUMNS:
        c = F.coalesce(F.col(name), F.lit(""))
        cells.append((unwrap_text(c) if unwrap else c).alias(name))
    return sheet.filter(F.col("row_id") != HEADER_ROW_ID).select("row_id", *cells)


def header_row(sheet: DataFrame) -> DataFrame:
    """The header row (``row_id`` 1) when present, cells as stored."""
    return sheet.filter(F.col("row_id") == HEADER_ROW_ID)
