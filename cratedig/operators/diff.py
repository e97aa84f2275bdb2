"""Comparing two snapshots of the sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import REFRESH_FIELDS
from cratedig.functions import sqltext as _sql

DEFAULT_IGNORE = ("album_artwork",)


def diff_rows(old: DataFrame, new: DataFrame, ignore: Sequence[str] = DEFAULT_IGNORE) -> DataFrame:
    """Field-level changes between two snapshots, score and listen date never
    compared.  One join on row_id, then the compared fields unpivot with
    ``inline`` inside the same stage."""
    fields = [f for f in REFRESH_FIELDS if f not in set(ignore)]
    o = old.select("row_id", *[F.col(f).alias(f"o_{f}") for f in fields])
    n = new.select("row_id", *[F.col(f).alias(f"n_{f}") for f in fields])
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"o_{f}").alias("old"),
                F.col(f"n_{f}").alias("new"),
            )
            for f in fields
        ]
    )
    return (
        o.join(n, "row_id", "inner")
        .select("row_id", F.inline(pairs))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def change_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Number of changed rows per field (default ignore list)."""
    return diff_rows(old, new).groupBy("field").agg(F.count(F.lit(1)).alias("rows"))


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows present in both snapshots whose score or listen date text differs."""
    o = old.select("row_id", F.col("score").alias("old_score"), F.col("listened_on").alias("old_listened_on"))
    n = new.select("row_id", F.col("score").alias("new_score"), F.col("listened_on").alias("new_listened_on"))
    return (
        o.join(n, "row_id", "inner")
        .filter(
            (F.col("old_score") != F.col("new_score"))
            | (F.col("old_listened_on") != F.col("new_listened_on"))
        )
        .select("row_id", "old_score", "new_score", "old_listened_on", "new_listened_on")
    )


# Reference SQL (DuckDB, tables as views under their names).
_PAIR = f"""WITH o AS ({_sql.scanned_cte('sheet_prior')}), n AS ({_sql.scanned_cte('sheet_rows')})"""

DIFF_ROWS_SQL = _PAIR + "\n" + "\nUNION ALL\n".join(
    f"SELECT o.row_id, '{f}' AS field, o.{f} AS old, n.{f} AS new "
    f"FROM o JOIN n USING (row_id) WHERE o.{f} <> n.{f}"
    for f in REFRESH_FIELDS
    if f not in DEFAULT_IGNORE
)

CHANGE_COUNTS_SQL = f"SELECT field, count(*) AS rows FROM ({DIFF_ROWS_SQL}) d GROUP BY field"

SCORE_CHANGES_SQL = f"""{_PAIR}
SELECT o.row_id, o.score AS old_score, n.score AS new_score,
  o.listened_on AS old_listened_on, n.listened_on AS new_listened_on
FROM o JOIN n USING (row_id) WHERE o.score <> n.score OR o.listened_on <> n.listened_on"""
