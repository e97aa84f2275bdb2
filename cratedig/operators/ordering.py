"""Dense positions (1, 2, 3, …) in a key order without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root


def dense_positions(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in ``order_col``
    order (values unique).

    Rows are dealt into ranges of about equal size, however the values are
    spread.  The counts of the ranges (one row each) get a running sum, and each
    row adds its position inside its range.  The ranges come from a sample, so
    the dealt rows are checkpointed before they are counted.
    """
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return (
        dealt.withColumn("_place", inside)
        .join(counts.select("_range", F.coalesce(before, F.lit(0)).alias("_before")), "_range")
        .withColumn(out_col, F.col("_before") + F.col("_place"))
        .drop("_range", "_place", "_before")
    )
