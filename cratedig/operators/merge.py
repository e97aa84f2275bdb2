"""Merging rows that repeat an earlier row's link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import BASE_URL, SHEET_COLUMNS
from cratedig.functions.links import with_link_key
from cratedig.functions.text import is_blank, join_list, split_list
from cratedig.operators.links import LINK_KINDS

LINK = ["link_kind", "link_id"]


def merge_duplicates(scanned: DataFrame, base: str = BASE_URL) -> DataFrame:
    """One row per master or release link; all other rows stay as they are.

    The row with the smallest row_id stands for its link.  Its reason cell takes
    every distinct reason of the merged rows in order of appearance; score and
    listen date come from the first merged row with a score.  ``merged`` counts
    the rows.  Reasons are made distinct before they are gathered, so a link on
    a large part of the sheet stays small.
    """
    keyed = with_link_key(scanned, F.col("discogs_url"), base).select("row_id", *SHEET_COLUMNS, *LINK)
    known = F.coalesce(F.col("link_kind").isin(*LINK_KINDS), F.lit(False))
    linked = keyed.filter(known)
    groups = (
        linked.groupBy(*LINK)
        .agg(
            F.min("row_id").alias("first_id"),
            F.count(F.lit(1)).alias("merged"),
            F.min(F.when(~is_blank(F.col("score")), F.struct("row_id", "score", "listened_on"))).alias("heard"),
        )
        .filter("merged > 1")
    )
    reasons = (
        linked.join(groups.select(*LINK), LINK)
        .select(*LINK, "row_id", F.posexplode(split_list(F.col("reason"))).alias("place", "name"))
        .groupBy(*LINK, "name").agg(F.min(F.struct("row_id", "place")).alias("at"))
        .groupBy(*LINK).agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("reasons"))
    )
    repeated = F.col("merged").isNotNull()
    cells = {
        "reason": F.when(repeated, F.coalesce(join_list(F.col("reasons.name")), F.lit(""))).otherwise(F.col("reason")),
        "score": F.coalesce("heard.score", "score"),
        "listened_on": F.when(F.col("heard").isNotNull(), F.col("heard.listened_on")).otherwise(F.col("listened_on")),
    }
    merged = (
        linked.join(groups, LINK, "left").filter(~repeated | (F.col("row_id") == F.col("first_id")))
        .join(reasons, LINK, "left")
        .select("row_id", *[cells.get(c, F.col(c)).alias(c) for c in SHEET_COLUMNS], F.coalesce("merged", F.lit(1)).cast("long").alias("merged"))
    )
    alone = keyed.filter(~known).select("row_id", *SHEET_COLUMNS, F.lit(1).cast("long").alias("merged"))
    return merged.unionByName(alone)
