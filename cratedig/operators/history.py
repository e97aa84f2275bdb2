"""Listening history and catalogue statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.operators.parse import VALID_ENTRIES_SQL, listen_status

# Relative standard deviation of the distinct-artist sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def listen_history(entries: DataFrame) -> DataFrame:
    """Every listened album with its listen time, title, artists and score."""
    return (
        listen_status(entries)
        .filter("listened")
        .select("row_id", "dt", "album_name", "cover_artists", "score", "reasons")
    )


def reason_progress(entries: DataFrame) -> DataFrame:
    """How far each list or award has been heard: its valid entries, those
    listened to, dropped and still open, and the mean score of the first."""
    status = listen_status(entries).select("score", "listened", "dropped", F.explode(F.array_distinct("reasons")).alias("reason"))
    counts = {"listened": F.col("listened"), "dropped": F.col("dropped"), "open": ~F.col("listened") & ~F.col("dropped")}
    return status.groupBy("reason").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
        F.avg(F.when(F.col("listened"), F.col("score"))).alias("mean_score"),
    )


def monthly_listens(entries: DataFrame) -> DataFrame:
    """Entries listened and their mean score per calendar month."""
    return (
        listen_status(entries)
        .filter("listened")
        .groupBy(F.trunc("listened_on", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("listens"), F.avg("score").alias("mean_score"))
    )


def approx_distinct_artists(entries: DataFrame) -> DataFrame:
    """Distinct credited artist ids per reason, estimated with HyperLogLog++.

    Sketches merge map-side, so a reason on a third of the catalogue costs
    one small sketch per task instead of a set of all its artists.
    """
    per_reason = entries.select(
        F.explode(F.array_distinct("reasons")).alias("reason"), "main_artists"
    ).select("reason", F.explode_outer("main_artists").alias("artist_id"))
    return per_reason.groupBy("reason").agg(
        F.approx_count_distinct("artist_id", DISTINCT_RSD).cast("double").alias("artists")
    )


def approx_score_quantiles(entries: DataFrame) -> DataFrame:
    """Median and 90th-percentile score per genre over listened entries."""
    listened = listen_status(entries).filter("listened")
    per_genre = listened.select(F.explode(F.array_distinct("genres")).alias("genre"), "score")
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        per_genre.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("listened"), q.alias("q"))
        .select("genre", "listened", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def favorites_style_match(entries: DataFrame, t: float = 9, n: int = 20) -> DataFrame:
    """Queued entries ranked by how strongly their styles match the styles of
    the entries scored at least ``t``.

    Style weights are one row per style; the per-album sums are a
    partially aggregated ``groupBy`` and the final top ``n`` a
    TakeOrderedAndProject, so only ``n`` rows are ever ranked together.
    """
    status = listen_status(entries).select(
        "row_id", "score", "dropped", "listened", F.array_distinct("styles").alias("styles")
    )
    weights = (
        status.filter(F.col("listened") & (F.col("score") >= t))
        .select(F.explode("styles").alias("style"))
        .groupBy("style")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    queued = status.filter(~F.col("dropped") & F.col("score").isNull()).select(
        "row_id", F.explode("styles").alias("style")
    )
    matches = (
        queued.join(weights, "style")
        .groupBy("row_id")
        .agg(F.sum("weight").alias("match"))
        .filter(F.col("match") > 0)
        .orderBy(F.desc("match"), "row_id")
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("match"), "row_id"))
    return matches.select(rank.alias("rank"), "row_id", "match")


# Reference SQL (DuckDB, tables as views under their names).
_LISTENED = f"""WITH a AS ({VALID_ENTRIES_SQL}),
l AS (SELECT * FROM a WHERE coalesce(note NOT IN ('nope', 'cant find'), true)
      AND score IS NOT NULL AND listened_on IS NOT NULL)"""

LISTEN_HISTORY_SQL = f"""{_LISTENED}
SELECT row_id, CAST(listened_on AS TIMESTAMP) AS dt, album_name, cover_artists, score, reasons FROM l"""

MONTHLY_LISTENS_SQL = f"""{_LISTENED}
SELECT CAST(date_trunc('month', listened_on) AS DATE) AS month, count(*) AS listens,
  avg(score) AS mean_score FROM l GROUP BY 1"""
