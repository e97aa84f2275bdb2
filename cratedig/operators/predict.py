"""Learning scores from listened entries to rank the queue.

The model is additive: the mean training score plus shrunken effects of the
album's decade, year, credited artists, genres and styles, each fitted on
the residual of the ones before (one backfitting pass).  Every effect table
is a ``groupBy`` over the training entries, one row per decade, year, artist
or tag, so training is a handful of partially aggregated shuffles and the
model is a set of small tables that can be stored and joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.operators.parse import listen_status

HOLDOUT_MODULUS = 5
MIN_SCORE, MAX_SCORE = 0.0, 10.0
# Effects in fitting order: (name, builder of the row's key array, shrinkage).
EFFECTS = (
    ("decade", lambda: F.array(F.floor(F.col("year") / 10).cast("string")), 20.0),
    ("year", lambda: F.array(F.col("year").cast("string")), 10.0),
    ("artist", lambda: F.transform(F.array_distinct("main_artists"), lambda x: x.cast("string")), 3.0),
    ("genre", lambda: F.array_distinct("genres"), 20.0),
    ("style", lambda: F.array_distinct("styles"), 20.0),
)


@dataclass
class ScoreModelReport:
    holdout_mae: float
    baseline_mae: float
    holdout_rows: int
    training_rows: int


@dataclass
class ScoreModel:
    mean: float
    effects: dict[str, DataFrame]

    def save(self, path: str) -> None:
        for name, table in self.effects.items():
            table.withColumn("mean", F.lit(self.mean)).write.mode("overwrite").parquet(
                f"{path}/{name}"
            )

    def predict(self, entries: DataFrame) -> DataFrame:
        """Adds ``predicted``: the model's score clamped to [0, 10].

        All effects are looked up in one pass: the row's keys of every
        effect are exploded together and joined to the stacked effect
        tables, then averaged per effect and summed per row.
        """
        keys = F.concat(*[_tagged_keys(name, build()) for name, build, _ in EFFECTS])
        stacked = None
        for name, table in self.effects.items():
            t = table.select(F.lit(name).alias("_effect"), "_key", "effect")
            stacked = t if stacked is None else stacked.unionByName(t)
        per_row = (
            entries.select("row_id", F.inline(keys))
            .join(stacked, ["_effect", "_key"])
            .groupBy("row_id", "_effect")
            .agg(F.avg(_exact(F.col("effect"))).alias("e"))
            .groupBy("row_id")
            .agg(F.sum("e").cast("double").alias("_total"))
        )
        raw = F.lit(self.mean) + F.coalesce(F.col("_total"), F.lit(0.0))
        clamp = F.least(F.greatest(raw, F.lit(MIN_SCORE)), F.lit(MAX_SCORE))
        return entries.join(per_row, "row_id", "left").withColumn("predicted", clamp).drop("_total")


def _exact(value: Column) -> Column:
    """A decimal, whose sums and means are the same in any order of the rows."""
    return value.try_cast("decimal(30,15)")


def _tagged_keys(name: str, keys: Column) -> Column:
    return F.transform(keys, lambda k: F.struct(F.lit(name).alias("_effect"), k.alias("_key")))


def _add_effect(df: DataFrame, keys: Column, table: DataFrame, name: str) -> DataFrame:
    """Add the mean effect of the row's keys (0 when none is known) to _pred."""
    exploded = df.select("row_id", F.explode(keys).alias("_key"))
    per_row = (
        exploded.join(table, "_key")
        .groupBy("row_id")
        .agg(F.avg(_exact(F.col("effect"))).cast("double").alias(f"_{name}"))
    )
    return (
        df.join(per_row, "row_id", "left")
        .withColumn("_pred", F.col("_pred") + F.coalesce(F.col(f"_{name}"), F.lit(0.0)))
        .drop(f"_{name}")
    )


def fit_score_model(train: DataFrame) -> ScoreModel:
    """Fit the additive model on entries with a ``score`` label."""
    mean = float(train.select(F.avg(_exact(F.col("score")))).first()[0] or 0.0)
    current = (
        train.select("row_id", "year", "main_artists", "genres", "styles", "score")
        .withColumn("_pred", F.lit(mean))
        .checkpoint()
    )
    effects = {}
    for name, keys, shrink in EFFECTS:
        residual = current.select(
            F.explode(keys()).alias("_key"), (F.col("score") - F.col("_pred")).alias("r")
        )
        table = (
            residual.groupBy("_key")
            .agg((F.sum(_exact(F.col("r"))).cast("double") / (F.count(F.lit(1)) + F.lit(shrink))).alias("effect"))
            .checkpoint()
        )
        effects[name] = table
        current = _add_effect(current, keys(), table, name).checkpoint()
    return ScoreModel(mean=mean, effects=effects)


def train_score_model(entries: DataFrame):
    """Fit on listened entries except the hold-out (``row_id % 5 == 0``) and
    report hold-out MAE against always predicting the mean training score."""
    from cratedig.config import checkpoint_root

    checkpoint_root(entries.sparkSession)
    listened = listen_status(entries).filter("listened")
    holdout_flag = F.pmod(F.col("row_id"), F.lit(HOLDOUT_MODULUS)) == 0
    train = listened.filter(~holdout_flag)
    model = fit_score_model(train)
    holdout = model.predict(listened.filter(holdout_flag))
    m = holdout.select(
        F.avg(F.abs(F.col("predicted") - F.col("score"))).alias("mae"),
        F.avg(F.abs(F.lit(model.mean) - F.col("score"))).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    report = ScoreModelReport(
        holdout_mae=float(m["mae"] or 0.0),
        baseline_mae=float(m["base"] or 0.0),
        holdout_rows=int(m["n"]),
        training_rows=int(train.count()),
    )
    return model, report


def predict_scores(entries: DataFrame, seed: int = 0, model_dir: str | None = None):
    """Predicted score in [0, 10] of every album that is not dropped.

    The fit is deterministic, so ``seed`` changes nothing; it is accepted so
    callers can pin runs.  Returns (predictions, report) and saves the model
    to ``model_dir`` when one is given.
    """
    model, report = train_score_model(entries)
    if model_dir:
        model.save(model_dir)
    candidates = listen_status(entries).filter(~F.col("dropped"))
    return model.predict(candidates).select("row_id", "predicted"), report
