"""The linear rating model job, end to end.

valid ratings -> stratified split with cold-start repair -> features from
train statistics -> forward-selected least squares -> clipped scores -> error
per split.  Each stage is written to the run folder and read back, which
both keeps the results for reporting and cuts the lineage, so a lost
executor recomputes at most one stage.  The job has three steps, ``write_split``,
``write_features`` and ``write_model``; each reads what the one before it wrote.

Layout of a run folder:

``valid``            valid ratings, one per event (checkpoint of the input)
``draw``             valid ratings with their bin and whether they were drawn
``split``            rows with bin, drawn, user_known, movie_known, kept, split
                     (partitioned by split: the train and holdout tables)
``bins``             per-bin edges, sizes and quotas of the draw
``strata``           per-bin candidates and final holdout rows
``feature_model``    movie, user and genre lookups learned from train
``features``         the 17 features of every row (partitioned by split)
``trace``            forward-selection steps
``coefficients``     coefficient table of the selected model
``model``            selected model parameters (JSON)
``scored``           raw and clipped predictions (partitioned by split)
``results``          rows, scored rows and RMSE per split
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import linear
from cinestat.operators.clean import valid_ratings
from cinestat.operators.features import FeatureModel, fit_features
from cinestat.operators.split import assign_split, strata_report, stratified_draw
from cinestat.schema import BASE_TERMS, FEATURES, HOLDOUT_SHARE, SPLIT_SEED
from cinestat.sources.artifacts import load_document, load_table, save_document, save_table

SPLIT_COLUMNS = [
    "event_id",
    "user_id",
    "movie_id",
    "rating",
    "ts",
    "bin",
    "drawn",
    "user_known",
    "movie_known",
    "kept",
    "split",
]


@dataclass
class ModelRun:
    """Paths of a run; everything written is reloadable without refitting."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return load_table(spark, self.path(name))

    def fit(self, spark: SparkSession) -> linear.LinearFit:
        return linear.LinearFit.from_json(load_document(spark, self.path("model")))

    def feature_model(self, spark: SparkSession) -> FeatureModel:
        return FeatureModel.load(spark, self.path("feature_model"))


def write_split(spark: SparkSession, log: DataFrame, root: str, share=HOLDOUT_SHARE, seed: int = SPLIT_SEED) -> None:
    """Clean, draw and repair: write ``valid``, ``split``, ``bins`` and ``strata``.

    The drawn rows are written once (``draw``) so the repair, which reads
    them several times, never recomputes the draw key or selection."""
    save_table(valid_ratings(log).select("event_id", "user_id", "movie_id", "rating", "ts"), f"{root}/valid")
    draw = stratified_draw(load_table(spark, f"{root}/valid"), "rating", share, seed)
    save_table(draw.rows, f"{root}/draw")
    rows = assign_split(load_table(spark, f"{root}/draw"))
    save_table(rows.select(*SPLIT_COLUMNS), f"{root}/split", partition_by="split")
    save_table(draw.bins, f"{root}/bins")
    split = load_table(spark, f"{root}/split")
    save_table(strata_report(split, draw.bins), f"{root}/strata")


def write_features(spark: SparkSession, movies: DataFrame, root: str) -> None:
    """Learn the lookups from the train rows of ``split`` and write ``feature_model`` and ``features``."""
    split = load_table(spark, f"{root}/split").select("event_id", "user_id", "movie_id", "rating", "ts", "split")
    fit_features(split.where(F.col("split") == "train"), movies).save(f"{root}/feature_model")
    model = FeatureModel.load(spark, f"{root}/feature_model")
    save_table(model.transform(split), f"{root}/features", partition_by="split")


def write_fit(spark: SparkSession, root: str, features=FEATURES, base=BASE_TERMS) -> linear.LinearFit:
    """Select and fit the linear model on the train rows of ``features``; write it with its trace and coefficients."""
    feats = load_table(spark, f"{root}/features")
    moments = linear.compute_moments(feats.where(F.col("split") == "train"), features)
    selection = linear.forward_select(moments, base, [f for f in features if f not in base])
    fit = selection.fit
    save_document(spark, fit.to_json(), f"{root}/model")
    save_table(linear.trace_table(spark, selection), f"{root}/trace")
    save_table(linear.coefficient_table(spark, fit), f"{root}/coefficients")
    return fit


def write_model(spark: SparkSession, root: str, features=FEATURES, base=BASE_TERMS) -> None:
    """Write the linear model with its scores of all rows and its errors."""
    fit, feats = write_fit(spark, root, features, base), load_table(spark, f"{root}/features")
    scored = linear.predict(feats, fit).select(
        "event_id", "split", "user_id", "movie_id", "title", "rating", "raw", "prediction"
    )
    save_table(scored, f"{root}/scored", partition_by="split")
    scored = load_table(spark, f"{root}/scored")
    save_table(split_errors(scored).coalesce(1), f"{root}/results")


def split_errors(scored: DataFrame) -> DataFrame:
    """split, rows, scored, rmse, mse, mae per split of clipped predictions."""
    err = F.col("prediction") - F.col("rating")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("prediction").alias("scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )
