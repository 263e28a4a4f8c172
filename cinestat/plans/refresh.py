"""Retrain the linear model with new ratings and publish it if it is better.

Published models lie in versions below one folder; scoring jobs always read
the last one, and a job that dies in between publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import linear
from cinestat.operators.features import FeatureModel, refresh_features
from cinestat.operators.split import draw_share
from cinestat.plans.common import load_movies
from cinestat.plans.ingest import ingest_rating_lines
from cinestat.plans.model_run import ModelRun, write_fit
from cinestat.plans.modeling import model_run
from cinestat.session import new_run_dir
from cinestat.sources import tables, versions
from cinestat.sources.artifacts import load_table, save_table

COLUMNS = ["event_id", "user_id", "movie_id", "rating", "ts"]


def publish_model(spark: SparkSession, run: ModelRun, path: str) -> None:
    """Publish a run's linear model and its lookups as the next version below ``path``, in one step."""
    lookups = run.feature_model(spark)
    document = spark.createDataFrame([(run.fit(spark).to_json(),)], "value string")
    versions.publish(spark, path, {"movie_side": lookups.movie_side, "user_side": lookups.user_side, "genre_lookup": lookups.genre_lookup, "model": document})


def published_model(spark: SparkSession, path: str) -> tuple[FeatureModel, linear.LinearFit]:
    """Lookups and linear model of the last published version."""
    movie_side, user_side, genre_lookup, document = (versions.read_latest(spark, path, name) for name in ("movie_side", "user_side", "genre_lookup", "model"))
    return FeatureModel(movie_side, user_side, genre_lookup), linear.LinearFit.from_json(document.first()["value"])


def refresh_model(spark: SparkSession, stored: ModelRun, new: DataFrame, movies: DataFrame, root: str) -> ModelRun:
    """Fit the model again on the stored train rows and most of ``new`` (event_id, user_id, movie_id, rating, ts).

    A tenth of the new rows joins the stored holdout.  The new run has the
    tables split, feature_model, features, trace, coefficients and model.
    """
    save_table(new, f"{root}/new")
    drawn = draw_share(load_table(spark, f"{root}/new"))
    fresh = drawn.select(*COLUMNS, F.when(F.col("drawn"), "holdout").otherwise("train").alias("split"), F.lit(True).alias("is_new"))
    old = stored.table(spark, "split").select(*COLUMNS, "split", F.lit(False).alias("is_new"))
    save_table(old.unionByName(fresh), f"{root}/split", partition_by="split")
    run = ModelRun(root)
    split = run.table(spark, "split")
    refresh_features(stored.feature_model(spark), split.where("is_new and split = 'train'"), movies).save(run.path("feature_model"))
    save_table(run.feature_model(spark).transform(split.drop("is_new")), run.path("features"), partition_by="split")
    write_fit(spark, root)
    return run


def compare_models(spark: SparkSession, stored: ModelRun, refreshed: ModelRun) -> DataFrame:
    """model, train_rows, test_rows, scored, rmse and published: both models on the refreshed run's holdout.

    Errors count the rows that both models can predict.
    """
    rows = refreshed.table(spark, "split").where("split = 'holdout'").select(*COLUMNS)
    for name, run in (("stored", stored), ("refreshed", refreshed)):
        featured = run.feature_model(spark).transform(rows, keep=("user_id", "movie_id", "ts", "stored"))
        rows = linear.predict(featured, run.fit(spark)).withColumnRenamed("prediction", name).select(*rows.columns, name)
    both = F.col("stored").isNotNull() & F.col("refreshed").isNotNull()
    errors = [F.sqrt(F.avg(F.when(both, F.pow(F.col(m) - F.col("rating"), 2)))).alias(m) for m in ("stored", "refreshed")]
    found = rows.agg(F.count("*").alias("test_rows"), F.count(F.when(both, 1)).alias("scored"), *errors).first()
    better = "refreshed" if found["refreshed"] is not None and found["refreshed"] < found["stored"] else "stored"
    train = {name: run.table(spark, "split").where("split = 'train'").count() for name, run in (("stored", stored), ("refreshed", refreshed))}
    result = [(m, train[m], found["test_rows"], found["scored"], found[m], m == better) for m in train]
    return spark.createDataFrame(result, "model string, train_rows bigint, test_rows bigint, scored bigint, rmse double, published boolean")


def model_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model and one refreshed with the new export ratings, compared; the better one is published."""
    root, stored = new_run_dir(spark, "model-refresh"), model_run(spark, folder)
    typed = ingest_rating_lines(tables.rating_lines(spark, folder), f"{root}/lines")
    new = typed.select(F.col("line_id").alias("event_id"), "user_id", "movie_id", "rating", "ts")
    refreshed = refresh_model(spark, stored, new, load_movies(spark, folder), f"{root}/refreshed")
    compared = compare_models(spark, stored, refreshed)
    better = compared.where("published").first()["model"]
    publish_model(spark, refreshed if better == "refreshed" else stored, f"{root}/published")
    return compared
