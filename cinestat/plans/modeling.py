"""Query functions of the split, feature, linear model and recommendation
jobs.  Each takes a session and the folder of the service's tables.

They share one run of the linear model job per session and input files, in a
fresh folder below the checkpoint root.  A query runs the steps it needs that
no query before it has run, and reloads the saved tables (the run is
deterministic, so reusing it is the same as recomputing it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.numeric import clip, round_half_star
from cinestat.operators import features as fx
from cinestat.operators import linear, recommend
from cinestat.operators.density import density_grid, value_histogram
from cinestat.operators.summary import column_summary
from cinestat.plans.common import input_state, load_movies, load_valid
from cinestat.plans.model_run import ModelRun, split_errors, write_features, write_model, write_split
from cinestat.schema import BASE_TERMS, FEATURES
from cinestat.session import checkpointed, new_run_dir
from cinestat.sources import tables
from cinestat.sources.artifacts import save_document, save_table

_RUNS: dict = {}

FEATURE_TABLE_COLUMNS = ["event_id", "split", "rating", *FEATURES]


def model_run(spark: SparkSession, folder: str, last: str = "model") -> ModelRun:
    """The session's run of the linear model job on ``folder``, finished up to
    its step ``last``: split, features or model."""
    key = (spark.sparkContext.applicationId, folder, input_state(spark, folder))
    if key not in _RUNS:
        _RUNS[key] = ModelRun(new_run_dir(spark, "rating-model")), set()
    run, done = _RUNS[key]
    steps = {
        "split": lambda: write_split(spark, tables.ratings_log(spark, folder), run.root),
        "features": lambda: write_features(spark, load_movies(spark, folder), run.root),
        "model": lambda: write_model(spark, run.root),
    }
    for name in list(steps)[: list(steps).index(last) + 1]:
        if name not in done:
            steps[name]()
            done.add(name)
    return run


def rating_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, scored rows and RMSE of clipped predictions per split."""
    run = model_run(spark, folder)
    return run.table(spark, "results").select("split", "rows", "scored", "rmse")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with its split, train or holdout."""
    run = model_run(spark, folder, "split")
    return run.table(spark, "split").select("event_id", "user_id", "movie_id", "rating", "split")


def stratified_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-quartile bins with their sizes and holdout quotas."""
    return model_run(spark, folder, "split").table(spark, "bins")


def cold_start_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn candidates with whether their user and movie are known to train."""
    split = model_run(spark, folder, "split").table(spark, "split")
    return split.where(F.col("drawn")).select("event_id", "user_known", "movie_known", "kept")


def split_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Per stratum: edges, rows, drawn candidates and final holdout rows."""
    return model_run(spark, folder, "split").table(spark, "strata")


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 features of every valid rating of both splits."""
    return model_run(spark, folder, "features").table(spark, "features").select(*FEATURE_TABLE_COLUMNS)


def base_fit(spark: SparkSession, folder: str) -> linear.LinearFit:
    """Base model of rating on item mean, user mean and item count over train; saved as ``base_model``."""
    run = model_run(spark, folder, "features")
    train = run.table(spark, "features").where(F.col("split") == "train")
    moments = linear.compute_moments(train, BASE_TERMS)
    fit = linear.fit_from_moments(moments, linear.independent_terms(moments, BASE_TERMS))
    save_document(spark, fit.to_json(), run.path("base_model"))
    return fit


def fit_base_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the base model."""
    return linear.coefficient_table(spark, base_fit(spark, folder))


def forward_selection_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Steps of forward selection by AIC from the base model."""
    return model_run(spark, folder).table(spark, "trace")


def selected_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, standard error, t and p per term of the selected model."""
    return model_run(spark, folder).table(spark, "coefficients")


def selected_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Overall fit statistics of the selected model on its train rows."""
    run = model_run(spark, folder)
    fit = run.fit(spark)
    train = run.table(spark, "features").where(F.col("split") == "train")
    complete = linear.complete_rows(train, FEATURES)
    return linear.fit_statistics(linear.predict(complete, fit), fit)


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clipped linear predictions of every valid rating."""
    scored = model_run(spark, folder).table(spark, "scored")
    return scored.select("event_id", "split", "user_id", "movie_id", "rating", "raw", "prediction")


def rmse_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows, RMSE, MSE and MAE of clipped predictions per split."""
    scored = model_run(spark, folder).table(spark, "scored")
    return split_errors(scored).select("split", F.col("scored"), "rmse", "mse", "mae")


def clip_and_round_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw prediction, clipped to the star scale, and rounded to half stars."""
    scored = model_run(spark, folder).table(spark, "scored")
    clipped = clip(F.col("raw"))
    return scored.select("event_id", "raw", clipped.alias("clipped"), round_half_star(clipped).alias("rounded"))


def _holdout_scored(spark: SparkSession, folder: str) -> DataFrame:
    return model_run(spark, folder).table(spark, "scored").where(F.col("split") == "holdout")


def rank_recommendations(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Each user's holdout movies ranked by clipped prediction, best first."""
    return recommend.rank_recommendations(_holdout_scored(spark, folder), k)


def busiest_holdout_user(scored_holdout: DataFrame):
    """The user with the most holdout ratings (smallest id on ties)."""
    row = (
        scored_holdout.groupBy("user_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("user_id"))
        .select("user_id")
        .first()
    )
    return None if row is None else row["user_id"]


def recommend_for_user(spark: SparkSession, folder: str, user_id: int | None = None) -> DataFrame:
    """One user's ranked holdout list (default: the busiest holdout user)."""
    holdout = _holdout_scored(spark, folder)
    if user_id is None:
        user_id = busiest_holdout_user(holdout)
        if user_id is None:
            return recommend.recommend_for_user(holdout, -1)
    return recommend.recommend_for_user(holdout, user_id)


def recommendation_coverage(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per catalog movie: its ratings, the users who have it in their first
    ``k`` places, and the share of the catalog that any user has there."""
    listed = rank_recommendations(spark, folder, k).groupBy("movie_id").agg(F.count_distinct("user_id").alias("users"))
    rated = model_run(spark, folder).table(spark, "valid").groupBy("movie_id").agg(F.count("*").alias("ratings"))
    movies = load_movies(spark, folder).select("movie_id").join(rated, "movie_id", "left").join(listed, "movie_id", "left")
    rows = checkpointed(movies.select("movie_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ratings", "users")]))
    return rows.withColumn("coverage", rows.agg(F.avg((F.col("users") > 0).cast("double"))).scalar())


def prediction_error_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error by star value, and by the number of train ratings of the
    user and of the movie in powers of ten: where the linear model fails."""
    model = model_run(spark, folder).feature_model(spark)
    error = F.col("prediction") - F.col("rating")
    scored = _holdout_scored(spark, folder).where(F.col("prediction").isNotNull()).select("user_id", "movie_id", "rating", error.alias("e"))

    def sums(key: str) -> DataFrame:
        return scored.groupBy(key).agg(F.count("*").alias("n"), F.sum(F.col("e") * F.col("e")).alias("squares"), F.sum("e").alias("errors"))

    def by_size(name: str, key: str, sizes: DataFrame, size: str) -> DataFrame:
        power = F.pow(F.lit(10.0), F.length(F.col(size).cast("string")) - 1)
        return sums(key).join(sizes.select(key, size), key).select(F.lit(name).alias("grouping"), power.alias("lower"), "n", "squares", "errors")

    stars = sums("rating").select(F.lit("rating").alias("grouping"), F.col("rating").alias("lower"), "n", "squares", "errors")
    every = stars.unionByName(by_size("user", "user_id", model.user_side, "user_n")).unionByName(by_size("movie", "movie_id", model.movie_side, "item_n"))
    n = F.sum("n")
    return every.groupBy("grouping", "lower").agg(
        n.alias("scored"), F.sqrt(F.sum("squares") / n).alias("rmse"), (F.sum("errors") / n).alias("bias")
    )


def prediction_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel densities of rounded holdout predictions and of ratings."""
    holdout = _holdout_scored(spark, folder).where(F.col("prediction").isNotNull())
    return density_of_series(
        spark,
        {
            "prediction": holdout.select(round_half_star(F.col("prediction")).alias("v")),
            "rating": holdout.select(round_half_star(F.col("rating")).alias("v")),
        },
    )


def density_of_series(spark: SparkSession, series: dict) -> DataFrame:
    out = None
    for name, df in series.items():
        d = density_grid(spark, value_histogram(df, "v")).select(F.lit(name).alias("series"), "*")
        out = d if out is None else out.unionByName(d)
    return out


def rating_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of valid rating values on a 512-point grid."""
    valid = load_valid(spark, folder)
    return density_grid(spark, value_histogram(valid.select(round_half_star(F.col("rating")).alias("v")), "v"))


# ---------------------------------------------------------------------------
# Feature tables, moments and vectors


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return model_run(spark, folder, "features").table(spark, "features")


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Train mean and sample deviation of each feature over complete rows."""
    return fx.feature_moments(_features(spark, folder).where(F.col("split") == "train"))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the 17 features of both splits, with train moments."""
    feats = _features(spark, folder)
    lookup = fx.moments_lookup(fx.feature_moments(feats.where(F.col("split") == "train")))
    return fx.standardize(feats, lookup)


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 features of each complete rating as one ordered array; the
    count of rows left out for a NULL feature is written beside it."""
    run = model_run(spark, folder, "features")
    feats = _features(spark, folder)
    save_table(fx.incomplete_count(feats), run.path("vectors_left_out"))
    return fx.assemble(feats)


def feature_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the train feature table: min, quartiles, mean, max, nulls."""
    train = _features(spark, folder).where(F.col("split") == "train")
    return column_summary(train, ["rating", *FEATURES])


def rating_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-column summary of the rating log as stored."""
    return column_summary(tables.ratings_log(spark, folder), ["user_id", "movie_id", "rating", "ts"])


def rating_log_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same with sketch quartiles (rank error at most 0.0001 n)."""
    return column_summary(tables.ratings_log(spark, folder), ["user_id", "movie_id", "rating", "ts"], exact=False)
