"""Exploratory queries over all valid ratings: per-key statistics, interval
tables, the rating histogram and catalog-derived attributes.

Each function takes a session and the folder of the service's tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.calendar import calendar_parts, epoch_day, utc_hour
from cinestat.functions.text import release_year, short_title, title_words
from cinestat.operators import clean, genres, stats
from cinestat.operators.smooth import trend_points
from cinestat.plans.common import load_movies, load_valid
from cinestat.session import checkpointed, new_run_dir
from cinestat.sources import tables
from cinestat.sources.artifacts import load_table, save_table

# Rating years left out of the yearly interval table by default: the
# service's first year holds only a few ratings.
EXCLUDED_RATING_YEARS = (1995,)


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: n, mean, sd, se; a single rating gives the sentinel 5."""
    return stats.rating_stats(load_valid(spark, folder), "user_id")


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: n, mean, sd, se; a single rating gives the sentinel 5."""
    return stats.rating_stats(load_valid(spark, folder), "movie_id")


def item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean rating per movie, known to the catalog or not."""
    return stats.popularity(load_valid(spark, folder), "movie_id")


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean rating per user."""
    return stats.popularity(load_valid(spark, folder), "user_id")


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of valid ratings at each star value."""
    return stats.rating_histogram(load_valid(spark, folder))


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and se per frequent genre string; the sentinel for rare ones."""
    return stats.genre_stats(load_valid(spark, folder), load_movies(spark, folder))


def distinct_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles of rated movies with their movie and rating counts."""
    return stats.distinct_rated_titles(load_valid(spark, folder), load_movies(spark, folder))


def ratings_with_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with its movie's title and genres (NULL if unknown)."""
    return clean.ratings_with_movies(load_valid(spark, folder), load_movies(spark, folder))


def rating_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts per quality problem of the rating log, written as a
    report table before modelling."""
    path = f"{new_run_dir(spark, 'quality-report')}/report"
    save_table(clean.quality_report(tables.ratings_log(spark, folder), load_movies(spark, folder)), path)
    return load_table(spark, path)


def movie_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Release year of every catalog title."""
    return load_movies(spark, folder).select("movie_id", release_year(F.col("title")).alias("release_year"))


def movie_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Short title and its space count for every catalog movie."""
    return load_movies(spark, folder).select(
        "movie_id",
        short_title(F.col("title")).alias("short_title"),
        title_words(F.col("title")).alias("title_words"),
    )


def rating_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """UTC year, month, day, weekday and hour of every valid rating."""
    parts = calendar_parts(F.col("ts"))
    return load_valid(spark, folder).select("event_id", *[c.alias(n) for n, c in parts.items()])


def movie_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog movie with its release year and rating interval."""
    return stats.movie_profile(load_valid(spark, folder), load_movies(spark, folder))


# ---------------------------------------------------------------------------
# Interval tables


def _calendar_interval(spark: SparkSession, folder: str, part: str) -> DataFrame:
    valid = load_valid(spark, folder)
    return stats.interval_by(valid, calendar_parts(F.col("ts"))[part], part)


def interval_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Interval per UTC calendar month of rating (1-12)."""
    return _calendar_interval(spark, folder, "rate_month")


def interval_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Interval per UTC day of month of rating."""
    return _calendar_interval(spark, folder, "rate_day")


def interval_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Interval per UTC weekday of rating (Sunday = 1)."""
    return _calendar_interval(spark, folder, "rate_wday")


def interval_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Interval per UTC hour of day of rating."""
    return _calendar_interval(spark, folder, "rate_hour")


def interval_by_rating_year(spark: SparkSession, folder: str, exclude=EXCLUDED_RATING_YEARS) -> DataFrame:
    """Interval per UTC rating year, leaving out the excluded years."""
    table = _calendar_interval(spark, folder, "rate_year")
    if exclude:
        table = table.where(~F.col("rate_year").isin(list(exclude)))
    return stats.with_position(table, "rate_year")


def interval_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Interval per release year, ranked by mean (ties by year)."""
    per_movie = stats.attribute_sums(load_valid(spark, folder), load_movies(spark, folder))
    return stats.with_position(stats.attribute_interval(per_movie, "release_year"), "mean", "release_year")


def interval_by_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Interval per title length in words, over ratings, ranked by mean."""
    per_movie = stats.attribute_sums(load_valid(spark, folder), load_movies(spark, folder))
    return stats.with_position(stats.attribute_interval(per_movie, "title_words"), "mean", "title_words")


def interval_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent genre strings (n >= 0.25 % of ratings) ranked by mean."""
    return stats.genre_interval(load_valid(spark, folder), load_movies(spark, folder))


def rating_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Interval per UTC calendar month of rating (year and month), in time
    order: the drift of the rating scale over the service's lifetime."""
    parts = calendar_parts(F.col("ts"))
    keyed = load_valid(spark, folder).select(
        parts["rate_year"].alias("rate_year"), parts["rate_month"].alias("rate_month"), "rating"
    )
    table = stats.with_interval(stats.moments_by(keyed, ["rate_year", "rate_month"]))
    return table.select("rate_year", "rate_month", "n", "mean", "se", "lower", "upper")


def top_movies_by_genre(spark: SparkSession, folder: str, k: int = genres.TOP_K, min_ratings: int = genres.MIN_RATINGS) -> DataFrame:
    """The k best movies of each genre string by shrunken mean rating."""
    return genres.top_movies_by_genre(load_valid(spark, folder), load_movies(spark, folder), k=k, min_ratings=min_ratings)


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's mean rating per single genre against the user's mean."""
    return genres.user_genre_affinity(load_valid(spark, folder), load_movies(spark, folder))


def genre_rating_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Interval per single genre and UTC year of rating: which genres drift.

    Ratings are summed per movie and year before the movie's genres share them.
    """
    year = calendar_parts(F.col("ts"))["rate_year"].alias("rate_year")
    sums = stats.sums_by(load_valid(spark, folder).select("movie_id", year, "rating"), ["movie_id", "rate_year"])
    single = load_movies(spark, folder).select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"))
    keys = ["genre", "rate_year"]
    table = stats.sums_to_moments(stats.rollup_sums(sums.join(single.where("genre != ''"), "movie_id"), keys), keys)
    return stats.with_interval(table).select(*keys, "n", "mean", "se", "lower", "upper")


# ---------------------------------------------------------------------------
# All interval tables in one job

_MEAN_ORDER = ("release_year", "rate_month", "rate_day", "rate_wday", "rate_hour", "genres", "title_words")


def exploration_base(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-movie and per-(UTC day, hour) rating sums from one scan.

    One grouping-sets aggregation (a single shuffle of partial sums) yields
    both; the result is small (one row per movie plus at most 24 per
    calendar day) and is checkpointed, so the eight tables built on it never
    read the ratings again.
    """
    r = F.col("rating")
    keyed = valid.select("movie_id", epoch_day(F.col("ts")).alias("day"), utc_hour(F.col("ts")).alias("rate_hour"), r)
    base = checkpointed(
        keyed.groupingSets([["movie_id"], ["day", "rate_hour"]], "movie_id", "day", "rate_hour").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(r).alias("total"),
            F.sum(r * r).alias("total_sq"),
            F.grouping_id().alias("gid"),
        )
    )
    per_movie = base.where(F.col("gid") == 3).select("movie_id", "n", "total", "total_sq")
    slots = base.where(F.col("gid") == 4).select("day", "rate_hour", "n", "total", "total_sq")
    return per_movie, slots


def exploration_tables(valid: DataFrame, movies: DataFrame, exclude_years=EXCLUDED_RATING_YEARS) -> DataFrame:
    """dimension, value, n, mean, se, lower, upper, position for every
    exploratory dimension.

    All eight tables come from ``exploration_base``: the five calendar
    dimensions roll up the (day, hour) sums, and release year, title length
    and genre string roll up the per-movie sums joined to the catalog.
    """
    per_movie_sums, slots = exploration_base(valid)
    date = F.date_from_unix_date(F.col("day"))
    slots = slots.select(
        F.year(date).alias("rate_year"),
        F.month(date).alias("rate_month"),
        F.dayofmonth(date).alias("rate_day"),
        (F.pmod(F.col("day") + 4, F.lit(7)) + 1).cast("int").alias("rate_wday"),
        "rate_hour",
        "n",
        "total",
        "total_sq",
    )
    if exclude_years:
        year_slots = slots.where(~F.col("rate_year").isin(list(exclude_years)))
    else:
        year_slots = slots
    per_movie = per_movie_sums.join(stats.movie_attributes(movies), "movie_id", "inner")
    tables_ = {
        "release_year": stats.rollup_sums(per_movie.where(F.col("release_year").isNotNull()), "release_year"),
        "rate_year": stats.rollup_sums(year_slots, "rate_year"),
        "rate_month": stats.rollup_sums(slots, "rate_month"),
        "rate_day": stats.rollup_sums(slots, "rate_day"),
        "rate_wday": stats.rollup_sums(slots, "rate_wday"),
        "rate_hour": stats.rollup_sums(slots, "rate_hour"),
        "title_words": stats.rollup_sums(per_movie.where(F.col("title_words").isNotNull()), "title_words"),
    }
    out = None
    for dim, rolled in tables_.items():
        t = stats.with_interval(stats.sums_to_moments(rolled, dim))
        order = ("mean", dim) if dim in _MEAN_ORDER else (dim,)
        t = stats.with_position(t, *order)
        t = t.select(
            F.lit(dim).alias("dimension"),
            F.col(dim).cast("string").alias("value"),
            "n", "mean", "se", "lower", "upper", "position",
        )
        out = t if out is None else out.unionByName(t)
    genre_table = stats.genre_interval_from_sums(per_movie_sums, movies).select(
        F.lit("genres").alias("dimension"), F.col("genres").alias("value"),
        "n", "mean", "se", "lower", "upper", "position",
    )
    return out.unionByName(genre_table)


def exploration_tables_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every interval table in one job, written together as one table."""
    path = f"{new_run_dir(spark, 'exploration')}/intervals"
    save_table(exploration_tables(load_valid(spark, folder), load_movies(spark, folder)), path)
    return load_table(spark, path)


# ---------------------------------------------------------------------------
# Smoothed trends


def movie_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed movie mean rating against movie rating count, with a band,
    evaluated at every rated movie."""
    per_movie = checkpointed(stats.popularity(load_valid(spark, folder), "movie_id"))
    return trend_points(per_movie, "movie_id")


def user_activity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed user mean rating against user rating count, with a band,
    evaluated at every user."""
    per_user = checkpointed(stats.popularity(load_valid(spark, folder), "user_id"))
    return trend_points(per_user, "user_id")
