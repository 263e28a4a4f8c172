"""Cleaning the rating log: one row per event, validity and quality checks.

The log is delivered at least once, so an event may appear several times
with identical columns.  A valid event has user, movie, rating and time and
a rating on the star scale.  Because copies are identical, validity is
tested before de-duplication: the filter is pushed into the Parquet scan and
only valid rows are shuffled by ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions.numeric import is_star

LOG_COLUMNS = ["event_id", "user_id", "movie_id", "rating", "ts", "logged_at"]

# Order of the invalidity reasons; the first that applies is recorded.
INVALID_REASONS = ["null_user", "null_movie", "null_rating", "null_ts", "off_scale"]

# One hour, in seconds: a record logged later than this after its rating
# time counts as late.
LATE_AFTER_SECONDS = 3600


# Records that one task compares for copies, about: its memory is the same for any size of the log.
ROWS_PER_TASK = 250_000


def is_valid_rating() -> Column:
    """True for a valid record; NULL or False otherwise, so as a filter it
    keeps exactly the valid rows and every part reaches the Parquet scan."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("ts").isNotNull()
        & is_star(F.col("rating"))
    )


def is_invalid_rating() -> Column:
    """Exact complement of ``is_valid_rating`` (a NULL rating is invalid)."""
    return ~F.coalesce(is_valid_rating(), F.lit(False))


def invalid_reason() -> Column:
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("movie_id").isNull(), "null_movie")
        .when(F.col("rating").isNull(), "null_rating")
        .when(F.col("ts").isNull(), "null_ts")
        .when(~is_star(F.col("rating")), "off_scale")
    )


def valid_ratings(log: DataFrame) -> DataFrame:
    """One row per valid event_id with the six log columns."""
    # Copies are rare: looking for them while scanning would only hold a whole file's ids in memory.
    parts = log.count() // ROWS_PER_TASK + 1
    return log.where(is_valid_rating()).repartition(parts, "event_id").dropDuplicates(["event_id"]).select(*LOG_COLUMNS)


def invalid_events(log: DataFrame) -> DataFrame:
    """One row per invalid event_id with the first reason it fails."""
    return (
        log.where(is_invalid_rating())
        .dropDuplicates(["event_id"])
        .select(*LOG_COLUMNS, invalid_reason().alias("reason"))
    )


def quality_report(log: DataFrame, movies: DataFrame) -> DataFrame:
    """Count records by quality problem: one row per check.

    One shuffle collapses copies by event_id; a left join against the
    catalog's ids flags unknown movies; one aggregate counts every check.
    """
    events = log.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("user_id").alias("user_id"),
        F.first("movie_id").alias("movie_id"),
        F.first("rating").alias("rating"),
        F.first("ts").alias("ts"),
        F.first("logged_at").alias("logged_at"),
    )
    known = movies.select("movie_id", F.lit(True).alias("known"))
    flagged = events.join(known, "movie_id", "left")

    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    late = F.col("ts").isNotNull() & (
        F.unix_micros(F.col("logged_at")) > (F.col("ts") + LATE_AFTER_SECONDS) * 1_000_000
    )
    checks = {
        "records": F.sum("copies").cast("bigint"),
        "repeated_delivery": (F.sum("copies") - F.count(F.lit(1))).cast("bigint"),
        "null_user": flag(F.col("user_id").isNull()),
        "null_movie": flag(F.col("movie_id").isNull()),
        "null_rating": flag(F.col("rating").isNull()),
        "null_ts": flag(F.col("ts").isNull()),
        "off_scale": flag(F.col("rating").isNotNull() & ~is_star(F.col("rating"))),
        "unknown_movie": flag(F.col("movie_id").isNotNull() & F.col("known").isNull()),
        "zero_ts": flag(F.col("ts") == 0),
        "late": flag(late),
        "valid": flag(is_valid_rating()),
    }
    wide = flagged.agg(*[F.coalesce(expr, F.lit(0).cast("bigint")).alias(name) for name, expr in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (check, rows)")


def ratings_with_movies(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach title and genres; ratings of unknown movies keep NULLs.

    The catalog is joined as is; Catalyst broadcasts it only when its
    estimated size is under the broadcast threshold, and AQE splits the
    partition of a very popular movie in a shuffled join.
    """
    return valid.join(movies.select("movie_id", "title", "genres"), "movie_id", "left").select(
        "event_id", "user_id", "movie_id", "rating", "ts", "title", "genres"
    )
