"""Daily charts of the movies that most users rated in the past week.

The rating log is read as a stream in the order in which its files arrive.
Every micro-batch stores its new ratings and writes the charts of the days
that they touch again, so a late rating corrects the charts of its own days.
A replayed batch overwrites what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.operators.clean import is_valid_rating
from cinestat.streaming.jobs import _run, _write_batch_partition

WEEK = 7
SIZE = 10

_RATINGS = "day date, user_id bigint, movie_id bigint, rating double, batch_id long"
_CHARTS = "day date, rank int, movie_id bigint, users bigint, mean double, batch_id long"


def weekly_charts(ratings: DataFrame, size: int = SIZE) -> DataFrame:
    """day, rank, movie_id, users, mean: the ``size`` movies with most users in the week that ends on each day.

    Ties go to the smaller movie_id; ``mean`` is over all ratings of the week.
    Users are counted without holding them: a rating counts its user for the
    movie until the user's next rating of it, a week at most.
    """
    by_user = ratings.repartition("movie_id", "user_id").groupBy("movie_id", "user_id", "day")
    each = by_user.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    following = F.lead("day").over(Window.partitionBy("movie_id", "user_id").orderBy("day"))
    counts = F.least(F.coalesce(F.datediff(following, "day"), F.lit(WEEK)), F.lit(WEEK))
    daily = each.withColumn("counts", counts).groupBy("movie_id", "day", "counts")
    daily = daily.agg(F.count("*").alias("users"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    spread = daily.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))))
    weeks = spread.groupBy(F.date_add("day", F.col("later")).alias("day"), "movie_id").agg(
        F.sum(F.when(F.col("later") < F.col("counts"), F.col("users")).otherwise(0)).alias("users"), (F.sum("total") / F.sum("n")).alias("mean")
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("users"), "movie_id"))
    return weeks.withColumn("rank", rank).where(F.col("rank") <= size).select("day", "rank", "movie_id", "users", "mean")


def _days_around(days: DataFrame, first: int, last: int) -> DataFrame:
    return days.select(F.explode(F.sequence(F.date_add("day", first), F.date_add("day", last))).alias("day")).distinct()


def chart_stream(stream: DataFrame, path: str, size: int = SIZE) -> None:
    """Keep the charts below ``path`` until no input is left; a later call goes on from there.

    Days are UTC days of ``ts``; ratings without a time (0) are left out, and
    of an event delivered again only the first copy counts.
    """
    events = stream.where(is_valid_rating() & (F.col("ts") > 0)).dropDuplicates(["event_id"])
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    rows = events.select(day.alias("day"), "user_id", "movie_id", "rating")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, batch_id, f"{path}/ratings")
        stored = batch.sparkSession.read.schema(_RATINGS).parquet(f"{path}/ratings").where(F.col("batch_id") <= batch_id)
        new = stored.where(F.col("batch_id") == batch_id).select("day").distinct()
        near = stored.join(_days_around(new, 1 - WEEK, WEEK - 1), "day", "left_semi")
        charts = weekly_charts(near, size).join(_days_around(new, 0, WEEK - 1), "day", "left_semi")
        _write_batch_partition(charts, batch_id, f"{path}/charts")

    _run(stream.sparkSession, rows.writeStream.foreachBatch(write), f"{path}/checkpoint")


def read_charts(spark: SparkSession, path: str) -> DataFrame:
    """The latest chart of every day."""
    charts = spark.read.schema(_CHARTS).parquet(f"{path}/charts")
    latest = charts.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return charts.join(latest, ["day", "batch_id"]).select("day", "rank", "movie_id", "users", "mean")
