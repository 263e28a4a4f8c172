"""Query functions of the streaming jobs: each streams the folder's rating
log to completion into a fresh run folder and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.session import new_run_dir
from cinestat.sources.tables import table_path
from cinestat.streaming import charts, jobs


def _log_source(folder: str) -> str:
    # A pattern that only the table itself fits: file streams take a folder or a pattern.
    return table_path(folder, "ratings_log").replace("ratings_log.parquet", "ratings_log[.]parquet")


def ratings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ratings table built by streaming the log."""
    root = new_run_dir(spark, "stream-ingest")
    stream = jobs.log_stream(spark, _log_source(folder))
    jobs.ingest_stream(stream, f"{root}/ratings", f"{root}/quarantine", f"{root}/checkpoint")
    return jobs.read_ingested(spark, f"{root}/ratings")


def stream_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current rating of each movie, kept by a stream."""
    root = new_run_dir(spark, "stream-current")
    stream = jobs.log_stream(spark, _log_source(folder))
    jobs.current_ratings_stream(stream, f"{root}/current", f"{root}/checkpoint")
    return jobs.read_current_ratings(spark, f"{root}/current")


def stream_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie rating statistics kept by a stream."""
    root = new_run_dir(spark, "stream-movie-stats")
    stream = jobs.log_stream(spark, _log_source(folder))
    jobs.movie_stats_stream(stream, f"{root}/stats", f"{root}/checkpoint")
    return jobs.read_movie_stats(spark, f"{root}/stats")


def trending_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies that most users rated in the week up to each day, kept by a stream."""
    root = new_run_dir(spark, "trending-movies")
    charts.chart_stream(jobs.log_stream(spark, _log_source(folder)), root)
    return charts.read_charts(spark, root)
