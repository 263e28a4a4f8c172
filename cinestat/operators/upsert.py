"""Merges that keep derived tables current as new records arrive.

All merges are aggregations with associative, commutative combine steps
(count and sums add; the newest version wins by a total order), so applying
new records in any batches and any order gives the same table.  Each is a
hash aggregation with map-side partial combining, so a hot key costs one
partial row per task rather than one task holding the key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.functions.numeric import sd_from_sums

CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "event_id", "versions"]
STATS_COLUMNS = ["kind", "id", "n", "mean", "sd", "total", "total_sq"]


def _latest(*cols: str):
    """Struct ordered by (ts, event_id) carrying the version's values."""
    return F.struct(F.col("ts"), F.col("event_id"), F.col("rating"))


def current_ratings(events: DataFrame) -> DataFrame:
    """One row per (user, movie): the event with the greatest ts (ties to
    the greater event_id) and the number of distinct events."""
    agg = events.groupBy("user_id", "movie_id").agg(
        F.max(_latest()).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select("user_id", "movie_id", "v.rating", "v.ts", "v.event_id", "versions")


def merge_current_ratings(current: DataFrame, new_events: DataFrame) -> DataFrame:
    """Fold events not yet counted into a current-ratings table.

    ``new_events`` must hold only events absent from earlier merges (the
    caller removes already applied event ids), so versions stay exact.
    """
    incoming = current_ratings(new_events)
    both = current.select(*CURRENT_COLUMNS).unionByName(incoming.select(*CURRENT_COLUMNS))
    agg = both.groupBy("user_id", "movie_id").agg(
        F.max(_latest()).alias("v"),
        F.sum("versions").alias("versions"),
    )
    return agg.select("user_id", "movie_id", "v.rating", "v.ts", "v.event_id", F.col("versions").cast("bigint"))


def key_sums(ratings: DataFrame) -> DataFrame:
    """kind, id, n, total, total_sq for users and movies."""
    r = F.col("rating")

    def by(kind: str, key: str) -> DataFrame:
        return ratings.groupBy(F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(r).alias("total"), F.sum(r * r).alias("total_sq")
        ).select(F.lit(kind).alias("kind"), "id", "n", "total", "total_sq")

    return by("user", "user_id").unionByName(by("movie", "movie_id"))


def finish_stats(sums: DataFrame) -> DataFrame:
    return sums.select(
        "kind",
        "id",
        F.col("n").cast("bigint").alias("n"),
        (F.col("total") / F.col("n")).alias("mean"),
        sd_from_sums("n", "total", "total_sq").alias("sd"),
        "total",
        "total_sq",
    )


def merge_stats(stored: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Fold new ratings into stored per-user and per-movie statistics."""
    both = stored.select("kind", "id", "n", "total", "total_sq").unionByName(key_sums(new_ratings))
    rolled = both.groupBy("kind", "id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("total_sq").alias("total_sq")
    )
    return finish_stats(rolled)


def latest_catalog_lines(good_lines: DataFrame) -> DataFrame:
    """movie_id, title, genres of the latest good line per movie, by
    (file_name, line_no)."""
    latest = good_lines.groupBy("movie_id").agg(
        F.max(F.struct("file_name", "line_no", "title", "genres")).alias("v")
    )
    return latest.select("movie_id", "v.title", "v.genres")


def merge_catalog(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: updated ids take the update's title and genres, new ids are
    added, the rest keep their catalog values."""
    u = updates.select("movie_id", F.col("title").alias("u_title"), F.col("genres").alias("u_genres"), F.lit(True).alias("u"))
    joined = movies.select("movie_id", "title", "genres").join(u, "movie_id", "full_outer")
    return joined.select(
        "movie_id",
        F.when(F.col("u"), F.col("u_title")).otherwise(F.col("title")).alias("title"),
        F.when(F.col("u"), F.col("u_genres")).otherwise(F.col("genres")).alias("genres"),
    )
