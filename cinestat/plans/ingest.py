"""Ingest jobs: export lines to typed ratings, catalog updates, the clean
ratings table and the tables kept current by merges.

Stored tables change in versions that are published in one last step, with
the ids of the lines or events that they hold.  A rerun, also after a crash,
applies only what no published version has, so nothing is lost or counted
twice; a file that arrives in parts keeps its earlier lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.text import strip_space
from cinestat.operators import clean, duplicates, spelling, upsert
from cinestat.plans.common import load_movies, load_valid
from cinestat.session import checkpointed, new_run_dir
from cinestat.sources import lines as parse
from cinestat.sources import tables, versions
from cinestat.sources.artifacts import load_table, save_table


def _unseen(rows: DataFrame, seen: DataFrame | None, key: str) -> DataFrame:
    return rows if seen is None else rows.join(seen.select(key), key, "left_anti").select(*rows.columns)


def ingest_rating_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse export lines and add those not stored yet; returns all typed rows.

    The tables ``ratings`` and ``quarantine`` below ``path`` are published together.
    """
    spark = lines.sparkSession
    parsed = parse.parse_rating_lines(lines)
    added = {"ratings": parse.good_rating_lines(parsed), "quarantine": parse.quarantined_lines(parsed)}
    versions.publish(spark, path, {name: _unseen(rows, versions.read_all(spark, path, name), "line_id") for name, rows in added.items()})
    return versions.read_all(spark, path, "ratings")


def ratings_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of the good export lines, written by source file."""
    root = new_run_dir(spark, "ratings-ingest")
    typed = ingest_rating_lines(tables.rating_lines(spark, folder), root)
    return typed.select("line_id", "file_name", "line_no", "user_id", "movie_id", "rating", "ts")


def load_raw_files(spark: SparkSession, ratings: str, catalog: str, path: str) -> DataFrame:
    """Load text files of ratings and a catalog file, however large, into one table below ``path``.

    Every good rating line gives a row with its file, its line number (from
    1, bad lines counted) and title and genres of its movie as the catalog
    writes them, NULL for an unknown movie.  Bad lines go to ``quarantine``.
    Many tasks read one file in blocks; the rows don't depend on the blocks.
    """
    parsed = parse.parse_rating_lines(parse.with_line_ids(parse.read_text_lines(spark, ratings)))
    save_table(parse.quarantined_lines(parsed), f"{path}/quarantine")
    movies = parse.movie_line_fields(parse.with_line_ids(parse.read_text_lines(spark, catalog)))
    named = movies.where("movie_id is not null").select("movie_id", F.col("f2").alias("title"), F.col("f3").alias("genres"))
    good = parse.good_rating_lines(parsed).join(named, "movie_id", "left")
    save_table(good.select("file_name", "line_no", "user_id", "movie_id", "rating", "ts", "title", "genres"), f"{path}/ratings")
    return load_table(spark, f"{path}/ratings")


def rating_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that fail parsing, with the first reason."""
    return parse.quarantined_lines(parse.parse_rating_lines(tables.rating_lines(spark, folder)))


def movie_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog line split into exactly three raw fields."""
    return parse.movie_line_fields(tables.movie_lines(spark, folder))


def catalog_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog update lines that cannot be applied, with the first reason."""
    parsed = parse.parse_movie_lines(tables.movie_lines(spark, folder))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")


def match_titles(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies that update lines without a known movie id may mean: titles at most two typing errors apart.

    Case and white space at the ends don't count.  Every line and movie gives a row.
    """
    def plain(title: str) -> Column:
        return strip_space(F.lower(title))

    unknown = parse.parse_movie_lines(lines).where("title != ''").join(movies.select("movie_id"), "movie_id", "left_anti")
    asked, known = unknown.select("line_id", "title", plain("title").alias("asked")), movies.select("movie_id", F.col("title").alias("catalog_title"), plain("title").alias("known"))
    pairs = spelling.similar_texts(asked, known, "asked", "known")
    return asked.join(pairs, "asked").join(known, "known").select("line_id", "movie_id", "title", "catalog_title", "distance")


def catalog_title_match(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies that update lines without a known movie id may mean, despite typing errors."""
    return match_titles(tables.movie_lines(spark, folder), load_movies(spark, folder))


def apply_catalog_updates(movies: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Upsert good update lines into the catalog; quarantine the rest.

    The new ``movies`` and ``quarantine`` are published together below ``path``.
    """
    parsed = parse.parse_movie_lines(lines)
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")
    good = parsed.where(F.col("reason").isNull())
    merged = upsert.merge_catalog(movies, upsert.latest_catalog_lines(good))
    versions.publish(movies.sparkSession, path, {"movies": merged, "quarantine": bad})
    return versions.read_latest(movies.sparkSession, path, "movies")


def catalog_update_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalog after applying the update lines, later lines winning."""
    root = new_run_dir(spark, "catalog-merge")
    return apply_catalog_updates(load_movies(spark, folder), tables.movie_lines(spark, folder), root)


def merge_duplicate_movies(movies: DataFrame, valid: DataFrame, path: str) -> DataFrame:
    """Merge movies listed under one title; each remaining movie with its number of entries and its rating statistics.

    Writes three tables below ``path``: ``replaced`` (movie_id, successor),
    ``movies`` (the merged catalog) and ``ratings`` (``valid`` under the new
    ids).  Ratings of movies that the catalog lacks keep their id.
    """
    spark = movies.sparkSession
    save_table(duplicates.replaced_movies(movies), f"{path}/replaced")
    replaced = load_table(spark, f"{path}/replaced")
    save_table(movies.join(replaced, "movie_id", "left_anti").select(*movies.columns), f"{path}/movies")
    save_table(duplicates.with_successors(valid, replaced), f"{path}/ratings")
    return duplicates.merged_statistics(load_table(spark, f"{path}/movies"), replaced, load_table(spark, f"{path}/ratings"))


def duplicate_movies_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog without repeated movies, and the statistics of the ratings that moved to those that remain."""
    return merge_duplicate_movies(load_movies(spark, folder), load_valid(spark, folder), new_run_dir(spark, "duplicate-movies"))


def clean_load(log: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write one row per valid event and quarantine invalid events once."""
    clean.valid_ratings(log).write.mode("overwrite").parquet(table_path)
    clean.invalid_events(log).write.mode("overwrite").parquet(quarantine_path)
    return load_table(log.sparkSession, table_path)


def ratings_log_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ratings table: one row per valid event, all six columns."""
    root = new_run_dir(spark, "clean-load")
    return clean_load(tables.ratings_log(spark, folder), f"{root}/ratings", f"{root}/quarantine")


# ---------------------------------------------------------------------------
# Current ratings and incremental statistics


def apply_events(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Merge valid events into the current-ratings table below ``path``.

    Events that a published version has applied are ignored.  Each version
    holds the whole table and the ids that it added.
    """
    batch = events.select("event_id", "user_id", "movie_id", "rating", "ts").dropDuplicates(["event_id"])
    current = versions.read_latest(spark, path, "current")
    fresh = checkpointed(_unseen(batch, versions.read_all(spark, path, "applied"), "event_id"))
    if current is None:
        merged = upsert.current_ratings(fresh).select(*upsert.CURRENT_COLUMNS)
    else:
        merged = upsert.merge_current_ratings(current, fresh)
    versions.publish(spark, path, {"current": merged, "applied": fresh.select("event_id")})
    return versions.read_latest(spark, path, "current")


def current_ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current rating of each movie after merging the log."""
    root = new_run_dir(spark, "current-ratings")
    valid = load_valid(spark, folder)
    return apply_events(spark, valid, root)


def refresh_stats(spark: SparkSession, new_ratings: DataFrame, path: str, key: str) -> DataFrame:
    """Fold new ratings (``key``, user_id, movie_id, rating) into the statistics below ``path``.

    ``key`` names the rows' id column; rows that a published version has
    folded in under that id are ignored.
    """
    stored, applied = versions.read_latest(spark, path, "stats"), versions.read_all(spark, path, "applied")
    rows = new_ratings.select(F.lit(key).alias("kind"), F.col(key).alias("id"), "user_id", "movie_id", "rating")
    if applied is not None:
        rows = rows.join(applied, ["kind", "id"], "left_anti")
    fresh = checkpointed(rows)
    merged = upsert.finish_stats(upsert.key_sums(fresh)) if stored is None else upsert.merge_stats(stored, fresh)
    versions.publish(spark, path, {"stats": merged, "applied": fresh.select("kind", "id")})
    return versions.read_latest(spark, path, "stats")


def incremental_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user and per-movie statistics of the log, then refreshed with the
    ratings of the good export lines, without recomputing the log's part."""
    root = new_run_dir(spark, "stats-refresh")
    refresh_stats(spark, load_valid(spark, folder), f"{root}/stats", "event_id")
    typed = ingest_rating_lines(tables.rating_lines(spark, folder), f"{root}/lines")
    return refresh_stats(spark, typed, f"{root}/stats", "line_id")
