"""Movies that the catalog lists more than once under one title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def title_key(title: Column) -> Column:
    """What equal movies have in common: the title in lower case with single spaces; NULL without a year in brackets.

    Any Unicode white space counts as a space; those at the ends go.
    """
    plain = F.lower(F.trim(F.regexp_replace(title, r"(?U)\s+", " ")))
    return F.when(title.rlike(r"\([0-9]{4}\)"), plain)


def replaced_movies(movies: DataFrame) -> DataFrame:
    """(movie_id, successor) of every movie that is listed under a smaller id too."""
    keyed = movies.select("movie_id", title_key(F.col("title")).alias("key")).where("key is not null")
    first = keyed.groupBy("key").agg(F.min("movie_id").alias("successor"), F.max("movie_id").alias("last")).where("successor < last")
    return keyed.join(first, "key").where("movie_id > successor").select("movie_id", "successor").distinct()


def with_successors(ratings: DataFrame, replaced: DataFrame) -> DataFrame:
    """``ratings`` with the id of each replaced movie exchanged for its successor's."""
    moved = ratings.join(replaced, "movie_id", "left").withColumn("movie_id", F.coalesce("successor", "movie_id"))
    return moved.select(*ratings.columns)


def merged_statistics(movies: DataFrame, replaced: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per remaining movie: title, genres, merged catalog entries, number and mean of its ratings (0 and NULL without any)."""
    entries = replaced.groupBy(F.col("successor").alias("movie_id")).agg(F.count("*").alias("others"))
    stats = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
    return (
        movies.join(entries, "movie_id", "left")
        .join(stats, "movie_id", "left")
        .select("movie_id", "title", "genres", (F.coalesce("others", F.lit(0)) + 1).alias("merged"), F.coalesce("n", F.lit(0)).alias("n"), "mean")
    )
