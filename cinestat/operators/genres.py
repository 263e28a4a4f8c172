"""Genre-level rankings and preferences.

Both operators work from per-movie or per-(user, genre string) sums, never
from rating rows joined and exploded one by one:

* ``top_movies_by_genre`` ranks the catalogued movies of each genre string
  by a shrunken mean, ``(total + w * mu) / (n + w)``, which pulls the mean of
  a movie with few ratings towards the mean ``mu`` of all valid ratings.
  Only movies with at least ``min_ratings`` ratings are ranked.  The
  ranking is a ``row_number`` filter, which Spark plans as a per-genre
  group limit before the shuffle, so a genre holding a third of all movies
  still sends at most ``k`` rows per task.
* ``user_genre_affinity`` compares a user's mean rating within each single
  genre (genre strings split on '|') with the user's mean over all valid
  ratings.  Ratings are first summed per (user, genre string), so the split
  and explode touch one row per distinct string a user rated, not one per
  rating, and a very active user costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.text import genre_list
from cinestat.operators.stats import rollup_sums, sums_by
from cinestat.session import checkpointed

TOP_K = 10
MIN_RATINGS = 50
PRIOR_WEIGHT = 50.0


def top_movies_by_genre(
    valid: DataFrame,
    movies: DataFrame,
    k: int = TOP_K,
    min_ratings: int = MIN_RATINGS,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """genres, rank, movie_id, title, n, mean, shrunken_mean.

    The best ``k`` movies of each genre string among those with at least
    ``min_ratings`` valid ratings, by shrunken mean (ties: more ratings
    first, then the smaller movie id).  Movies without a genre string are
    not ranked; ``mu`` counts every valid rating, catalogued or not.
    """
    per_movie = checkpointed(sums_by(valid.select("movie_id", "rating"), "movie_id"))
    totals = per_movie.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    mu = float(totals["total"]) / totals["n"] if totals["n"] else 0.0
    w = F.lit(float(prior_weight))
    ranked_movies = (
        per_movie.where(F.col("n") >= min_ratings)
        .join(movies.select("movie_id", "title", "genres"), "movie_id", "inner")
        .where(F.col("genres").isNotNull())
        .select(
            "genres",
            "movie_id",
            "title",
            F.col("n").cast("bigint").alias("n"),
            (F.col("total") / F.col("n")).alias("mean"),
            ((F.col("total") + w * F.lit(mu)) / (F.col("n") + w)).alias("shrunken_mean"),
        )
    )
    order = Window.partitionBy("genres").orderBy(F.desc("shrunken_mean"), F.desc("n"), F.asc("movie_id"))
    ranked = ranked_movies.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("genres", "rank", "movie_id", "title", "n", "mean", "shrunken_mean")


def user_genre_affinity(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, genre, n, mean, user_n, user_mean, affinity.

    One row per user and single genre the user rated.  ``user_n`` and
    ``user_mean`` cover all of the user's valid ratings (unknown movies and
    movies without genres included); ``affinity`` is ``mean - user_mean``.

    Each (user, genre string) sum is exploded into its genres plus one NULL
    genre that stands for all of the user's ratings, so a single
    aggregation yields both the genre and the user totals; a window over
    each user's handful of genre rows then attaches the totals.
    """
    rated = valid.select("user_id", "movie_id", "rating").join(
        movies.select("movie_id", "genres"), "movie_id", "left"
    )
    by_string = sums_by(rated, ["user_id", "genres"])
    with_all = F.concat(genre_list(F.col("genres")), F.array(F.lit(None).cast("string")))
    exploded = by_string.select("user_id", F.explode(with_all).alias("genre"), "n", "total", "total_sq")
    per_genre = rollup_sums(exploded, ["user_id", "genre"])
    user = Window.partitionBy("user_id")
    is_all = F.col("genre").isNull()
    user_n = F.max(F.when(is_all, F.col("n"))).over(user)
    user_total = F.max(F.when(is_all, F.col("total"))).over(user)
    attached = per_genre.select(
        "user_id",
        "genre",
        F.col("n").cast("bigint").alias("n"),
        (F.col("total") / F.col("n")).alias("mean"),
        user_n.cast("bigint").alias("user_n"),
        (user_total / user_n).alias("user_mean"),
    ).where(~is_all)
    return attached.withColumn("affinity", F.col("mean") - F.col("user_mean"))
