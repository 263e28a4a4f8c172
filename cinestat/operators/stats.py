"""Group statistics of ratings: counts, means, deviations, standard errors
and two-standard-error intervals.

Statistics of movie attributes (genres, title, release year, title length)
are computed at movie grain first: ratings are aggregated per movie (a
partial, map-side aggregation, so a very popular movie costs one row per
task), the catalog is joined to those per-movie rows, and the attribute
groups add up count, sum and sum of squares.  No rating row is ever joined
to the catalog for these tables.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.numeric import sd_from_sums
from cinestat.functions.text import release_year, title_words
from cinestat.schema import GENRE_SHARE, INTERVAL_K, SENTINEL, as_fraction
from cinestat.session import checkpointed


def moments_by(df: DataFrame, keys, value: str = "rating") -> DataFrame:
    """keys, n, mean, sd (sample), se = sd / sqrt(n); sd and se NULL for n = 1."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("sd"),
        )
        .withColumn("se", F.col("sd") / F.sqrt("n"))
    )


def sums_by(df: DataFrame, keys, value: str = "rating") -> DataFrame:
    """keys, n, total, total_sq: additive moments that can be rolled up."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("total"),
        F.sum(v * v).alias("total_sq"),
    )


def rollup_sums(sums: DataFrame, keys) -> DataFrame:
    """Add up per-group moments into coarser groups."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return sums.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum("total_sq").alias("total_sq"),
    )


def sums_to_moments(sums: DataFrame, keys) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    sd = sd_from_sums("n", "total", "total_sq")
    return sums.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        (F.col("total") / F.col("n")).alias("mean"),
        sd.alias("sd"),
        (sd / F.sqrt("n")).alias("se"),
    )


def with_interval(moments: DataFrame, k: float = INTERVAL_K) -> DataFrame:
    se = F.col("se")
    return moments.withColumn("lower", F.col("mean") - k * se).withColumn("upper", F.col("mean") + k * se)


def with_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Rank rows 1..n by the given order.

    Only for small aggregated tables (a handful of calendar or attribute
    groups): the window has no partition key and runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rating_stats(valid: DataFrame, key: str, sentinel: float = SENTINEL) -> DataFrame:
    """key, n, mean, sd, se per user or movie; one rating gives the sentinel."""
    m = moments_by(valid, key)
    return m.select(
        key,
        "n",
        "mean",
        F.coalesce("sd", F.lit(sentinel)).alias("sd"),
        F.coalesce("se", F.lit(sentinel)).alias("se"),
    )


def popularity(valid: DataFrame, key: str) -> DataFrame:
    """key, n, mean: count and mean rating per user or movie."""
    return valid.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def rating_histogram(valid: DataFrame) -> DataFrame:
    """rating, n, share of all valid ratings (at most ten rows)."""
    counts = valid.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def interval_by(df: DataFrame, key: str | Column, name: str, value: str = "rating", k: float = INTERVAL_K) -> DataFrame:
    """name, n, mean, se, lower, upper for one grouping expression."""
    expr = F.col(key) if isinstance(key, str) else key
    keyed = df.select(expr.alias(name), value).where(F.col(name).isNotNull())
    m = moments_by(keyed, name, value)
    return with_interval(m, k).select(name, "n", "mean", "se", "lower", "upper")


# ---------------------------------------------------------------------------
# Movie-grain statistics


def movie_sums(valid: DataFrame) -> DataFrame:
    """movie_id, n, total, total_sq over valid ratings."""
    return sums_by(valid, "movie_id")


def movie_attributes(movies: DataFrame) -> DataFrame:
    """Catalog with the derived attributes computed once per movie."""
    return movies.select(
        "movie_id",
        "title",
        "genres",
        release_year(F.col("title")).alias("release_year"),
        title_words(F.col("title")).alias("title_words"),
    )


def attribute_sums(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie moments of rated, catalogued movies with their attributes."""
    return movie_sums(valid).join(movie_attributes(movies), "movie_id", "inner")


def attribute_interval(per_movie: DataFrame, attribute: str, k: float = INTERVAL_K) -> DataFrame:
    """Interval table of one movie attribute, counted over ratings."""
    rolled = rollup_sums(per_movie.where(F.col(attribute).isNotNull()), attribute)
    return with_interval(sums_to_moments(rolled, attribute), k).select(
        attribute, "n", "mean", "se", "lower", "upper"
    )


def _exceeds(n: Column, total: Column, share: Fraction, inclusive: bool) -> Column:
    # n > share * total, compared exactly in integers.
    lhs = n * F.lit(share.denominator)
    rhs = total * F.lit(share.numerator)
    return lhs >= rhs if inclusive else lhs > rhs


def _genre_sums(per_movie: DataFrame) -> DataFrame:
    """Sums per genre string with the number of all ratings (``all_n``); aggregated once, then read twice."""
    by_genre = checkpointed(rollup_sums(per_movie, "genres"))
    return by_genre.withColumn("all_n", by_genre.agg(F.sum("n")).scalar())


def genre_stats(valid: DataFrame, movies: DataFrame, share=GENRE_SHARE, sentinel: float = SENTINEL) -> DataFrame:
    """genres, n, frequent, mean, se per whole genre string.

    N counts every valid rating (unknown movies and NULL genres included);
    a string is frequent when n > share * N.  Rare strings get the sentinel
    as mean and se, and so does the se of a frequent string of one rating.
    """
    share = as_fraction(share)
    per_movie = movie_sums(valid).join(movies.select("movie_id", "genres"), "movie_id", "left")
    m = _genre_sums(per_movie).where(F.col("genres").isNotNull())
    frequent = _exceeds(F.col("n"), F.col("all_n"), share, inclusive=False)
    sd = sd_from_sums("n", "total", "total_sq")
    return m.select(
        "genres",
        F.col("n").cast("bigint").alias("n"),
        frequent.alias("frequent"),
        F.when(frequent, F.col("total") / F.col("n")).otherwise(F.lit(sentinel)).alias("mean"),
        F.when(frequent, F.coalesce(sd / F.sqrt("n"), F.lit(sentinel))).otherwise(F.lit(sentinel)).alias("se"),
    )


def genre_interval(valid: DataFrame, movies: DataFrame, share=GENRE_SHARE, k: float = INTERVAL_K) -> DataFrame:
    """Interval table of genre strings with n >= share * N, ranked by mean."""
    return genre_interval_from_sums(movie_sums(valid), movies, share, k)


def genre_interval_from_sums(sums: DataFrame, movies: DataFrame, share=GENRE_SHARE, k: float = INTERVAL_K) -> DataFrame:
    """``genre_interval`` from per-movie sums (movie_id, n, total, total_sq)."""
    share = as_fraction(share)
    per_movie = sums.join(movies.select("movie_id", "genres"), "movie_id", "left")
    kept = _genre_sums(per_movie).where(F.col("genres").isNotNull() & _exceeds(F.col("n"), F.col("all_n"), share, inclusive=True))
    table = with_interval(sums_to_moments(kept, "genres"), k).select("genres", "n", "mean", "se", "lower", "upper")
    return with_position(table, "mean", "genres")


def distinct_rated_titles(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """title, movies (distinct rated movie ids), n (valid ratings)."""
    per_movie = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    titled = per_movie.join(movies.select("movie_id", "title"), "movie_id", "inner").where(F.col("title").isNotNull())
    return titled.groupBy("title").agg(F.count(F.lit(1)).alias("movies"), F.sum("n").cast("bigint").alias("n"))


def movie_profile(valid: DataFrame, movies: DataFrame, k: float = INTERVAL_K) -> DataFrame:
    """One row per catalog movie, rated or not, with its rating interval."""
    m = moments_by(valid, "movie_id")
    joined = movie_attributes(movies).join(m, "movie_id", "left")
    return joined.select(
        "movie_id",
        "title",
        "genres",
        "release_year",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "se",
        (F.col("mean") - k * F.col("se")).alias("lower"),
        (F.col("mean") + k * F.col("se")).alias("upper"),
    )
