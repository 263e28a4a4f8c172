"""The 17 model features: statistics learned from train rows, applied to any
rows (train, holdout or newly ingested ratings).

Fitting runs one grouping-sets aggregation over the train ratings, by movie
and by user.
Everything that depends only on the movie (its statistics, release year,
title length and the genre lookup) is then assembled once per movie into a
movie-side table, so applying the features costs two joins per rating
(movie side, user side) plus column arithmetic for the calendar parts.

The genre lookup holds only frequent genre strings, each with more than
``share`` of the train rows, so it has at most 1 / share rows (400 by
default) and is always broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.calendar import calendar_parts
from cinestat.functions.numeric import sd_from_sums
from cinestat.operators.stats import movie_attributes
from cinestat.schema import FEATURES, GENRE_SHARE, SENTINEL, as_fraction
from cinestat.session import checkpointed
from cinestat.sources.artifacts import save_table

MOVIE_SIDE_COLUMNS = [
    "movie_id",
    "title",
    "genres",
    "item_n",
    "item_mean",
    "item_se",
    "item_sd",
    "release_year",
    "title_words",
    "genre_mean",
    "genre_se",
]
USER_SIDE_COLUMNS = ["user_id", "user_n", "user_mean", "user_se", "user_sd"]


# Features whose missing values become the sentinel.
FILLED = ("item_se", "item_sd", "user_se", "user_sd", "genre_mean", "genre_se")


def filled(feature: str) -> Column:
    """A feature of joined lookup rows, the sentinel in place of an undefined spread."""
    return (F.coalesce(feature, F.lit(SENTINEL)) if feature in FILLED else F.col(feature)).alias(feature)


def _key_stats(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-movie and per-user rating statistics of the train rows.

    One grouping-sets aggregation (a single scan and shuffle of partial
    aggregates) yields both; its result, one row per movie and per user, is
    checkpointed so the movie side, user side and genre lookup are all
    built from it without reading the train rows again.
    """
    r = F.col("rating")
    base = checkpointed(
        train.select("movie_id", "user_id", r)
        .groupingSets([["movie_id"], ["user_id"]], "movie_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(r).alias("mean"),
            F.stddev_samp(r).alias("sd"),
            F.sum(r).alias("total"),
            F.sum(r * r).alias("total_sq"),
            F.grouping_id().alias("gid"),
        )
    )

    def side(key: str, gid: int, prefix: str) -> DataFrame:
        return base.where(F.col("gid") == gid).select(
            key, *[F.col(c).alias(f"{prefix}_{c}") for c in ("n", "mean", "sd", "total", "total_sq")]
        )

    # grouping_id sets the bit of each absent column: user_id absent -> 1,
    # movie_id absent -> 2.
    return side("movie_id", 1, "item"), side("user_id", 2, "user")


@dataclass
class FeatureModel:
    """Fitted lookups: one row per movie and one row per user."""

    movie_side: DataFrame
    user_side: DataFrame
    genre_lookup: DataFrame

    def transform(self, rows: DataFrame, keep=("user_id", "movie_id", "title")) -> DataFrame:
        """Add the 17 features to rows holding event_id, user_id, movie_id,
        rating and ts (and optionally split).  Row count is unchanged."""
        parts = calendar_parts(F.col("ts"))
        # The movie side is wider, so it joins last and is not shuffled again.
        with_user = rows.join(self.user_side, "user_id", "left")
        joined = with_user.join(self.movie_side, "movie_id", "left")
        dated = joined.select(
            "*",
            *[c.alias(n) for n, c in parts.items()],
        )
        lead = [c for c in ("event_id", "split") if c in rows.columns] + ["rating"]
        extra = [c for c in keep if c in dated.columns and c not in lead]
        return dated.select(*lead, *[filled(f) for f in FEATURES], *extra)

    def save(self, path: str) -> None:
        save_table(self.movie_side, f"{path}/movie_side")
        save_table(self.user_side, f"{path}/user_side")
        save_table(self.genre_lookup, f"{path}/genre_lookup")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        return cls(
            movie_side=spark.read.parquet(f"{path}/movie_side"),
            user_side=spark.read.parquet(f"{path}/user_side"),
            genre_lookup=spark.read.parquet(f"{path}/genre_lookup"),
        )


def fit_features(train: DataFrame, movies: DataFrame, share=GENRE_SHARE) -> FeatureModel:
    """Learn the movie, user and genre lookups from train rows
    (user_id, movie_id, rating)."""
    return _lookups(*_key_stats(train), movies, share)


def refresh_features(model: FeatureModel, new: DataFrame, movies: DataFrame, share=GENRE_SHARE) -> FeatureModel:
    """The lookups that ``fit_features`` would learn from the model's train rows and ``new`` ones together.

    Counts, sums and sums of squares of the old ratings follow from the
    stored statistics (exactly, as ratings are halves), so the old rows are
    not read again.
    """

    def merged(stored: DataFrame, fresh: DataFrame, key: str, prefix: str) -> DataFrame:
        n, mean, sd = (F.col(f"{prefix}_{c}") for c in ("n", "mean", "sd"))
        squares = n * mean * mean + F.coalesce(sd * sd * (n - 1), F.lit(0.0))
        old = stored.where(n > 0).dropDuplicates([key]).select(key, n.alias("n"), (F.rint(n * mean * 2) / 2).alias("total"), (F.rint(squares * 4) / 4).alias("total_sq"))
        more = fresh.select(key, *[F.col(f"{prefix}_{c}").alias(c) for c in ("n", "total", "total_sq")])
        sums = checkpointed(old.unionByName(more).groupBy(key).agg(*[F.sum(c).alias(c) for c in ("n", "total", "total_sq")]))
        stats = sums.withColumns({"mean": F.col("total") / F.col("n"), "sd": F.when(F.col("n") > 1, sd_from_sums("n", "total", "total_sq"))})
        return stats.select(key, *[F.col(c).alias(f"{prefix}_{c}") for c in ("n", "mean", "sd", "total", "total_sq")])

    items, users = _key_stats(new)
    return _lookups(merged(model.movie_side, items, "movie_id", "item"), merged(model.user_side, users, "user_id", "user"), movies, share)


def _lookups(items: DataFrame, users: DataFrame, movies: DataFrame, share) -> FeatureModel:
    share = as_fraction(share)
    users = users.select(
        "user_id",
        "user_n",
        "user_mean",
        (F.col("user_sd") / F.sqrt("user_n")).alias("user_se"),
        "user_sd",
    )
    attrs = movie_attributes(movies)
    # Genre strings of train ratings, rolled up from per-movie sums.  The
    # total counts every train row, unknown movies and NULL genres included.
    per_movie = items.select("movie_id", "item_n", "item_total", "item_total_sq").join(
        attrs.select("movie_id", "genres"), "movie_id", "left"
    )
    by_genre = per_movie.groupBy("genres").agg(
        F.sum("item_n").alias("n"),
        F.sum("item_total").alias("total"),
        F.sum("item_total_sq").alias("total_sq"),
    )
    by_genre = by_genre.withColumn("all_n", items.agg(F.sum("item_n")).scalar())
    frequent = by_genre.where(
        F.col("genres").isNotNull()
        & (F.col("n") * F.lit(share.denominator) > F.col("all_n") * F.lit(share.numerator))
    )
    genre_lookup = frequent.select(
        "genres",
        (F.col("total") / F.col("n")).alias("genre_mean"),
        (sd_from_sums("n", "total", "total_sq") / F.sqrt("n")).alias("genre_se"),
    )
    item_side = items.select(
        "movie_id",
        "item_n",
        "item_mean",
        (F.col("item_sd") / F.sqrt("item_n")).alias("item_se"),
        "item_sd",
    )
    movie_side = (
        item_side.join(attrs, "movie_id", "full_outer")
        .join(F.broadcast(genre_lookup), "genres", "left")
        .select(*MOVIE_SIDE_COLUMNS)
    )
    return FeatureModel(movie_side=movie_side, user_side=users, genre_lookup=genre_lookup)


# ---------------------------------------------------------------------------
# Feature vectors


def complete_feature_rows(df: DataFrame, features=FEATURES) -> DataFrame:
    cond = None
    for f in features:
        cond = F.col(f).isNotNull() if cond is None else cond & F.col(f).isNotNull()
    return df.where(cond)


def feature_moments(train: DataFrame, features=FEATURES) -> DataFrame:
    """feature, position, n, mean, sd (sample) over complete train rows,
    in one aggregation."""
    rows = complete_feature_rows(train, features)
    aggs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i + 1).alias("position"),
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col(f).cast("double")).alias("mean"),
            F.stddev_samp(F.col(f).cast("double")).alias("sd"),
        ).alias(f"m{i}")
        for i, f in enumerate(features)
    ]
    wide = rows.agg(*aggs)
    out = wide.select(F.explode(F.array(*[F.col(f"m{i}") for i in range(len(features))])).alias("m"))
    return out.select(
        F.col("m.feature").alias("feature"),
        F.col("m.position").cast("int").alias("position"),
        F.col("m.n").cast("bigint").alias("n"),
        F.col("m.mean").alias("mean"),
        F.col("m.sd").alias("sd"),
    )


def moments_lookup(moments: DataFrame) -> list[tuple[str, float, float]]:
    """(feature, mean, sd) in position order; at most one row per feature."""
    rows = sorted(moments.collect(), key=lambda r: r["position"])
    return [(r["feature"], r["mean"], r["sd"]) for r in rows]


def standardized_array(lookup) -> "F.Column":
    """Array of z-scores; a feature with zero (or undefined) train deviation
    becomes 0, never NaN."""
    parts = []
    for name, mean, sd in lookup:
        x = F.col(name).cast("double")
        if sd is None or not sd > 0:
            parts.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            parts.append((x - F.lit(float(mean))) / F.lit(float(sd)))
    return F.array(*parts)


def standardize(df: DataFrame, lookup, features=FEATURES) -> DataFrame:
    """event_id, split, rating, features (z-scores) of complete rows."""
    rows = complete_feature_rows(df, features)
    return rows.select("event_id", "split", "rating", standardized_array(lookup).alias("features"))


def assemble(df: DataFrame, features=FEATURES) -> DataFrame:
    """event_id, split, label, features (the raw values as doubles) of
    complete rows."""
    rows = complete_feature_rows(df, features)
    return rows.select(
        "event_id",
        "split",
        F.col("rating").alias("label"),
        F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
    )


def incomplete_count(df: DataFrame, features=FEATURES) -> DataFrame:
    """split, left_out: rows dropped from the vectors for a NULL feature."""
    cond = None
    for f in features:
        cond = F.col(f).isNull() if cond is None else cond | F.col(f).isNull()
    return df.groupBy("split").agg(F.count(F.when(cond, 1)).alias("left_out"))
