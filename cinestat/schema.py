"""Table schemas, feature names and the constants of the rating model."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import types as T

RATINGS_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "ratings_log": RATINGS_LOG,
    "movies": MOVIES,
    "rating_lines": LINES,
    "movie_lines": LINES,
}

# The star scale: 0.5 to 5 in half stars.
STAR_VALUES = [k / 2 for k in range(1, 11)]
STAR_MIN = 0.5
STAR_MAX = 5.0

# The 17 model features, in the order the network receives them.
FEATURES = [
    "item_n",
    "user_n",
    "item_mean",
    "item_se",
    "user_mean",
    "user_se",
    "release_year",
    "rate_year",
    "rate_month",
    "rate_day",
    "rate_wday",
    "rate_hour",
    "genre_mean",
    "genre_se",
    "user_sd",
    "item_sd",
    "title_words",
]

# Terms every linear model keeps (the lower scope of forward selection).
BASE_TERMS = ["item_mean", "user_mean", "item_n"]

# Value given to a deviation or standard error that is undefined (one rating)
# and to the genre statistics of a rare genre combination.
SENTINEL = 5.0

# A genre combination is frequent when it holds more than this share of the
# train ratings.
GENRE_SHARE = Fraction(1, 400)

# Holdout share and seed of the stratified split.
HOLDOUT_SHARE = Fraction(1, 10)
SPLIT_SEED = 1

# Multiplier of the standard error in the exploratory intervals.
INTERVAL_K = 2.0


def as_fraction(value) -> Fraction:
    """Exact rational form of a share given as Fraction, int, str or float text."""
    if isinstance(value, Fraction):
        return value
    return Fraction(str(value))
