"""Statistics of a key's earlier ratings at the moment of each rating.

A window over all rows of a key would put a very popular movie into one
task.  Times are therefore cut into slices that hold about equally many rows
of the whole table; a window runs within each key and slice, and the totals
of the key's earlier slices, at most one row per slice, are added.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_slices(rows: DataFrame, time: str, slices: int) -> DataFrame:
    """``rows`` with the number of their time slice; equal times share a slice."""
    inner = sorted(set(rows.approxQuantile(time, [i / slices for i in range(1, slices)], 0.25 / slices)))
    if not inner:
        return rows.withColumn("slice", F.lit(0))
    cut = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="slice_time", outputCol="slice")
    numbered = cut.transform(rows.withColumn("slice_time", F.col(time).cast("double"))).drop("slice_time")
    return numbered.withColumn("slice", F.col("slice").cast("int"))


def with_earlier(rows: DataFrame, key: str, n: str, total: str, time: str = "ts", value: str = "rating") -> DataFrame:
    """Add count ``n`` and sum ``total`` of ``value`` over the key's rows of strictly smaller ``time``.

    ``rows`` come from ``time_slices``.  Without an earlier row both are 0.
    """
    inside = Window.partitionBy(key, "slice").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(key, "slice").agg(F.count("*").alias("slice_n"), F.sum(value).alias("slice_total"))
    ahead_of = sums.select(key, "slice", *[F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(f"{c}_ahead") for c in ("slice_n", "slice_total")])
    here = rows.withColumns({n: F.count("*").over(inside), total: F.coalesce(F.sum(value).over(inside), F.lit(0.0))})
    both = here.join(ahead_of, [key, "slice"])
    return both.withColumns({n: F.col(n) + F.col("slice_n_ahead"), total: F.col(total) + F.col("slice_total_ahead")}).drop("slice_n_ahead", "slice_total_ahead")


def past_means(valid: DataFrame, slices: int) -> DataFrame:
    """event_id with count and mean of the user's and of the movie's earlier ratings.

    Ratings of the same second don't count.  A mean without earlier ratings is NULL.
    """
    rows = time_slices(valid.select("event_id", "user_id", "movie_id", "rating", "ts"), "ts", slices)
    rows = with_earlier(with_earlier(rows, "user_id", "user_n", "user_total"), "movie_id", "item_n", "item_total")
    means = {side: F.when(F.col(f"{side}_n") > 0, F.col(f"{side}_total") / F.col(f"{side}_n")).alias(f"{side}_mean") for side in ("user", "item")}
    return rows.select("event_id", "user_n", means["user"], "item_n", means["item"])


def change_points(valid: DataFrame, slices: int) -> DataFrame:
    """Per movie the moment at which the mean rating shifted most.

    For every time of a movie's ratings but the first, the sum of (rating -
    overall mean) before it is taken; the largest absolute sum wins, the
    earliest on ties.  Movies without such a time, or whose mean never
    shifts, give no row.  Ratings are halves, so sums are compared in whole
    numbers: a cut's deviation times twice the movie's number of ratings.
    """
    times = valid.groupBy("movie_id", "ts").agg(F.count("*").alias("n"), F.sum(F.col("rating") * 2).cast("long").alias("halves"))
    # One row per time: its ratings count as so many when earlier rows are added up.
    rows = time_slices(times, "ts", slices)
    inside = Window.partitionBy("movie_id", "slice").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("movie_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("movie_id")
    sums = rows.groupBy("movie_id", "slice").agg(F.sum("n").alias("slice_n"), F.sum("halves").alias("slice_halves"))
    sums = sums.select(
        "movie_id",
        "slice",
        *[F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(f"{c}_ahead") for c in ("slice_n", "slice_halves")],
        F.sum("slice_n").over(every).alias("all_n"),
        F.sum("slice_halves").over(every).alias("all_halves"),
    )
    here = rows.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in ("n", "halves")})
    cuts = here.join(sums, ["movie_id", "slice"]).select(
        "movie_id", "ts", "all_n", "all_halves", (F.col("n_before") + F.col("slice_n_ahead")).alias("n_b"), (F.col("halves_before") + F.col("slice_halves_ahead")).alias("h_b")
    )
    # Products of two counts may exceed 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("all_n", "all_halves", "n_b", "h_b")}
    shift = F.abs(wide["h_b"] * wide["all_n"] - wide["all_halves"] * wide["n_b"])
    best = F.max(F.struct(shift.alias("shift"), (-F.col("ts")).alias("back"), "n_b", "h_b", "all_n", "all_halves")).alias("best")
    found = cuts.where("n_b > 0").groupBy("movie_id").agg(best).select("movie_id", "best.*").where("shift > 0")
    n_after = F.col("all_n") - F.col("n_b")
    return found.select(
        "movie_id",
        (-F.col("back")).alias("cut_ts"),
        F.col("n_b").alias("n_before"),
        (F.col("h_b") / 2 / F.col("n_b")).alias("mean_before"),
        n_after.alias("n_after"),
        ((F.col("all_halves") - F.col("h_b")) / 2 / n_after).alias("mean_after"),
        (F.col("shift").cast("double") / 2 / F.col("all_n")).alias("deviation"),
    )
