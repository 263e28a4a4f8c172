"""How well ranked lists are ordered.

Ratings have ten values, so the rows ahead of a row are described by ten
counts.  Lists are summed up per prediction first; slices of the prediction
scale then spread a very long list over many tasks, as time slices do for
statistics of the past.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.past import time_slices
from cinestat.schema import STAR_VALUES

TOP = 10


def list_quality(rows: DataFrame, slices: int = 64) -> DataFrame:
    """user_id, scored, pairs, wrong, tied and gain per user.

    ``rows`` (user_id, rank, rating, prediction) are lists with the best
    prediction first.  ``pairs`` have different ratings; a pair is wrong if
    the lower rating has the higher prediction, and tied if the predictions
    are equal.  ``gain`` is the discounted sum of the first ten ratings,
    divided by the same sum for the best possible order.
    """
    stars = range(len(STAR_VALUES))
    counts = {f"n{v}": F.count(F.when(F.col("rating") == STAR_VALUES[v], 1)) for v in stars}
    groups = time_slices(rows.groupBy("user_id", "prediction").agg(*[c.alias(name) for name, c in counts.items()]), "prediction", slices)
    inside = Window.partitionBy("user_id", "slice").orderBy("prediction").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = groups.groupBy("user_id", "slice").agg(*[F.sum(n).alias(n) for n in counts])
    sums = sums.select("user_id", "slice", *[F.coalesce(F.sum(n).over(ahead), F.lit(0)).alias(f"ahead_{n}") for n in counts])
    lower = groups.select("*", *[F.coalesce(F.sum(n).over(inside), F.lit(0)).alias(f"lower_{n}") for n in counts]).join(sums, ["user_id", "slice"])

    def total(parts) -> Column:
        return sum(parts, F.lit(0))

    # Rows with a lower prediction but a better rating are in the wrong order.
    wrong = total(F.col(f"n{v}") * total(F.col(f"lower_n{w}") + F.col(f"ahead_n{w}") for w in stars if w > v) for v in stars)
    tied = total(F.col(f"n{v}") * F.col(f"n{w}") for v in stars for w in stars if v < w)
    users = lower.groupBy("user_id").agg(F.sum(wrong).alias("wrong"), F.sum(tied).alias("tied"), *[F.sum(n).alias(n) for n in counts])

    def at_best(place: int) -> Column:
        """The rating at a place of the best order; 0 beyond the list's end."""
        value = F.lit(0.0)
        for v in stars:  # the last condition that is added is tried first
            value = F.when(total(F.col(f"n{w}") for w in stars if w >= v) >= place, STAR_VALUES[v]).otherwise(value)
        return value

    best = total(at_best(i) / math.log2(i + 1) for i in range(1, TOP + 1))
    top = rows.where(F.col("rank") <= TOP).groupBy("user_id").agg(F.sum(F.col("rating") / F.log2(F.col("rank") + 1)).alias("own"))
    return users.join(top, "user_id").select(
        "user_id",
        total(F.col(n) for n in counts).alias("scored"),
        total(F.col(f"n{v}") * F.col(f"n{w}") for v in stars for w in stars if v < w).alias("pairs"),
        "wrong",
        "tied",
        F.least(F.col("own") / best, F.lit(1.0)).alias("gain"),
    )
