"""Gaussian kernel density of half-star values on a fixed grid.

The values (ratings, or predictions rounded to half stars) take at most a
few distinct values, so Spark first counts rows per value; only that
histogram reaches the driver, where the bandwidth is derived exactly.  The
grid is a ``spark.range`` of points and each density is a native column
expression summing one kernel term per distinct value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.numeric import clip, round_half_star

GRID_POINTS = 512
CUT = 3.0


def value_histogram(df: DataFrame, column: str) -> list[tuple[float, int]]:
    """(half-star value, rows), ascending: at most ten values on the star scale."""
    stars = round_half_star(clip(F.col(column)))
    rows = df.where(F.col(column).isNotNull()).groupBy(stars.alias("value")).agg(F.count("*")).collect()
    return sorted((float(value), int(n)) for value, n in rows)


def _quantile_from_histogram(values: list[tuple[float, int]], prob: float) -> float:
    """Type-7 quantile (linear interpolation) from sorted (value, count)."""
    n = sum(c for _, c in values)
    h = (n - 1) * prob
    lo = math.floor(h)
    frac = h - lo

    def order_stat(i: int) -> float:
        seen = 0
        for v, c in values:
            seen += c
            if i < seen:
                return v
        return values[-1][0]

    a = order_stat(lo)
    if frac == 0:
        return a
    b = order_stat(min(lo + 1, n - 1))
    return a + frac * (b - a)


def bandwidth(hist: list[tuple[float, int]]) -> float:
    """0.9 min(sd, IQR / 1.34) n^(-1/5), sd when the IQR is 0."""
    n = sum(c for _, c in hist)
    mean = sum(v * c for v, c in hist) / n
    var = sum(c * (v - mean) ** 2 for v, c in hist) / (n - 1) if n > 1 else 0.0
    sd = math.sqrt(var)
    iqr = _quantile_from_histogram(hist, 0.75) - _quantile_from_histogram(hist, 0.25)
    lo = min(sd, iqr / 1.34)
    if not lo:
        lo = sd or abs(hist[0][0]) or 1.0
    return 0.9 * lo * n ** (-0.2)


def density_grid(spark: SparkSession, hist: list[tuple[float, int]], points: int = GRID_POINTS) -> DataFrame:
    """point (1..points), x, density, bandwidth for one series."""
    if not hist:
        return spark.createDataFrame([], "point int, x double, density double, bandwidth double")
    h = bandwidth(hist)
    n = sum(c for _, c in hist)
    lo = hist[0][0] - CUT * h
    hi = hist[-1][0] + CUT * h
    step = (hi - lo) / (points - 1)
    grid = spark.range(points, numPartitions=1).select(
        (F.col("id") + 1).cast("int").alias("point"),
        (F.lit(lo) + F.col("id") * F.lit(step)).alias("x"),
    )
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    total = None
    for v, c in hist:
        z = (F.col("x") - F.lit(v)) / F.lit(h)
        term = F.lit(float(c)) * F.exp(-0.5 * z * z)
        total = term if total is None else total + term
    return grid.select("point", "x", (total * F.lit(norm)).alias("density"), F.lit(h).alias("bandwidth"))
