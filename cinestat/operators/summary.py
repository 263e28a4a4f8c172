"""Per-column summaries: minimum, quartiles, mean, maximum and NULL count,
one row per column.

The exact form uses linear interpolation between order statistics found by
a distributed bracket search (see ``quantiles``); the approximate form uses
``percentile_approx`` alone, a mergeable sketch with a rank error of at
most n / accuracy, in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.operators.quantiles import exact_quantiles_with

QUARTILES = [0.25, 0.5, 0.75]
# Rank error of the approximate quartiles is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000

SUMMARY_DDL = "column string, min double, q1 double, median double, q3 double, mean double, max double, nulls bigint"


def column_summary(df: DataFrame, columns, exact: bool = True, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per column with min, q1, median, q3, mean, max and nulls."""
    if exact:
        return _exact_summary(df, list(columns))
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        q = F.percentile_approx(x, QUARTILES, accuracy)
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.min(x).alias("min"),
                q.alias("q"),
                F.avg(x).alias("mean"),
                F.max(x).alias("max"),
                F.count(F.when(x.isNull(), 1)).alias("nulls"),
            ).alias(f"s{i}")
        )
    wide = df.agg(*aggs)
    rows = wide.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(columns))])).alias("s"))
    return rows.select(
        F.col("s.column").alias("column"),
        F.col("s.min").alias("min"),
        F.get(F.col("s.q"), 0).cast("double").alias("q1"),
        F.get(F.col("s.q"), 1).cast("double").alias("median"),
        F.get(F.col("s.q"), 2).cast("double").alias("q3"),
        F.col("s.mean").alias("mean"),
        F.col("s.max").alias("max"),
        F.col("s.nulls").cast("bigint").alias("nulls"),
    )


def _exact_summary(df: DataFrame, columns: list) -> DataFrame:
    """The exact summary: mean and NULL count ride in the quantile search's
    first pass (which also finds each column's extremes), and the few
    result rows are built from those values."""
    extra = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        extra += [F.avg(x).alias(f"mean_{i}"), F.count(F.when(x.isNull(), 1)).alias(f"nulls_{i}")]
    qs, head = exact_quantiles_with(df, columns, QUARTILES, extra)
    rows = [
        (c, head[f"lo_{i}"], *qs[c], head[f"mean_{i}"], head[f"hi_{i}"], int(head[f"nulls_{i}"]))
        for i, c in enumerate(columns)
    ]
    return df.sparkSession.createDataFrame(rows, SUMMARY_DDL)
