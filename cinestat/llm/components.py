"""Connected components of an edge table by large-star and small-star steps.

(Kiveris et al., 2014.)  Every step is an aggregation and a join, so a node
with very many edges is pre-aggregated and its join can be split by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.common import saved


def _stars(pairs: DataFrame, inner: bool) -> DataFrame:
    """One step over (a, b), a > b: link neighbours to the smallest one of their node."""
    if inner:
        links = pairs.select(F.col("a").alias("node"), F.col("b").alias("other"))
        least = links.groupBy("node").agg(F.min("other").alias("least"))
        moved = links.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        return moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    both = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
    links = pairs.select(both.alias("e")).select("e.*")
    least = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return links.where(F.col("other") > F.col("node")).join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node with an edge; component is its smallest node."""
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    pairs, seen = saved(pairs, "links"), None
    while True:
        n = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if n == seen:
            break
        seen = n
        step = _stars(_stars(pairs, inner=False).where("a > b").distinct(), inner=True)
        pairs = saved(step.where("a > b").distinct(), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
