"""Per-user ranked recommendation lists.

A window partitioned by user would put all rows of one very active user in
a single task.  Instead the rows are sorted globally by (user, order keys)
with range partitioning, which splits a hot user across several tasks;
each row's position comes from ``monotonically_increasing_id`` (increasing
in sort order), and a small table of (user, partition) counts supplies the
offset of each partition within its user.  Ranks are exact and gap-free.
The stamped rows are checkpointed to the session's checkpoint folder before
they are used twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.session import checkpointed

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1.. within each ``group`` value following ``order``
    (which must break all ties)."""
    ordered = df.orderBy(F.col(group), *order)
    # The stamped rows are read twice (partition spans and the join back);
    # checkpointing fixes their positions once, whatever a re-execution or
    # a different partition coalescing would do.
    pos = checkpointed(
        ordered.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
            "_part", F.shiftright(F.col("_pos"), _POSITION_BITS)
        )
    )
    spans = pos.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = pos.join(spans.select(group, "_part", "_first", "_offset"), [group, "_part"], "inner")
    ranked = joined.withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("int"))
    return ranked.drop("_pos", "_part", "_first", "_offset")


def recommendation_order() -> list[Column]:
    """Highest prediction first, NULL predictions last, then smaller movie
    and smaller event."""
    return [F.col("prediction").desc_nulls_last(), F.col("movie_id").asc(), F.col("event_id").asc()]


def rank_recommendations(scored: DataFrame, k: int | None = None) -> DataFrame:
    """user_id, rank, event_id, movie_id, title, prediction for every row of
    ``scored`` (holdout rows with a title column)."""
    ranked = rank_within(
        scored.select("user_id", "event_id", "movie_id", "title", "prediction"),
        "user_id",
        recommendation_order(),
    )
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "event_id", "movie_id", "title", "prediction")


def recommend_for_user(scored: DataFrame, user_id: int) -> DataFrame:
    """One user's list, identical to that user's rows of the full ranking."""
    mine = scored.where(F.col("user_id") == F.lit(user_id))
    return rank_recommendations(mine).select("rank", "event_id", "movie_id", "title", "prediction")
