"""Mix text sources to target weights with exact word budgets.

Sources share a total number of words by weight; a source repeats its texts
for at most ``max_epochs`` passes, and what it cannot fill is shared among
the others.  Texts get a hash-random key; all texts are range-sorted by
(source, key), distributed running sums of their word counts give each
text's place in its source, and the last pass stops at the exact budget.  A
source with most of the rows is spread over many sort ranges like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.common import saved, unused_name


def running_sums(df: DataFrame, order: Sequence[str], value: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over all rows ahead in ``order``.

    Rows are dealt into sorted ranges and summed inside each range; the
    ranges' totals (one row per range) then shift each range's sums.
    """
    ranged = saved(df.repartitionByRange(*order).withColumn("range_", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("range_").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("range_").agg(F.sum(value).alias("in_range_")).select(
        "range_", F.coalesce(F.sum("in_range_").over(ahead), F.lit(0)).alias("shift_")
    )
    summed = ranged.withColumn("before", F.sum(value).over(inside) - F.col(value))
    return summed.join(shifts, "range_").withColumn("before", F.col("before") + F.col("shift_")).drop("range_", "shift_")


def source_targets(totals: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """Word target of every source: columns source, source_size, target.

    ``totals`` has one row per source (source, source_size).  Sources in code
    point order, NULL last, take the weights in turn.  The targets add up to
    the size of all sources; none exceeds ``max_epochs`` times its source.
    """
    ordered = totals.select("source", "source_size", F.col("source").isNull().alias("last_"), F.lit(1).alias("one_"))
    ranked = running_sums(ordered, ["last_", "source"], "one_").select(
        "source",
        "source_size",
        F.get(F.array(*map(F.lit, weights)), (F.col("before") % len(weights)).cast("int")).cast("long").alias("weight_"),
        (F.col("source_size") * max_epochs).alias("most_"),
    )
    ranked = saved(ranked, "source-weights")
    level, last = 0.0, -1.0
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    while level != last:  # each step finds more full sources; the shared level only rises
        full = F.col("most_") <= F.col("weight_") * F.lit(level)
        used, open_weight = ranked.agg(F.sum(F.when(full, F.col("most_"))), F.sum(F.when(~full, F.col("weight_")))).first()
        last, level = level, (total - (used or 0)) / open_weight if open_weight else level
    target = F.least(F.col("most_").cast("double"), F.col("weight_") * F.lit(level))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    doc_id: str = "doc_id",
    source: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with size, source_size, target and taken (words the mix takes).

    ``size`` counts a text's words.  ``taken`` is the size times the full
    passes over the source, plus the text's part in the last pass; the text
    at the budget's end is taken in part.  Identical rows at that end share
    its remainder evenly, rounded down.  Rows with NULL in ``source`` form a
    source of their own; a NULL ``doc_id`` is a value like any other; texts
    without words take part with size 0.  Columns of the input with the names
    of the results are replaced; an empty input gives an empty result.
    """
    given = {c: unused_name(docs, f"{c}_") for c in ("size", "key")}
    sized = docs.withColumns({given["size"]: size, given["key"]: F.xxhash64(F.lit(seed), F.col(doc_id))})
    narrow = sized.select(
        F.col(source).alias("source"), F.col(given["key"]).alias("key"), F.col(doc_id).alias("id"), F.col(given["size"]).alias("size")
    )
    placed = saved(running_sums(narrow, ["source", "key", "id", "size"], "size"), "mix-places")
    starts = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("start_"))
    targets = source_targets(starts.select("source", "source_size"), weights, max_epochs)
    budget = F.floor("target").cast("long")
    plan = (
        targets.alias("t")
        .join(starts.drop("source_size").alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select(
            "t.source",
            "source_size",
            "target",
            "start_",
            F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("passes_"),
            F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest_"),
        )
    )
    # The text at which each source's last pass stops, with its identical rows.
    same = ["source", "key", "id", "size"]
    place = F.col("before") - F.col("start_")
    ends = (
        placed.alias("p")
        .join(plan.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source")))
        .where((place <= F.col("rest_")) & (place + F.col("size") > F.col("rest_")))
        .select("p.source", "key", "id", "size", "start_", "rest_")
    )
    match = [F.col(f"p.{c}").eqNullSafe(F.col(f"e.{c}")) for c in same]
    ends = (
        placed.alias("p")
        .join(ends.alias("e"), match)
        .groupBy(*[f"e.{c}" for c in same])
        .agg(F.floor((F.first("rest_") + F.first("start_") - F.min("before")) / F.count("*")).alias("part_"))
        .select("source", F.struct("key", "id", "size").alias("end_"), "part_")
    )
    plan = saved(
        plan.alias("q")
        .join(ends.alias("e"), F.col("q.source").eqNullSafe(F.col("e.source")), "left")
        .select(F.col("q.source").alias("mix_source_"), "source_size", "target", "passes_", "end_", "part_"),
        "mix-plan",
    )
    row = F.struct(F.col(given["key"]).alias("key"), F.col(doc_id).alias("id"), F.col(given["size"]).alias("size"))
    part = F.when(F.col("m.end_").isNull(), 0).when(row < F.col("m.end_"), F.col(given["size"])).when(row == F.col("m.end_"), F.col("m.part_")).otherwise(0)
    results = ("size", "source_size", "target", "taken")
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c.lower() not in results]
    return (
        sized.alias("d")
        .join(plan.alias("m"), F.col(f"d.`{source}`").eqNullSafe(F.col("m.mix_source_")))
        .select(
            *kept,
            F.col(given["size"]).alias("size"),
            F.col("m.source_size").alias("source_size"),
            F.col("m.target").alias("target"),
            (F.col(given["size"]) * F.col("m.passes_") + part).cast("long").alias("taken"),
        )
    )
