"""Stratified holdout split with cold-start repair.

Strata are right-closed bins between the distinct 0, 25, 50, 75 and 100 %
quantiles of the rating (linear interpolation); the first bin also holds the
minimum.  From each bin exactly ceil(p * size) rows are drawn: the rows with
the smallest ``md5(seed:event_id)`` (ties by event_id).  The draw therefore
depends only on the seed and the ids, never on partitioning or task order,
and any engine with MD5 can reproduce it.

Finding the k smallest keys of a bin does not sort the bin.  A radix
selection counts rows per hexadecimal prefix of the key, accepts every
bucket below the one holding the k-th key and descends into that single
bucket; each level is one aggregation whose result is bounded by the number
of buckets (at most 65,536 per bin), so only small histograms reach the
driver and two or three levels settle any realistic size.

Cold-start repair then moves every drawn row whose user, or whose movie,
has no undrawn row back to train, testing all candidates against the train
rows before any moves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.operators.quantiles import exact_quantiles
from cinestat.schema import HOLDOUT_SHARE, SPLIT_SEED, as_fraction
from cinestat.session import new_run_dir
from cinestat.sources.artifacts import load_table, save_table

QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
KEY_HEX_DIGITS = 32
MAX_BUCKET_DIGITS = 4  # 16**4 = 65,536 buckets per level and bin
# A small remainder gets about 16 buckets per row, so the next level
# settles it; a large one is split in two levels of equal width.
SMALL_REMAINDER = 4096


def strata_edges(df: DataFrame, label: str = "rating") -> list[float]:
    """Distinct quantile edges of the label, ascending; none without values."""
    return sorted({q for q in exact_quantiles(df, [label], list(QUANTILE_PROBS))[label] if q is not None})


def bin_column(label: str, edges: list[float]) -> Column:
    """Right-closed bin number from 1; the first bin includes the minimum."""
    c = F.col(label)
    if len(edges) <= 2:
        return F.lit(1)
    expr = None
    for i, e in enumerate(edges[1:-1], start=1):
        expr = F.when(c <= e, i) if expr is None else expr.when(c <= e, i)
    return expr.otherwise(len(edges) - 1)


def bin_bounds(edges: list[float]) -> list[tuple[int, float, float]]:
    """(bin, lower, upper) for each bin."""
    if len(edges) == 1:
        return [(1, edges[0], edges[0])]
    return [(i, edges[i - 1], edges[i]) for i in range(1, len(edges))]


def quota(n: int, share: Fraction) -> int:
    """ceil(share * n), exact."""
    return -((-n * share.numerator) // share.denominator)


def draw_key(seed: int, id_col: str = "event_id") -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _bucket_digits(remaining: int) -> int:
    digits = math.log(max(remaining, 2), 16)
    if remaining <= SMALL_REMAINDER:
        return math.ceil(digits) + 1
    return math.ceil(digits / 2)


@dataclass
class _BinState:
    need: int
    prefix: str = ""
    remaining: int = 0
    ties: list = field(default_factory=list)
    done: bool = False


def select_smallest(df: DataFrame, bin_col: str, key_col: str, id_col: str, sizes: dict, quotas: dict) -> Column:
    """Boolean column: the row is among the ``quotas[b]`` smallest
    ``(key, id)`` of its bin.  ``df`` should be materialised: each level of
    the radix selection scans it once."""
    state = {b: _BinState(need=quotas[b], remaining=sizes[b]) for b in sizes}
    for b, s in state.items():
        if s.need <= 0 or s.need >= s.remaining:
            s.done = True
    key, bin_ = F.col(key_col), F.col(bin_col)
    while True:
        active = {b: s for b, s in state.items() if not s.done}
        if not active:
            break
        filt, bucket = None, None
        for b, s in active.items():
            left = KEY_HEX_DIGITS - len(s.prefix)
            w = max(1, min(MAX_BUCKET_DIGITS, left, _bucket_digits(s.remaining)))
            cond = (bin_ == b) & key.startswith(s.prefix) if s.prefix else (bin_ == b)
            piece = F.substring(key, len(s.prefix) + 1, w)
            filt = cond if filt is None else filt | cond
            bucket = F.when(bin_ == b, piece) if bucket is None else bucket.when(bin_ == b, piece)
        rows = df.where(filt).groupBy(bin_.alias("b"), bucket.alias("bucket")).count().collect()
        per_bin: dict = {}
        for r in rows:
            per_bin.setdefault(r["b"], []).append((r["bucket"], r["count"]))
        for b, s in active.items():
            before = 0
            for bucket_value, count in sorted(per_bin.get(b, [])):
                if before + count >= s.need:
                    s.need -= before
                    s.prefix += bucket_value
                    s.remaining = count
                    break
                before += count
            if s.need == s.remaining:
                s.done = True
            elif len(s.prefix) >= KEY_HEX_DIGITS:
                # Identical keys (an MD5 collision): order the few rows by id.
                ids = sorted(
                    r[0] for r in df.where((bin_ == b) & (key == s.prefix)).select(id_col).collect()
                )
                s.ties = ids[: s.need]
                s.done = True
    out = None
    for b, s in state.items():
        if s.need <= 0:
            cond = F.lit(False)
        elif s.need >= s.remaining and not s.prefix:
            cond = F.lit(True)
        elif s.ties:
            cond = (key < s.prefix) | ((key == s.prefix) & F.col(id_col).isin(s.ties))
        else:
            cond = (key < s.prefix) | key.startswith(s.prefix)
        out = F.when(bin_ == b, cond) if out is None else out.when(bin_ == b, cond)
    return out.otherwise(F.lit(False)) if out is not None else F.lit(False)


@dataclass
class StratifiedDraw:
    """Rows with ``bin`` and ``drawn`` columns, plus the per-bin table."""

    rows: DataFrame
    bins: DataFrame
    edges: list


def stratified_draw(df: DataFrame, label: str = "rating", share=HOLDOUT_SHARE, seed: int = SPLIT_SEED, id_col: str = "event_id") -> StratifiedDraw:
    """Draw ceil(share * n) rows per quantile bin of ``label``.

    ``df`` must hold one row per ``id_col`` and should be materialised
    (checkpointed); it is scanned a few times for the edges and bin sizes
    and once per radix level.
    """
    share = as_fraction(share)
    spark = df.sparkSession
    edges = strata_edges(df, label)
    keyed = df.withColumn("bin", bin_column(label, edges)).withColumn("draw_key", draw_key(seed, id_col))
    sizes = {r["bin"]: r["count"] for r in keyed.groupBy("bin").count().collect()}
    quotas = {b: quota(n, share) for b, n in sizes.items()}
    drawn = select_smallest(keyed, "bin", "draw_key", id_col, sizes, quotas)
    rows = keyed.withColumn("drawn", drawn).drop("draw_key")
    bins = spark.createDataFrame(
        [(b, lo, hi, sizes.get(b, 0), quotas.get(b, 0)) for b, lo, hi in bin_bounds(edges)],
        "bin int, lower double, upper double, n bigint, drawn bigint",
    )
    return StratifiedDraw(rows=rows, bins=bins, edges=edges)


def _written_keys(rows: DataFrame, key: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, f"known-{key}")
    save_table(rows.select(key).distinct(), path)
    return load_table(rows.sparkSession, path)


def cold_start_flags(rows: DataFrame) -> DataFrame:
    """One row per drawn candidate: event_id, user_known, movie_known, kept.

    A candidate is kept in the holdout when its user and, separately, its
    movie occur among the rows that were not drawn.  The known-key sets (one
    row per key) are written first: Spark splits a hot key's candidates only
    in a join whose sides are both freshly shuffled.
    """
    train = rows.where(~F.col("drawn"))
    users, movies = (_written_keys(train, key).withColumn(name, F.lit(True)) for key, name in (("user_id", "user_known"), ("movie_id", "movie_known")))
    cand = rows.where(F.col("drawn")).join(users, "user_id", "left").join(movies, "movie_id", "left")
    return (
        cand.withColumn("user_known", F.coalesce("user_known", F.lit(False)))
        .withColumn("movie_known", F.coalesce("movie_known", F.lit(False)))
        .withColumn("kept", F.col("user_known") & F.col("movie_known"))
    )


def assign_split(rows: DataFrame) -> DataFrame:
    """All rows with ``split`` = 'holdout' for kept candidates, else 'train'.

    Non-candidates pass through untouched; only candidates are joined, so
    the bulk of the table is never shuffled for the repair.
    """
    flagged = cold_start_flags(rows)
    base_cols = list(rows.columns)
    unknown = F.lit(None).cast("boolean")
    train = rows.where(~F.col("drawn")).select(
        *base_cols, unknown.alias("user_known"), unknown.alias("movie_known"), F.lit(False).alias("kept")
    )
    cand = flagged.select(*base_cols, "user_known", "movie_known", "kept")
    both = train.unionByName(cand)
    return both.withColumn("split", F.when(F.col("kept"), F.lit("holdout")).otherwise(F.lit("train")))


def strata_report(split_rows: DataFrame, bins: DataFrame) -> DataFrame:
    """stratum, lower, upper, rows, candidates, holdout per bin."""
    holdout = split_rows.where(F.col("split") == "holdout").groupBy("bin").agg(F.count(F.lit(1)).alias("holdout"))
    return (
        bins.join(F.broadcast(holdout), "bin", "left")
        .select(
            F.col("bin").cast("int").alias("stratum"),
            "lower",
            "upper",
            F.col("n").alias("rows"),
            F.col("drawn").alias("candidates"),
            F.coalesce("holdout", F.lit(0)).cast("bigint").alias("holdout"),
        )
    )


def mark_latest(rows: DataFrame, share=HOLDOUT_SHARE, time: str = "ts", id_col: str = "event_id") -> DataFrame:
    """``rows`` with ``latest``: true for the last ceil(share * n) rows in order of (time, id).

    The radix selection finds the border, so no task sorts the table.
    ``rows`` should be written before, as they are scanned once per level.
    """
    n = rows.count()
    # Sixteen hexadecimal digits per number, in the order of the numbers.
    digits = [F.lpad(F.hex(F.col(c).bitwiseXOR(F.lit(-(2**63)))), 16, "0") for c in (time, id_col)]
    placed = rows.withColumns({"bin": F.lit(1), "place": F.concat(*digits)})
    earlier = select_smallest(placed, "bin", "place", id_col, {1: n}, {1: n - quota(n, as_fraction(share))})
    return placed.withColumn("latest", ~earlier).drop("bin", "place")


def draw_share(rows: DataFrame, share=HOLDOUT_SHARE, seed: int = SPLIT_SEED, id_col: str = "event_id") -> DataFrame:
    """``rows`` with ``drawn``: true for ceil(share * n) rows at random, the same ones in every run.

    ``rows`` should be written before, as they are scanned once per level.
    """
    n = rows.count()
    keyed = rows.withColumns({"bin": F.lit(1), "draw_key": draw_key(seed, id_col)})
    drawn = select_smallest(keyed, "bin", "draw_key", id_col, {1: n}, {1: quota(n, as_fraction(share))})
    return keyed.withColumn("drawn", drawn).drop("bin", "draw_key")
