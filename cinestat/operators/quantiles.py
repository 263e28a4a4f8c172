"""Exact quantiles (linear interpolation between order statistics) without
holding a column in one task.

Each needed order statistic (rank r among the n non-null values) is found
by narrowing a value bracket [a, b] that is known to hold it:

1. inside the bracket, ``percentile_approx`` (a mergeable sketch whose rank
   error is at most m / accuracy for m values) proposes a narrower bracket
   around rank r;
2. one aggregation counts the values below and up to the proposed bounds,
   which proves (or refutes) that rank r lies inside; a refuted proposal is
   retried wider;
3. once a bracket holds at most ``max_collect`` values, or collapses to one
   value, those few values are read and rank r is picked exactly.

The first proposal is made in the same pass that counts the values and
finds their extremes.  Every step is one aggregation over the table for all
columns and ranks together, each narrowing divides the bracket by about accuracy / 4, so even
10^12 values settle in three rounds, and at most ``max_collect`` values per
rank ever reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
MAX_COLLECT = 2_000


@dataclass
class _Target:
    column: str
    rank: int
    lo: float
    hi: float
    below: int  # values < lo
    inside: int  # values in [lo, hi]
    slack: float = 2.0
    value: float | None = None


def _ranks(n: int, probs) -> dict:
    out = {}
    for p in probs:
        h = (n - 1) * p
        lo = int(math.floor(h))
        out[p] = (lo, min(lo + 1, n - 1), h - lo)
    return out


def exact_quantiles(df: DataFrame, columns, probs, accuracy: int = ACCURACY, max_collect: int = MAX_COLLECT) -> dict:
    """{column: [quantile per prob]} over non-null values; None for a column
    without values."""
    return exact_quantiles_with(df, columns, probs, [], accuracy, max_collect)[0]


def exact_quantiles_with(df: DataFrame, columns, probs, extra, accuracy: int = ACCURACY, max_collect: int = MAX_COLLECT):
    """``exact_quantiles`` plus the row of the aliased aggregations ``extra``,
    computed in the search's first pass."""
    cols = list(columns)
    xs = {c: F.col(c).cast("double") for c in cols}
    # The first proposals need only the probabilities, so the sketch runs
    # in the same pass as the counts and extremes.
    d0 = 2.0 / accuracy
    first = sorted({min(1.0, max(0.0, p + s * d0)) for p in probs for s in (-1, 1)})
    head = df.agg(
        *[F.count(xs[c]).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[F.min(xs[c]).alias(f"lo_{i}") for i, c in enumerate(cols)],
        *[F.max(xs[c]).alias(f"hi_{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(xs[c], first, accuracy).alias(f"q_{i}") for i, c in enumerate(cols)],
        *extra,
    ).first()
    targets: dict = {}
    plan: dict = {}
    proposed: dict = {}
    for i, c in enumerate(cols):
        n = int(head[f"n_{i}"])
        if n == 0:
            plan[c] = None
            continue
        plan[c] = _ranks(n, probs)
        sketch = dict(zip(first, head[f"q_{i}"]))
        for p, (lo_r, hi_r, _) in plan[c].items():
            bracket = (sketch[min(1.0, max(0.0, p - d0))], sketch[min(1.0, max(0.0, p + d0))])
            for r in (lo_r, hi_r):
                if (c, r) not in targets:
                    targets[(c, r)] = _Target(c, r, head[f"lo_{i}"], head[f"hi_{i}"], 0, n)
                    proposed[(c, r)] = bracket
    open_ = [t for key, t in targets.items() if t.lo != t.hi]
    if open_:
        _prove(df, xs, open_, [proposed[(t.column, t.rank)] for t in open_])

    while True:
        open_ = [t for t in targets.values() if t.value is None]
        for t in open_:
            if t.lo == t.hi:
                t.value = t.lo
        small = [t for t in open_ if t.value is None and t.inside <= max_collect]
        if small:
            _resolve_small(df, xs, small)
        wide = [t for t in targets.values() if t.value is None]
        if not wide:
            break
        _narrow(df, xs, wide, accuracy)

    out = {}
    for c in cols:
        if plan[c] is None:
            out[c] = [None] * len(probs)
            continue
        vals = []
        for p in probs:
            lo_r, hi_r, frac = plan[c][p]
            a, b = targets[(c, lo_r)].value, targets[(c, hi_r)].value
            vals.append(a if frac == 0 else a + frac * (b - a))
        out[c] = vals
    return out, head


def _in(x, t: _Target):
    return (x >= F.lit(t.lo)) & (x <= F.lit(t.hi))


def _resolve_small(df: DataFrame, xs: dict, small: list) -> None:
    """Read the few values of every small bracket in one scan and pick the
    ranks.  Each row carries one membership flag per bracket, so brackets
    that overlap (neighbouring ranks of a column) share the row."""
    columns = sorted({t.column for t in small})
    flags = [_in(xs[t.column], t).alias(f"m{k}") for k, t in enumerate(small)]
    keep = None
    for t in small:
        keep = _in(xs[t.column], t) if keep is None else keep | _in(xs[t.column], t)
    rows = df.where(keep).select(*[xs[c].alias(f"v_{c}") for c in columns], *flags).collect()
    for k, t in enumerate(small):
        got = sorted(r[f"v_{t.column}"] for r in rows if r[f"m{k}"])
        t.value = got[t.rank - t.below]


def _narrow(df: DataFrame, xs: dict, wide: list, accuracy: int) -> None:
    """Propose narrower brackets with the sketch, then prove them.

    Targets sharing a bracket (all ranks of a column in the first round)
    share one sketch with several probabilities."""
    groups: dict = {}
    for t in wide:
        groups.setdefault((t.column, t.lo, t.hi), []).append(t)
    proposals = []
    where: dict = {}
    for g, ((column, lo, hi), members) in enumerate(groups.items()):
        x = xs[column]
        qs = []
        for t in members:
            pos = (t.rank - t.below + 0.5) / t.inside
            d = t.slack / accuracy
            where[id(t)] = (g, len(qs))
            qs += [max(0.0, pos - d), min(1.0, pos + d)]
        inside = (x >= F.lit(lo)) & (x <= F.lit(hi))
        proposals.append(F.percentile_approx(F.when(inside, x), qs, accuracy).alias(f"p{g}"))
    row = df.agg(*proposals).first()
    bounds = []
    for t in wide:
        g, i = where[id(t)]
        bounds.append((row[f"p{g}"][i], row[f"p{g}"][i + 1]))
    _prove(df, xs, wide, bounds)


def _prove(df: DataFrame, xs: dict, targets: list, bounds: list) -> None:
    """Count the values below and up to both ends of each proposed bracket in one pass.

    A rank that falls in the values equal to an end is settled.  One strictly
    between the ends makes the inside the new bracket, so every bracket loses
    its end values, however often they occur.  A refuted proposal leaves the
    part of the old bracket on the rank's side, and the next one is wider."""
    counts = []
    for k, (t, (lo, hi)) in enumerate(zip(targets, bounds)):
        x = xs[t.column]
        for name, test in (("bl", x < F.lit(lo)), ("ul", x <= F.lit(lo)), ("bh", x < F.lit(hi)), ("uh", x <= F.lit(hi))):
            counts.append(F.count(F.when(test, 1)).alias(f"{name}{k}"))
    row = df.agg(*counts).first()
    for k, (t, (lo, hi)) in enumerate(zip(targets, bounds)):
        below_lo, upto_lo, below_hi, upto_hi = (int(row[f"{name}{k}"]) for name in ("bl", "ul", "bh", "uh"))
        above = t.below + t.inside
        if below_lo <= t.rank < upto_lo:
            t.value = lo
        elif below_hi <= t.rank < upto_hi:
            t.value = hi
        elif upto_lo <= t.rank < below_hi:
            t.lo, t.hi, t.below, t.inside = math.nextafter(lo, math.inf), math.nextafter(hi, -math.inf), upto_lo, below_hi - upto_lo
        elif t.rank < below_lo:
            t.hi, t.inside, t.slack = math.nextafter(lo, -math.inf), below_lo - t.below, t.slack * 4
        else:
            t.lo, t.below, t.inside, t.slack = math.nextafter(hi, math.inf), upto_hi, above - upto_hi, t.slack * 4
