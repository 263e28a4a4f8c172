"""Numeric column expressions: star scale, clipping, rounding and errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinestat.schema import STAR_MAX, STAR_MIN, STAR_VALUES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_star(c) -> Column:
    """True when the value is one of 0.5, 1, ..., 5."""
    return _col(c).isin(STAR_VALUES)


def clip(c, lo: float = STAR_MIN, hi: float = STAR_MAX) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` alone
    would skip the NULL and return a bound)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.greatest(F.least(x, F.lit(hi)), F.lit(lo)))


def round_half_star(c) -> Column:
    """Nearest multiple of 0.5, exact halves to the even multiple."""
    return F.bround(_col(c) * 2, 0) / 2


def standard_error(sd, n) -> Column:
    return _col(sd) / F.sqrt(_col(n))


def sd_from_sums(n, total, total_sq) -> Column:
    """Sample deviation (divisor n - 1) from count, sum and sum of squares;
    NULL for fewer than two values.  Sums of half stars are exact in
    doubles, and ``n * q - s * s`` is then exact too while it stays below
    2^53, so equal values give exactly 0."""
    n_, s, q = _col(n).cast("double"), _col(total), _col(total_sq)
    var = (n_ * q - s * s) / (n_ * (n_ - 1))
    return F.when(n_ > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
