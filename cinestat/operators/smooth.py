"""Smoothed trend with a 95 % band: a penalised cubic regression spline.

The points are one per entity (movie or user): x = its rating count,
y = its mean rating.  Counts are long-tailed, so the spline runs on log x: one
very popular movie then leaves the shape among the others to the others.  log x
is scaled to [0, 1] and expanded into a truncated
power basis 1, u, u^2, u^3, (u - k_j)^3_+ with knots at quantiles of x; the
jump coefficients carry a ridge penalty whose weight is chosen by
generalised cross-validation (Ruppert, Wand and Carroll, "Semiparametric
Regression", 2003).

Spark builds the basis columns and one pass summarises them (count, means,
centred cross products); the penalised solves for every candidate weight
and the GCV score use only that model-sized summary.  The curve and band
are then evaluated either at every point (``trend_points``: native column
expressions over the basis, one output row per entity) or on a grid of 80
x values (``trend``, for drawing the curve).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.linear import compute_moments

GRID_POINTS = 80
KNOTS = 10
Z_975 = 1.959963984540054  # two-sided 95 % normal quantile
LAMBDAS = np.logspace(-9, 3, 49)

TREND_DDL = (
    "point int, x double, fit double, se double, lower double, upper double, "
    "points bigint, knots int, edf double, lambda double"
)


def _basis_numpy(u: np.ndarray, knots) -> np.ndarray:
    cols = [np.ones_like(u), u, u**2, u**3] + [np.clip(u - k, 0, None) ** 3 for k in knots]
    return np.column_stack(cols)


def _basis_columns(u, knots):
    cols = [u, u * u, u * u * u]
    for k in knots:
        d = F.greatest(u - F.lit(float(k)), F.lit(0.0))
        cols.append(d * d * d)
    return cols


def penalised_fit(ztz: np.ndarray, zty: np.ndarray, yty: float, n: int, penalty: np.ndarray):
    """Best GCV weight: (lambda, beta, edf, rss, inverse)."""
    best = None
    scale = np.trace(ztz) / max(len(zty), 1)
    for lam in LAMBDAS * scale:
        a = ztz + lam * penalty
        try:
            inv = np.linalg.inv(a)
        except np.linalg.LinAlgError:
            continue
        beta = inv @ zty
        rss = max(yty - 2 * beta @ zty + beta @ ztz @ beta, 0.0)
        edf = float(np.trace(inv @ ztz))
        if n - edf <= 0:
            continue
        gcv = n * rss / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, lam, beta, edf, rss, inv)
    if best is None:
        raise ValueError("no penalised fit could be computed")
    _, lam, beta, edf, rss, inv = best
    return lam, beta, edf, rss, inv


@dataclass
class TrendModel:
    lo: float
    hi: float
    knots: list
    lam: float
    beta: np.ndarray
    edf: float
    rss: float
    inverse: np.ndarray
    n: int

    def basis_columns(self, x):
        """Intercept and basis of column ``x`` as Spark expressions."""
        u = (F.log(x) - F.lit(float(self.lo))) / F.lit(float((self.hi - self.lo) or 1.0))
        return [F.lit(1.0)] + _basis_columns(u, self.knots)

    def sigma2(self) -> float:
        return self.rss / (self.n - self.edf) if self.n > self.edf else float("nan")

    def curve(self, x: np.ndarray):
        gz = _basis_numpy((np.log(x) - self.lo) / ((self.hi - self.lo) or 1.0), self.knots)
        fit = gz @ self.beta
        se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", gz, self.inverse, gz) * self.sigma2(), 0.0))
        return fit, se


def fit_trend(points: DataFrame, x: str = "n", y: str = "mean", knots: int = KNOTS):
    """Penalised spline of y on log x (x > 0) over one point per row of ``points``."""
    pts = points.select(F.log(F.col(x).cast("double")).alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    probs = [(i + 1) / (knots + 1) for i in range(knots)]
    head = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.percentile_approx("x", probs, 10_000).alias("q"),
    ).first()
    n, lo, hi = int(head["n"]), head["lo"], head["hi"]
    if n == 0:
        return None
    span = (hi - lo) or 1.0
    inner = sorted({(q - lo) / span for q in (head["q"] or []) if lo < q < hi})
    u = (F.col("x") - F.lit(lo)) / F.lit(span)
    basis = _basis_columns(u, inner)
    names = [f"b{i}" for i in range(len(basis))]
    design = pts.select(*[c.alias(nm) for c, nm in zip(basis, names)], F.col("y"))
    m = compute_moments(design, names, "y")
    p = len(names)
    mean_b, mean_y = m.means[:p], m.means[p]
    cbb, cby, cyy = m.cross[:p, :p], m.cross[:p, p], m.cross[p, p]
    ztz = np.zeros((p + 1, p + 1))
    ztz[0, 0] = n
    ztz[0, 1:] = ztz[1:, 0] = n * mean_b
    ztz[1:, 1:] = cbb + n * np.outer(mean_b, mean_b)
    zty = np.concatenate([[n * mean_y], cby + n * mean_b * mean_y])
    yty = cyy + n * mean_y * mean_y
    penalty = np.diag([0.0] * 4 + [1.0] * len(inner))
    lam, beta, edf, rss, inv = penalised_fit(ztz, zty, yty, n, penalty)
    return TrendModel(lo, hi, inner, float(lam), beta, edf, float(rss), inv, n)


def trend(spark: SparkSession, points: DataFrame, x: str = "n", y: str = "mean", grid: int = GRID_POINTS, knots: int = KNOTS) -> DataFrame:
    """Smoothed y against x with a 95 % band on ``grid`` points."""
    model = fit_trend(points, x, y, knots)
    if model is None:
        return spark.createDataFrame([], TREND_DDL)
    gx = np.exp(np.linspace(model.lo, model.hi, grid))
    fit, se = model.curve(gx)
    rows = [
        (i + 1, float(gx[i]), float(fit[i]), float(se[i]), float(fit[i] - Z_975 * se[i]), float(fit[i] + Z_975 * se[i]),
         model.n, len(model.knots), float(model.edf), model.lam)
        for i in range(grid)
    ]
    return spark.createDataFrame(rows, TREND_DDL)


def trend_points(points: DataFrame, key: str, x: str = "n", y: str = "mean", knots: int = KNOTS) -> DataFrame:
    """The smoothed trend with its 95 % band at every point.

    key, x, y, fit, se, lower, upper, edf, lambda: one row per row of
    ``points`` with non-NULL x and y.  The spline is fitted from one
    distributed summary; fit and se = sqrt(sigma^2 g' A^-1 g) are column
    expressions over the point's basis g, so the points never leave the
    executors.
    """
    model = fit_trend(points, x, y, knots)
    ddl = f"{key} {points.schema[key].dataType.simpleString()}, x double, y double, fit double, se double, " \
        "lower double, upper double, edf double, lambda double"
    if model is None:
        return points.sparkSession.createDataFrame([], ddl)
    pts = points.select(key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    g = model.basis_columns(F.col("x"))
    fit = None
    for coef, col in zip(model.beta, g):
        term = F.lit(float(coef)) * col
        fit = term if fit is None else fit + term
    quad = None
    for i, gi in enumerate(g):
        inner = None
        for j, gj in enumerate(g):
            t = F.lit(float(model.inverse[i, j])) * gj
            inner = t if inner is None else inner + t
        term = gi * inner
        quad = term if quad is None else quad + term
    se = F.sqrt(F.greatest(quad * F.lit(model.sigma2()), F.lit(0.0)))
    out = pts.select(key, "x", "y", fit.alias("fit"), se.alias("se"))
    return out.select(
        key,
        "x",
        "y",
        "fit",
        "se",
        (F.col("fit") - F.lit(Z_975) * F.col("se")).alias("lower"),
        (F.col("fit") + F.lit(Z_975) * F.col("se")).alias("upper"),
        F.lit(float(model.edf)).alias("edf"),
        F.lit(float(model.lam)).alias("lambda"),
    )
