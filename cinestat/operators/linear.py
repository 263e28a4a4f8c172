"""Least squares from distributed moments, forward selection by AIC, and
coefficient and fit tables.

Spark computes, over the complete rows, the column means and the centred
cross-product matrix C of the features and the label in one pass (each task
summarises its rows, the summaries merge exactly, so large-valued columns
such as years lose no precision).  Every candidate model is then a small
solve on C: beta = C[S,S]^-1 C[S,y] and RSS = C[y,y] - beta . C[S,y].
Forward selection over 17 features therefore scans the data once instead
of fitting up to 105 models on all rows.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.numeric import clip
from cinestat.operators.quantiles import exact_quantiles
from cinestat.schema import STAR_MAX, STAR_MIN

_PARTIAL_DDL = "n bigint, mean array<double>, m2 array<double>"
_PARTIAL_SCHEMA = pa.schema([("n", pa.int64()), ("mean", pa.list_(pa.float64())), ("m2", pa.list_(pa.float64()))])

# A candidate whose variance left after regressing it on the model's terms
# is below this share of its own variance adds no rank and is skipped.
RANK_TOLERANCE = 1e-10


@dataclass
class Moments:
    """Centred cross products of ``columns`` (label last) over n rows."""

    columns: list
    n: int
    means: np.ndarray
    cross: np.ndarray

    def index(self, name: str) -> int:
        return self.columns.index(name)


def complete_rows(df: DataFrame, columns) -> DataFrame:
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def _partition_moments(cols):
    """Per task: count, mean vector and centred cross products of its
    complete rows, accumulated batch by batch with Chan's update."""

    def run(batches):
        p = len(cols)
        n, mean, m2 = 0, np.zeros(p), np.zeros((p, p))
        for batch in batches:
            x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(p)]).astype(float)
            if x.shape[0] == 0:
                continue
            nb = x.shape[0]
            mb = x.mean(axis=0)
            xc = x - mb
            m2b = xc.T @ xc
            n, mean, m2 = _merge(n, mean, m2, nb, mb, m2b)
        yield pa.RecordBatch.from_pydict(
            {"n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()]},
            schema=_PARTIAL_SCHEMA,
        )

    return run


def _merge(na, ma, m2a, nb, mb, m2b):
    """Combine two (count, mean, centred cross products) summaries."""
    if na == 0:
        return nb, mb, m2b
    if nb == 0:
        return na, ma, m2a
    n = na + nb
    delta = mb - ma
    mean = ma + delta * (nb / n)
    m2 = m2a + m2b + np.outer(delta, delta) * (na * nb / n)
    return n, mean, m2


def _merge_frame(p):
    def run(pdf):
        n, mean, m2 = 0, np.zeros(p), np.zeros((p, p))
        for nb, mb, m2b in zip(pdf["n"], pdf["mean"], pdf["m2"]):
            n, mean, m2 = _merge(n, mean, m2, int(nb), np.asarray(mb, float), np.asarray(m2b, float).reshape(p, p))
        import pandas as pd

        return pd.DataFrame({"n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()]})

    return run


# Partial summaries are merged in Spark down to at most this many rows
# before they reach the driver.
MERGE_FANOUT = 64


def compute_moments(df: DataFrame, features, label: str = "rating") -> Moments:
    """Means and centred cross products over rows with every column set.

    One pass: each task summarises its rows with NumPy (count, mean and
    centred cross products, merged batch by batch), the per-task summaries
    are merged in Spark in groups, and at most ``MERGE_FANOUT`` small
    summaries reach the driver.  The merge is exact up to rounding and,
    unlike raw sums of products, keeps full precision for large-valued
    columns such as years.
    """
    cols = list(features) + [label]
    p = len(cols)
    rows = complete_rows(df, cols).select(*[F.col(c).cast("double").alias(c) for c in cols])
    partials = rows.mapInArrow(_partition_moments(cols), _PARTIAL_DDL)
    merged = (
        partials.withColumn("g", F.pmod(F.spark_partition_id(), F.lit(MERGE_FANOUT)))
        .groupBy("g")
        .applyInPandas(_merge_frame(p), _PARTIAL_DDL)
        .collect()
    )
    n, mean, m2 = 0, np.zeros(p), np.zeros((p, p))
    for r in merged:
        n, mean, m2 = _merge(n, mean, m2, int(r["n"]), np.asarray(r["mean"], float), np.asarray(r["m2"], float).reshape(p, p))
    return Moments(columns=cols, n=int(n), means=mean, cross=m2)


@dataclass
class LinearFit:
    """An ordinary least-squares fit with intercept."""

    terms: list
    intercept: float
    coef: np.ndarray
    n: int
    rss: float
    tss: float
    cov_unscaled: np.ndarray = field(repr=False, default=None)
    intercept_var_unscaled: float = float("nan")

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def df(self) -> int:
        return self.n - self.k - 1

    def aic(self) -> float:
        return aic(self.n, self.rss, self.k)

    def prediction(self) -> Column:
        """raw = intercept + sum of coefficient * term; NULL if any term is."""
        expr = F.lit(float(self.intercept))
        for t, b in zip(self.terms, self.coef):
            expr = expr + F.lit(float(b)) * F.col(t).cast("double")
        return expr

    def to_json(self) -> str:
        return json.dumps(
            {
                "terms": self.terms,
                "intercept": self.intercept,
                "coef": [float(b) for b in self.coef],
                "n": self.n,
                "rss": self.rss,
                "tss": self.tss,
                "cov_unscaled": self.cov_unscaled.tolist() if self.cov_unscaled is not None else None,
                "intercept_var_unscaled": self.intercept_var_unscaled,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "LinearFit":
        d = json.loads(text)
        cov = d.get("cov_unscaled")
        return cls(
            terms=d["terms"],
            intercept=d["intercept"],
            coef=np.array(d["coef"], dtype=float),
            n=d["n"],
            rss=d["rss"],
            tss=d["tss"],
            cov_unscaled=np.array(cov, dtype=float) if cov is not None else None,
            intercept_var_unscaled=d.get("intercept_var_unscaled", float("nan")),
        )


def aic(n: int, rss: float, terms: int) -> float:
    """n ln(RSS / n) + 2 (terms + 1)."""
    return n * math.log(rss / n) + 2 * (terms + 1)


def fit_from_moments(m: Moments, terms) -> LinearFit:
    """OLS of the label on ``terms`` with intercept, solved in correlation
    scale for conditioning."""
    y = len(m.columns) - 1
    idx = [m.index(t) for t in terms]
    cxx = m.cross[np.ix_(idx, idx)]
    cxy = m.cross[idx, y]
    scale = np.sqrt(np.where(np.diag(cxx) > 0, np.diag(cxx), 1.0))
    corr = cxx / np.outer(scale, scale)
    inv_corr = np.linalg.inv(corr) if idx else np.zeros((0, 0))
    inv = inv_corr / np.outer(scale, scale)
    beta = inv @ cxy if idx else np.zeros(0)
    rss = float(m.cross[y, y] - beta @ cxy) if idx else float(m.cross[y, y])
    xbar = m.means[idx]
    intercept = float(m.means[y] - beta @ xbar)
    int_var = 1.0 / m.n + float(xbar @ inv @ xbar)
    return LinearFit(
        terms=list(terms),
        intercept=intercept,
        coef=beta,
        n=m.n,
        rss=max(rss, 0.0),
        tss=float(m.cross[y, y]),
        cov_unscaled=inv,
        intercept_var_unscaled=int_var,
    )


def _adds_rank(m: Moments, terms, candidate: str) -> bool:
    j = m.index(candidate)
    own = m.cross[j, j]
    if own <= 0:
        return False
    if not terms:
        return True
    idx = [m.index(t) for t in terms]
    cxx = m.cross[np.ix_(idx, idx)]
    cxj = m.cross[idx, j]
    resid = own - cxj @ np.linalg.lstsq(cxx, cxj, rcond=None)[0]
    return resid > RANK_TOLERANCE * own


def independent_terms(m: Moments, terms) -> list:
    """``terms`` in order without those that are constant or a combination of earlier ones."""
    kept = []
    for term in terms:
        if _adds_rank(m, kept, term):
            kept.append(term)
    return kept


@dataclass
class Selection:
    trace: list  # (step, term, terms, rss, aic)
    fit: LinearFit


def forward_select(m: Moments, base, candidates) -> Selection:
    """Add the candidate with the lowest AIC while it lowers AIC.

    Base terms always stay; base terms and candidates that add no rank are
    skipped; ties go to the earlier candidate in ``candidates`` order."""
    terms = independent_terms(m, base)
    current = fit_from_moments(m, terms)
    trace = [(0, "base", len(terms), current.rss, current.aic())]
    remaining = [c for c in candidates if c not in base]
    step = 0
    while remaining:
        best = None
        for c in remaining:
            if not _adds_rank(m, terms, c):
                continue
            f = fit_from_moments(m, terms + [c])
            if best is None or f.aic() < best[1].aic():
                best = (c, f)
        if best is None or not best[1].aic() < current.aic():
            break
        step += 1
        terms.append(best[0])
        remaining.remove(best[0])
        current = best[1]
        trace.append((step, best[0], len(terms), current.rss, current.aic()))
    return Selection(trace=trace, fit=current)


# ---------------------------------------------------------------------------
# Student's t distribution by integration of its density.

#: Distances from the integral's lower end, closer and closer towards it and
#: doubly exponentially far away from it, and the width that each stands for.
_PLACE = np.arange(-4.5, 4.5, 1 / 64)
_DISTANCE = np.exp(np.pi / 2 * np.sinh(_PLACE))
_WIDTH = _DISTANCE * np.pi / 2 * np.cosh(_PLACE) / 64


def _area_beyond(t: float, df: float) -> float:
    """Integral of (1 + x^2 / df)^(-(df + 1) / 2) over x > t."""
    return float(np.exp(-(df + 1) / 2 * np.log1p((t + _DISTANCE) ** 2 / df)) @ _WIDTH)


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with df degrees of freedom.

    The density's constant cancels in the ratio of the two areas, so no gamma
    function loses digits when df is very large.
    """
    if math.isnan(t) or df <= 0:
        return float("nan")
    return _area_beyond(abs(t), df) / _area_beyond(0.0, df)


def coefficient_rows(fit: LinearFit) -> list:
    """(term, estimate, std_error, t_value, p_value); intercept first."""
    sigma2 = fit.rss / fit.df if fit.df > 0 else float("nan")
    rows = []
    ests = [("intercept", fit.intercept, fit.intercept_var_unscaled)] + [
        (t, float(b), float(fit.cov_unscaled[i, i])) for i, (t, b) in enumerate(zip(fit.terms, fit.coef))
    ]
    for term, est, var in ests:
        se = math.sqrt(sigma2 * var) if sigma2 == sigma2 and var >= 0 else float("nan")
        tv = est / se if se and se == se else float("nan")
        rows.append((term, float(est), se, tv, t_two_sided_p(tv, fit.df)))
    return rows


def coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    return spark.createDataFrame(
        coefficient_rows(fit),
        "term string, estimate double, std_error double, t_value double, p_value double",
    )


def trace_table(spark: SparkSession, selection: Selection) -> DataFrame:
    return spark.createDataFrame(
        [(int(s), t, int(k), float(r), float(a)) for s, t, k, r, a in selection.trace],
        "step int, term string, terms int, rss double, aic double",
    )


def fit_statistics(scored_train: DataFrame, fit: LinearFit) -> DataFrame:
    """n, k, residual quartiles, residual se, df, R^2, adjusted R^2, F.

    ``scored_train`` holds the model's train rows with a ``raw`` column;
    the quartiles are exact (linear interpolation)."""
    resid = complete_rows(scored_train, fit.terms).select((F.col("rating") - F.col("raw")).alias("resid"))
    qs = exact_quantiles(resid, ["resid"], [0.0, 0.25, 0.5, 0.75, 1.0])["resid"]
    df_ = fit.df
    r2 = 1.0 - fit.rss / fit.tss if fit.tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (fit.n - 1) / df_ if df_ > 0 else float("nan")
    f_stat = ((fit.tss - fit.rss) / fit.k) / (fit.rss / df_) if fit.k > 0 and df_ > 0 and fit.rss > 0 else float("nan")
    spark = scored_train.sparkSession
    return spark.createDataFrame(
        [
            (
                int(fit.n),
                int(fit.k),
                *[float(v) if v is not None else None for v in qs],
                math.sqrt(fit.rss / df_) if df_ > 0 else None,
                int(df_),
                r2,
                adj,
                f_stat,
            )
        ],
        "n bigint, k int, res_min double, res_q1 double, res_median double, res_q3 double, res_max double, "
        "residual_se double, df bigint, r2 double, adj_r2 double, f_stat double",
    )


def predict(df: DataFrame, fit: LinearFit, lo: float = STAR_MIN, hi: float = STAR_MAX) -> DataFrame:
    """Add ``raw`` and the clipped ``prediction``."""
    return df.withColumn("raw", fit.prediction()).withColumn("prediction", clip(F.col("raw"), lo, hi))
