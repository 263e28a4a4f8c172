"""Small hand-checked cases for the column functions and operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestat.functions.calendar import calendar_parts
from cinestat.functions.numeric import clip, round_half_star
from cinestat.functions.text import release_year, short_title, title_words
from cinestat.operators import density, features, split, stats, summary
from cinestat.operators.linear import (
    Moments,
    coefficient_rows,
    fit_from_moments,
    forward_select,
    t_two_sided_p,
)
from cinestat.sources.lines import movie_line_fields


def test_group_statistics_with_sentinel(spark):
    rows = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 3.0)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    users = {r["user_id"]: r for r in stats.rating_stats(df, "user_id").collect()}
    assert users[1]["n"] == 3 and users[1]["mean"] == 4.0 and users[1]["sd"] == pytest.approx(1.0)
    assert users[1]["se"] == pytest.approx(0.577350, abs=1e-6)
    assert users[2]["sd"] == pytest.approx(1.414214, abs=1e-6) and users[2]["se"] == pytest.approx(1.0)
    assert users[3]["sd"] == 5.0 and users[3]["se"] == 5.0
    movies = {r["movie_id"]: r for r in stats.rating_stats(df, "movie_id").collect()}
    assert movies[20]["mean"] == 2.5 and movies[20]["se"] == pytest.approx(0.5)
    assert movies[30]["sd"] == 5.0


def test_equal_ratings_give_zero_deviation(spark):
    df = spark.createDataFrame([(1, 7, 3.5), (2, 7, 3.5), (3, 7, 3.5)], "user_id long, movie_id long, rating double")
    row = stats.rating_stats(df, "movie_id").first()
    assert row["sd"] == 0.0 and row["se"] == 0.0


TITLES = [
    ("Quiet Harbor (1995)", 1995, 2),
    ("Long Road, The (La Route) (2001)", 2001, 3),
    ("(12) Doors (2009)", 2009, 0),
    ("2046 (2004)", 2004, 1),
    ("Echo (1984) (1999)", 1984, 1),
    ("Tight(1990)", 1990, 0),
    ("Two  Gaps (1990)", 1990, 3),
    ("Name (1980s)", None, 1),
    ("No Year", None, None),
    ("A (b)", None, 1),
]


def test_release_year_and_title_words(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    got = df.select("title", release_year(F.col("title")).alias("y"), title_words(F.col("title")).alias("w"))
    table = {r["title"]: (r["y"], r["w"]) for r in got.collect()}
    for title, year, words in TITLES:
        assert table[title] == (year, words), title
    short = df.select(short_title(F.col("title")).alias("s")).collect()
    assert short[0]["s"] == "Quiet Harbor ..."
    assert short[-1]["s"] == "A (b)"  # at most two characters follow the bracket


def test_calendar_parts_in_utc(spark):
    df = spark.createDataFrame([(0,), (951868799,), (951868800,), (1000000000,), (-1,)], "ts long")
    parts = calendar_parts(F.col("ts"))
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in parts.items()]).collect()]
    assert got[0] == (1970, 1, 1, 5, 0)
    assert got[1] == (2000, 2, 29, 3, 23)
    assert got[2] == (2000, 3, 1, 4, 0)
    assert got[3] == (2001, 9, 9, 1, 1)
    assert got[4] == (1969, 12, 31, 4, 23)


def test_movie_line_fields(spark):
    # Made-up catalog lines.
    rows = [(1, "1::a::b::c"), (2, "1::a"), (3, '1::"Hi" There: Two (1999)::A'), (4, " 42 ::T::G\r"), (5, "x::y::z"), (6, "")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r["line_id"]: tuple(r)[1:] for r in movie_line_fields(df).collect()}
    assert got[1] == ("1", "a", "b::c", 1)
    assert got[2] == ("1", "a", "", 1)
    assert got[3] == ("1", '"Hi" There: Two (1999)', "A", 1)
    assert got[4] == (" 42 ", "T", "G\r", 42)
    assert got[5][3] is None
    assert got[6] == ("", "", "", None)


def test_clip_round_and_errors(spark):
    df = spark.createDataFrame([(5.5, 5.0), (0.0, 1.0), (3.25, 3.0), (3.75, 4.0), (None, 2.0)], "raw double, rating double")
    out = df.select(clip(F.col("raw")).alias("c"), "rating").select("c", round_half_star(F.col("c")).alias("r"), "rating")
    rows = out.collect()
    assert [r["c"] for r in rows] == [5.0, 0.5, 3.25, 3.75, None]
    assert [r["r"] for r in rows] == [5.0, 0.5, 3.0, 4.0, None]
    from cinestat.plans.model_run import split_errors

    e = split_errors(out.select(F.lit("x").alias("split"), F.col("c").alias("prediction"), "rating")).first()
    assert e["scored"] == 4 and e["rows"] == 5
    assert e["mse"] == pytest.approx(0.09375)
    assert e["rmse"] == pytest.approx(0.306186, abs=1e-6)
    assert e["mae"] == pytest.approx(0.25)


def _moments_of(x: np.ndarray, y: np.ndarray, names) -> Moments:
    data = np.column_stack([x, y])
    means = data.mean(axis=0)
    c = (data - means).T @ (data - means)
    return Moments(columns=list(names) + ["y"], n=len(y), means=means, cross=c)


def test_forward_selection_case():
    x1 = np.arange(1, 9, dtype=float)
    x2 = np.array([0, 1, 0, 1, 0, 1, 0, 1], float)
    x3 = np.array([1, 1, 0, 0, 1, 1, 0, 0], float)
    y = np.array([1, 2.5, 2, 3, 2.5, 4.5, 3.5, 5])
    m = _moments_of(np.column_stack([x1, x2, x3]), y, ["x1", "x2", "x3"])
    base = fit_from_moments(m, ["x1"])
    assert base.intercept == pytest.approx(0.857143, abs=1e-6)
    assert base.rss == pytest.approx(2.476190, abs=1e-6)
    assert base.aic() == pytest.approx(-5.381762, abs=1e-6)
    sel = forward_select(m, ["x1"], ["x2", "x3"])
    assert [t[1] for t in sel.trace] == ["base", "x2"]
    assert sel.fit.rss == pytest.approx(0.275)
    assert sel.trace[1][4] == pytest.approx(-20.963406, abs=1e-6)
    assert list(sel.fit.coef) == pytest.approx([0.425, 1.075])
    assert 1 - sel.fit.rss / sel.fit.tss == pytest.approx(0.977083, abs=1e-6)
    full = fit_from_moments(m, ["x1", "x2", "x3"])
    assert full.aic() == pytest.approx(-19.725887, abs=1e-6)
    rows = {r[0]: r for r in coefficient_rows(sel.fit)}
    assert rows["intercept"][2] == pytest.approx(0.189077, abs=1e-6)
    assert rows["x1"][2] == pytest.approx(0.037081, abs=1e-6)
    assert rows["x2"][2] == pytest.approx(0.169926, abs=1e-6)


def test_constant_candidate_adds_no_rank():
    x1 = np.arange(1, 9, dtype=float)
    const = np.full(8, 3.0)
    y = 2 * x1 + np.array([0.1, -0.2, 0.3, 0.0, -0.1, 0.2, -0.3, 0.1])
    m = _moments_of(np.column_stack([x1, const]), y, ["x1", "c"])
    sel = forward_select(m, ["x1"], ["c"])
    assert len(sel.trace) == 1


def test_base_terms_without_rank_are_skipped():
    x1 = np.arange(1, 9, dtype=float)
    y = 2 * x1 + np.array([0.1, -0.2, 0.3, 0.0, -0.1, 0.2, -0.3, 0.1])
    m = _moments_of(np.column_stack([np.full(8, 3.0), x1, 2 * x1 + 1]), y, ["c", "x1", "x2"])
    sel = forward_select(m, ["c", "x1", "x2"], [])
    assert sel.fit.terms == ["x1"] and sel.fit.coef == pytest.approx(np.polyfit(x1, y, 1)[:1])


def test_student_t_p_values_against_integration():
    for t, df in [(2.0, 10), (0.5, 3), (3.1, 45767), (-1.2, 7)]:
        grid = np.linspace(abs(t), abs(t) + 200, 400001)
        logc = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
        dens = np.exp(logc - (df + 1) / 2 * np.log1p(grid**2 / df))
        tail = float(np.sum((dens[1:] + dens[:-1]) / 2 * np.diff(grid)))
        assert t_two_sided_p(t, df) == pytest.approx(2 * tail, rel=1e-5, abs=1e-12)
    assert t_two_sided_p(2.0, 1e13) == pytest.approx(math.erfc(2**0.5), rel=1e-9)


def test_quartiles_by_interpolation(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v long")
    row = summary.column_summary(df, ["v"]).first()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 4.75)
    assert row["min"] == 1.0 and row["max"] == 10.0 and row["nulls"] == 1 and row["mean"] == 4.0


def test_summary_of_a_column_without_values(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "v long, w double")
    rows = {r["column"]: r for r in summary.column_summary(df, ["v", "w"]).collect()}
    assert rows["v"]["median"] == 1.5 and rows["v"]["nulls"] == 0
    w = rows["w"]
    assert (w["min"], w["q1"], w["median"], w["q3"], w["mean"], w["max"], w["nulls"]) == (None, None, None, None, None, None, 2)


def test_standardize_constant_column(spark):
    df = spark.createDataFrame(
        [(1, "train", 1.0, 1.0, 7.0), (2, "train", 2.0, 2.0, 7.0), (3, "train", 3.0, 3.0, 7.0)],
        "event_id long, split string, rating double, a double, b double",
    )
    lookup = features.moments_lookup(features.feature_moments(df, ["a", "b"]))
    got = sorted(
        (r["event_id"], r["features"]) for r in features.standardize(df, lookup, ["a", "b"]).collect()
    )
    assert [f for _, f in got] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_density_bandwidth_and_values(spark):
    values = [2.0, 3.0, 3.0, 4.0, 4.0, 5.0]
    hist = sorted({v: values.count(v) for v in values}.items())
    h = density.bandwidth(hist)
    assert h == pytest.approx(0.469361, abs=1e-6)
    grid = density.density_grid(spark, hist).orderBy("point").collect()
    assert len(grid) == 512
    assert grid[0]["x"] == pytest.approx(2 - 3 * h) and grid[-1]["x"] == pytest.approx(5 + 3 * h)
    x = np.array([r["x"] for r in grid])
    brute = np.exp(-0.5 * ((x[:, None] - np.array(values)[None, :]) / h) ** 2).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in grid], brute, rtol=1e-12)
    at = np.exp(-0.5 * ((3.5 - np.array(values)) / h) ** 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
    assert at == pytest.approx(0.323000, abs=1e-6)


def test_cold_start_repair_case(spark):
    rows = [
        (1, 1, 10, 5.0, False), (2, 1, 20, 3.0, False), (3, 1, 30, 4.0, False),
        (4, 2, 10, 4.0, False), (5, 2, 20, 2.0, False), (6, 3, 10, 3.0, False),
        (7, 3, 20, 4.0, True), (8, 9, 10, 4.0, True), (9, 9, 20, 4.0, True), (10, 1, 99, 4.0, True),
    ]
    df = spark.createDataFrame(rows, "event_id long, user_id long, movie_id long, rating double, drawn boolean")
    kept = {r["event_id"]: r["kept"] for r in split.cold_start_flags(df).collect()}
    assert kept == {7: True, 8: False, 9: False, 10: False}
    assigned = split.assign_split(df)
    assert assigned.count() == 10
    assert {r["event_id"] for r in assigned.where("split = 'holdout'").collect()} == {7}


def test_support_threshold_is_exact(spark):
    # 800 made-up ratings: a genre string with exactly 2 of them sits on the
    # 0.25 % threshold, so it is in the interval table but filled with 5.
    rows = [(i, 1 + i % 50, 1 if i < 2 else 2, 4.0, 1000) for i in range(800)]
    ratings = spark.createDataFrame(rows, "event_id long, user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(1, "Rare (1990)", "Rare"), (2, "Common (1991)", "Common")], "movie_id long, title string, genres string")
    table = {r["genres"]: r for r in stats.genre_interval(ratings, movies).collect()}
    assert set(table) == {"Rare", "Common"}
    model = features.fit_features(ratings, movies)
    look = {r["genres"] for r in model.genre_lookup.collect()}
    assert look == {"Common"}
    feats = model.transform(ratings.where("movie_id = 1"))
    assert {(r["genre_mean"], r["genre_se"]) for r in feats.collect()} == {(5.0, 5.0)}


def test_strata_edges_and_quota(spark):
    values = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4) for _ in range(5)], "rating double")
    edges = split.strata_edges(values)
    assert split.quota(70, split.as_fraction("0.1")) == 7
    assert split.quota(71, split.as_fraction("0.1")) == 8
    assert edges == [1.0, 1.75, 2.5, 3.25, 4.0]
    tried = spark.createDataFrame([(1.0,), (1.75,), (4.0,)], "rating double")
    assert {r.rating: r.bin for r in tried.withColumn("bin", split.bin_column("rating", edges)).collect()} == {1.0: 1, 1.75: 1, 4.0: 4}
    assert [r.bin for r in tried.limit(1).select(split.bin_column("rating", [3.0]).alias("bin")).collect()] == [1]
    assert split.strata_edges(values.limit(0)) == []


def test_candidates_of_a_hot_key_are_split(spark):
    hot = F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).cast("long")
    rows = spark.range(0, 60_000, numPartitions=8).select(F.col("id").alias("event_id"), hot.alias("user_id"), hot.alias("movie_id"), (F.col("id") % 3 > 0).alias("drawn"))
    settings = {
        "autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        flags = split.cold_start_flags(rows)
        assert len(flags.collect()) == 40_000
        assert flags._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("SortMergeJoin(skew=true)") == 2
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.{name}")


def test_exact_quantiles_against_numpy(spark):
    from cinestat.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    # Made-up values: heavy ties, a continuous column and NULLs.
    ties = rng.integers(0, 7, size=30000).astype(float)
    cont = rng.standard_cauchy(size=30000)
    rows = [(float(a), float(b) if i % 13 else None) for i, (a, b) in enumerate(zip(ties, cont))]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, accuracy=100, max_collect=50)
    b = np.array([r[1] for r in rows if r[1] is not None])
    assert got["a"] == pytest.approx(list(np.quantile(ties, probs)), rel=1e-12)
    assert got["b"] == pytest.approx(list(np.quantile(b, probs)), rel=1e-12)
    empty = exact_quantiles(df.where("a < 0"), ["a"], probs)
    assert empty["a"] == [None] * len(probs)


def test_exact_quantiles_of_few_frequent_values(spark):
    from cinestat.operators.quantiles import exact_quantiles

    df = spark.range(240_000).select((F.col("id") % 24).cast("double").alias("a"))
    expected = np.quantile(np.arange(240_000) % 24, [0, 0.25, 0.5, 0.75, 1])
    assert exact_quantiles(df, ["a"], [0, 0.25, 0.5, 0.75, 1])["a"] == pytest.approx(list(expected))
