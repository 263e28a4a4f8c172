"""Properties of the split, features, ranking and models, each checked
against a brute-force computation."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from cinestat.operators import features as fx
from cinestat.operators import linear, recommend, smooth, split
from cinestat.operators.clean import valid_ratings
from cinestat.plans import modeling
from cinestat.schema import BASE_TERMS, FEATURES
from cinestat.sources import tables
from cinestat.sources.artifacts import load_table, save_table


def test_split_properties(spark, sf_mid):
    s = modeling.holdout_split(spark, sf_mid)
    valid = valid_ratings(tables.ratings_log(spark, sf_mid))
    assert s.count() == valid.count() == s.select("event_id").distinct().count()
    train = s.where("split = 'train'")
    hold = s.where("split = 'holdout'")
    assert hold.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert hold.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    strata = modeling.split_strata(spark, sf_mid).collect()
    assert sum(r["rows"] for r in strata) == s.count()
    assert all(r["holdout"] <= r["candidates"] for r in strata)


def test_draw_does_not_depend_on_partitioning(spark, sf_small):
    valid = valid_ratings(tables.ratings_log(spark, sf_small)).select("event_id", "user_id", "movie_id", "rating")
    a = split.stratified_draw(valid.coalesce(1)).rows.where("drawn").select("event_id")
    b = split.stratified_draw(valid.repartition(7, "user_id")).rows.where("drawn").select("event_id")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_radix_selection_equals_sorting(spark):
    # Many rows in one bin force several selection levels.
    df = spark.range(0, 20000).select(F.col("id").alias("event_id"), (F.col("id") % 3 + 1).cast("double").alias("rating"))
    draw = split.stratified_draw(df, share="0.37", seed=7)
    got = {r[0] for r in draw.rows.where("drawn").select("event_id").collect()}
    keyed = df.withColumn("bin", split.bin_column("rating", draw.edges)).withColumn("k", split.draw_key(7))
    w = Window.partitionBy("bin").orderBy("k", "event_id")
    ranked = keyed.withColumn("rk", F.row_number().over(w)).withColumn("bn", F.count(F.lit(1)).over(Window.partitionBy("bin")))
    want = {r[0] for r in ranked.where(F.col("rk") <= F.ceil(F.col("bn") * 0.37)).select("event_id").collect()}
    assert got == want


def test_features_ignore_holdout_ratings(spark, sf_small):
    run = modeling.model_run(spark, sf_small)
    split_rows = run.table(spark, "split").select("event_id", "user_id", "movie_id", "rating", "ts", "split")
    movies = tables.movies(spark, sf_small)
    changed = split_rows.withColumn("rating", F.when(F.col("split") == "holdout", F.lit(0.5)).otherwise(F.col("rating")))
    a = fx.fit_features(split_rows.where("split = 'train'"), movies).transform(split_rows).drop("rating")
    b = fx.fit_features(changed.where("split = 'train'"), movies).transform(changed).drop("rating")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_the_wide_movie_side_joins_last(spark):
    rows = spark.createDataFrame([(1, 2, 3, 4.0, 5)], "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint")
    movies = spark.createDataFrame([(3, "Made Up (1999)", "Drama")], "movie_id bigint, title string, genres string")
    plan = fx.fit_features(rows, movies).transform(rows)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "movie_id" in joins[0] and "user_id" in joins[1]


def test_tables_are_parted_without_sorting_their_rows(spark, tmp_path, monkeypatch):
    name, parquet, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: seen.append(int(spark.conf.get(name))) or parquet(self, *a, **b))
    before = spark.conf.get(name)
    save_table(spark.range(100).withColumn("part", F.col("id") % 7), str(tmp_path / "t"), partition_by="part")
    assert seen[0] > 1 and spark.conf.get(name) == before
    assert sorted((r.id, r.part) for r in load_table(spark, str(tmp_path / "t")).collect()) == [(i, i % 7) for i in range(100)]


def test_rank_equals_window_ranking(spark, sf_mid):
    holdout = modeling.model_run(spark, sf_mid).table(spark, "scored").where("split = 'holdout'")
    got = recommend.rank_recommendations(holdout)
    w = Window.partitionBy("user_id").orderBy(*recommend.recommendation_order())
    want = holdout.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "event_id", "movie_id", "title", "prediction")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rank_splits_a_hot_user_across_tasks(spark):
    # One made-up user with most rows, spread over many range partitions,
    # and NULL predictions that must rank last.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") < 25000, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("long").alias("user_id"),
        F.col("id").alias("event_id"),
        (F.col("id") % 97).alias("movie_id"),
        F.lit("t").alias("title"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 7919 % 1000) / 200.0).alias("prediction"),
    )
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = recommend.rank_recommendations(rows.repartition(16))
        w = Window.partitionBy("user_id").orderBy(*recommend.recommendation_order())
        want = rows.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "event_id", "movie_id", "title", "prediction")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_recommend_for_user_is_a_slice(spark, sf_small):
    full = modeling.rank_recommendations(spark, sf_small)
    user = full.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()["user_id"]
    one = modeling.recommend_for_user(spark, sf_small, user)
    want = full.where(F.col("user_id") == user).drop("user_id")
    assert one.exceptAll(want).count() == 0 and want.exceptAll(one).count() == 0


def _train_matrix(spark, folder, cols):
    feats = modeling.model_run(spark, folder).table(spark, "features").where("split = 'train'")
    rows = linear.complete_rows(feats, cols + ["rating"]).select(*cols, "rating").collect()
    arr = np.array([[float(v) for v in r] for r in rows])
    return arr[:, :-1], arr[:, -1]


def test_moments_and_selection_against_lstsq(spark, sf_mid):
    x, y = _train_matrix(spark, sf_mid, FEATURES)
    feats = modeling.model_run(spark, sf_mid).table(spark, "features").where("split = 'train'")
    m = linear.compute_moments(feats, FEATURES)
    assert m.n == len(y)
    xc = np.column_stack([x, y]) - np.column_stack([x, y]).mean(axis=0)
    assert np.allclose(m.cross, xc.T @ xc, rtol=1e-9, atol=1e-6)

    def rss(cols):
        z = np.column_stack([np.ones(len(y))] + [x[:, FEATURES.index(c)] for c in cols])
        beta, *_ = np.linalg.lstsq(z, y, rcond=None)
        r = y - z @ beta
        return float(r @ r), beta

    terms = list(BASE_TERMS)
    cur = rss(terms)[0]
    cur_aic = len(y) * math.log(cur / len(y)) + 2 * (len(terms) + 1)
    expected = [("base", cur_aic)]
    while True:
        best = None
        for c in FEATURES:
            if c in terms:
                continue
            r, _ = rss(terms + [c])
            a = len(y) * math.log(r / len(y)) + 2 * (len(terms) + 2)
            if best is None or a < best[1]:
                best = (c, a)
        if best is None or not best[1] < cur_aic:
            break
        terms.append(best[0])
        cur_aic = best[1]
        expected.append(best)
    trace = modeling.forward_selection_trace(spark, sf_mid).orderBy("step").collect()
    assert [r["term"] for r in trace] == [t for t, _ in expected]
    assert [r["aic"] for r in trace] == pytest.approx([a for _, a in expected], rel=1e-9)
    coefs = {r["term"]: r["estimate"] for r in modeling.selected_coefficients(spark, sf_mid).collect()}
    _, beta = rss(terms)
    assert coefs["intercept"] == pytest.approx(beta[0], rel=1e-7)
    for t, b in zip(terms, beta[1:]):
        assert coefs[t] == pytest.approx(b, rel=1e-6, abs=1e-12)


def test_predictions_are_clipped_and_complete(spark, sf_mid):
    p = modeling.predict_ratings(spark, sf_mid)
    bad = p.where(
        (F.col("prediction").isNotNull() & ((F.col("prediction") < 0.5) | (F.col("prediction") > 5)))
        | (F.col("raw").isNull() != F.col("prediction").isNull())
        | (F.col("raw").between(0.5, 5) & (F.col("raw") != F.col("prediction")))
    )
    assert bad.count() == 0
    assert p.count() == modeling.holdout_split(spark, sf_mid).count()
    rmse = {r["split"]: r for r in modeling.rmse_by_split(spark, sf_mid).collect()}
    hold = p.where("split = 'holdout'")
    mean = modeling.model_run(spark, sf_mid).table(spark, "split").where("split = 'train'").agg(F.avg("rating")).first()[0]
    base = hold.select(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert rmse["holdout"]["rmse"] < base


def test_trend_equals_in_memory_fit(spark, sf_mid):
    from cinestat.operators.stats import popularity

    pts = popularity(valid_ratings(tables.ratings_log(spark, sf_mid)), "movie_id")
    model = smooth.fit_trend(pts)
    data = np.array([(float(r["n"]), float(r["mean"])) for r in pts.collect()])
    x, y = np.log(data[:, 0]), data[:, 1]
    z = smooth._basis_numpy((x - x.min()) / (x.max() - x.min()), model.knots)
    penalty = np.diag([0.0] * 4 + [1.0] * len(model.knots))
    beta = np.linalg.solve(z.T @ z + model.lam * penalty, z.T @ y)
    grid = np.linspace(x.min(), x.max(), 80)
    zg = smooth._basis_numpy((grid - x.min()) / (x.max() - x.min()), model.knots)
    assert np.allclose(model.curve(np.exp(grid))[0], zg @ beta, rtol=1e-6, atol=1e-6)
    table = smooth.trend(spark, pts).collect()
    assert len(table) == 80 and all(r["lower"] <= r["fit"] <= r["upper"] for r in table)
    at_points = smooth.trend_points(pts, "movie_id").orderBy("movie_id").collect()
    px = np.array([r["x"] for r in at_points])
    fit, se = model.curve(px)
    assert np.allclose([r["fit"] for r in at_points], fit, rtol=1e-9, atol=1e-9)
    assert np.allclose([r["se"] for r in at_points], se, rtol=1e-6, atol=1e-9)
    assert np.allclose(fit, _basis(np.log(px), x, model.knots) @ beta, rtol=1e-6, atol=1e-6)


def test_trend_follows_a_known_curve_beside_a_very_popular_movie(spark):
    rng = np.random.default_rng(3)
    n = np.sort(np.append(np.exp(rng.uniform(0, 6, 2000)).astype(int) + 1, 60_000))
    truth = 3 + 0.12 * np.log(n)
    rows = [(i, int(c), float(t + e)) for i, (c, t, e) in enumerate(zip(n, truth, rng.normal(0, 0.1, len(n))))]
    points = spark.createDataFrame(rows, "movie_id bigint, n bigint, mean double")
    fit = np.array([r["fit"] for r in smooth.trend_points(points, "movie_id").orderBy("movie_id").collect()])
    assert all(abs(part.mean()) < 0.05 for part in np.array_split(fit - truth, 8))


def _basis(points, x, knots):
    return smooth._basis_numpy((points - x.min()) / (x.max() - x.min()), knots)


def test_split_fits_no_model_and_follows_the_tables(spark, sf_small, tmp_path, monkeypatch):
    def fail(*_):
        raise AssertionError("this step is not needed")

    monkeypatch.setattr(modeling, "write_features", fail)
    monkeypatch.setattr(modeling, "write_model", fail)
    log = spark.read.parquet(f"{sf_small}/ratings_log.parquet")
    spark.read.parquet(f"{sf_small}/movies.parquet").write.parquet(str(tmp_path / "movies.parquet"))
    log.where("event_id % 2 = 0").write.parquet(str(tmp_path / "ratings_log.parquet"))
    half = modeling.holdout_split(spark, str(tmp_path)).count()
    log.where("event_id % 2 = 1").write.mode("append").parquet(str(tmp_path / "ratings_log.parquet"))
    assert 0 < half < modeling.holdout_split(spark, str(tmp_path)).count() == valid_ratings(log).count()
