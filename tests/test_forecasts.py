"""Recommendations of unseen movies, later ratings, hidden tastes and
statistics of the past, each against a plain computation."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinestat.operators import features, past, ranking, split, unseen
from cinestat.plans import ingest, modeling, refresh
from cinestat.sources import tables

RATINGS = "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint"


@pytest.fixture(scope="module")
def ratings(spark):
    """Made-up ratings: a user and a movie with a third of all rows each, few distinct times."""
    draw = random.Random(1)
    rows = [(i, draw.choice([1, draw.randrange(2, 40)]), draw.choice([7, draw.randrange(8, 60)]), draw.randrange(1, 11) / 2, draw.randrange(90)) for i in range(3000)]
    return spark.createDataFrame([*rows, (9000, 99, 99, 4.0, -5)], RATINGS).repartition(6)


@pytest.mark.parametrize("slices", [2, 40])
def test_past_means_equal_a_scan(ratings, slices):
    rows = [tuple(r) for r in ratings.collect()]
    expected = {}
    for event, user, movie, _, ts in rows:
        own = [r[3] for r in rows if r[1] == user and r[4] < ts]
        item = [r[3] for r in rows if r[2] == movie and r[4] < ts]
        expected[event] = (len(own), sum(own) / len(own) if own else None, len(item), sum(item) / len(item) if item else None)
    got = past.past_means(ratings, slices).collect()
    assert {r.event_id: tuple(r)[1:] for r in got} == expected and len(got) == len(rows)


def test_past_means_of_one_user(spark):
    rows = [(1, 5, 1, 4.0, 10), (2, 5, 2, 2.0, 20), (3, 5, 3, 5.0, 20), (4, 5, 4, 3.0, 30)]
    got = past.past_means(spark.createDataFrame(rows, RATINGS), 8).orderBy("event_id").collect()
    assert [(r.user_n, r.user_mean) for r in got] == [(0, None), (1, 4.0), (1, 4.0), (3, pytest.approx(11 / 3))]


@pytest.mark.parametrize("slices", [2, 40])
def test_change_points_equal_a_scan_of_all_cuts(ratings, slices):
    by_movie = defaultdict(list)
    for r in ratings.collect():
        by_movie[r.movie_id].append((r.ts, int(r.rating * 2)))
    expected = {}
    for movie, rows in by_movie.items():
        n, total, best = len(rows), sum(v for _, v in rows), None
        for cut in sorted({ts for ts, _ in rows})[1:]:
            before = [v for ts, v in rows if ts < cut]
            shift = abs(n * sum(before) - len(before) * total)
            if shift > (best[0] if best else 0):
                best = shift, cut, len(before), sum(before)
        if best:
            shift, cut, k, s = best
            expected[movie] = (cut, k, s / 2 / k, n - k, (total - s) / 2 / (n - k), pytest.approx(shift / n / 2))
    assert {r.movie_id: tuple(r)[1:] for r in past.change_points(ratings, slices).collect()} == expected


def test_change_point_of_a_step(spark):
    rows = [(i, 1, 1, r, i) for i, r in enumerate([2.0, 2.0, 4.0, 4.0], 1)]
    assert [tuple(r) for r in past.change_points(spark.createDataFrame(rows, RATINGS), 4).collect()] == [(1, 3, 2, 2.0, 2, 4.0, 2.0)]


@pytest.mark.parametrize("share", ["0.1", "0.37", "1"])
def test_latest_rows_follow_time_and_id(ratings, share):
    rows = sorted((r.ts, r.event_id) for r in ratings.collect())
    last = {e for _, e in rows[len(rows) - math.ceil(float(share) * len(rows)) :]}
    assert {r.event_id for r in split.mark_latest(ratings, share).where("latest").collect()} == last


@pytest.mark.parametrize("first", [4, 1024])
def test_unseen_movies_equal_all_pairs(spark, ratings, first):
    draw = random.Random(2)
    # Equal parts, parts that differ less than the grid, and a movie without a score.
    parts = {m: draw.choice([1.0, 1.0 + 1e-14, 1.5, draw.random()]) for m in range(1, 60)} | {60: None}
    movies = spark.createDataFrame([(m, f"movie {m}", p) for m, p in parts.items()], "movie_id bigint, title string, p double")
    users = spark.createDataFrame([(u, u / 7) for u in [*range(1, 40), 500]], "user_id bigint, p double")
    seen = defaultdict(set)
    for r in ratings.collect():
        seen[r.user_id].add(r.movie_id)
    grid = {m: round(p * 2**40) / 2**40 for m, p in parts.items() if p is not None}
    expected = []
    for user in [*range(1, 40), 500]:
        part = round(user / 7 * 2**40) / 2**40
        best = sorted((-(part + p), m) for m, p in grid.items() if m not in seen[user])[:10]
        expected += [(user, k, m, f"movie {m}", -s) for k, (s, m) in enumerate(best, 1)]
    got = unseen.recommend_unseen(
        movies.select("movie_id", "title", unseen.on_grid(F.col("p")).alias("movie_part")),
        users.select("user_id", unseen.on_grid(F.col("p")).alias("user_part")),
        ratings.select("user_id", "movie_id"),
        first=first,
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("slices", [2, 30])
def test_list_quality_equals_a_double_loop(spark, slices):
    draw = random.Random(5)
    lists = {u: [(draw.randrange(1, 11) / 2, draw.randrange(8) / 2 + 0.5) for _ in range(draw.choice([1, 2, 9, 200]))] for u in range(20)} | {50: [(3.0, 3.0), (5.0, 2.0), (4.0, 1.0)]}
    rows, expected = [], {}
    for user, own in lists.items():
        own.sort(key=lambda x: -x[1])
        rows += [(user, k, r, p) for k, (r, p) in enumerate(own, 1)]
        different = [(a, b) for i, a in enumerate(own) for b in own[:i] if a[0] != b[0]]
        wrong = sum((a[0] - b[0]) * (a[1] - b[1]) < 0 for a, b in different)
        gain = [sum(r / math.log2(k + 1) for k, r in enumerate(x[:10], 1)) for x in ([r for r, _ in own], sorted((r for r, _ in own), reverse=True))]
        expected[user] = (len(own), len(different), wrong, sum(a[1] == b[1] for a, b in different), pytest.approx(gain[0] / gain[1]))
    got = ranking.list_quality(spark.createDataFrame(rows, "user_id bigint, rank int, rating double, prediction double").repartition(4), slices)
    assert {r.user_id: tuple(r)[1:] for r in got.collect()} == expected
    assert expected[50][1:4] == (3, 2, 0) and expected[50][4] == pytest.approx(0.903690, abs=1e-6)


def test_refreshed_statistics_equal_a_fit_on_all_rows(spark, sf_small):
    run = modeling.model_run(spark, sf_small, "features")
    train, catalog = run.table(spark, "split").where("split = 'train'").select("event_id", "user_id", "movie_id", "rating", "ts"), tables.movies(spark, sf_small)
    first, rest = train.where("event_id % 3 > 0"), train.where("event_id % 3 = 0")
    refreshed = features.refresh_features(features.fit_features(first, catalog), rest, catalog)
    whole = run.feature_model(spark)
    for side, key in (("movie_side", "movie_id"), ("user_side", "user_id"), ("genre_lookup", "genres")):
        got, expected = ({r[key]: r.asDict() for r in getattr(m, side).collect()} for m in (refreshed, whole))
        assert got.keys() == expected.keys()
        for k, row in expected.items():
            assert {c: pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for c, v in row.items()} == got[k]


def test_the_better_model_is_published(spark, sf_small):
    rows = {r.model: r for r in refresh.model_refresh_run(spark, sf_small).collect()}
    stored, refreshed = rows["stored"], rows["refreshed"]
    split_rows, new = modeling.holdout_split(spark, sf_small), ingest.ratings_file_ingest(spark, sf_small).count()
    assert stored.train_rows == split_rows.where("split = 'train'").count()
    assert refreshed.train_rows + refreshed.test_rows == split_rows.count() + new
    assert stored.test_rows == refreshed.test_rows == split_rows.where("split = 'holdout'").count() + math.ceil(new / 10)
    assert stored.scored == refreshed.scored > 0 and refreshed.published == (refreshed.rmse < stored.rmse) != stored.published


def test_published_model_scores_like_the_run(spark, sf_small, tmp_path):
    run = modeling.model_run(spark, sf_small)
    refresh.publish_model(spark, run, str(tmp_path / "models"))
    lookups, fit = refresh.published_model(spark, str(tmp_path / "models"))
    rows = run.table(spark, "split").select("event_id", "user_id", "movie_id", "rating", "ts")
    again = lookups.transform(rows).select("event_id", fit.prediction().alias("again"))
    far = run.table(spark, "scored").join(again, "event_id").where("abs(raw - again) > 1e-9 or isnull(raw) != isnull(again)")
    assert far.count() == 0
