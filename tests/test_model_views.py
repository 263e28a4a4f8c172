"""Views of the linear model's results against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinestat.plans import modeling


def test_coverage_counts_users_per_movie(spark, sf_small):
    users = defaultdict(set)
    for r in modeling.rank_recommendations(spark, sf_small).where("rank <= 10").collect():
        users[r.movie_id].add(r.user_id)
    rated = Counter(r.movie_id for r in modeling.holdout_split(spark, sf_small).collect())
    catalog = [r.movie_id for r in spark.read.parquet(f"{sf_small}/movies.parquet").collect()]
    coverage = sum(m in users for m in catalog) / len(catalog)
    got = sorted(map(tuple, modeling.recommendation_coverage(spark, sf_small).collect()))
    assert got == sorted((m, rated[m], len(users.get(m, ())), pytest.approx(coverage)) for m in catalog)


def test_errors_by_group(spark, sf_small):
    train = modeling.holdout_split(spark, sf_small).where("split = 'train'").collect()
    sizes = {"user": Counter(r.user_id for r in train), "movie": Counter(r.movie_id for r in train)}
    groups = defaultdict(list)
    for r in modeling.predict_ratings(spark, sf_small).where(F.col("prediction").isNotNull() & (F.col("split") == "holdout")).collect():
        error = r.prediction - r.rating
        groups["rating", r.rating].append(error)
        for name, key in (("user", r.user_id), ("movie", r.movie_id)):
            groups[name, 10.0 ** (len(str(sizes[name][key])) - 1)].append(error)
    got = {(r.grouping, r.lower): (r.scored, r.rmse, r.bias) for r in modeling.prediction_error_by_group(spark, sf_small).collect()}
    assert got.keys() == groups.keys()
    for group, errors in groups.items():
        n = len(errors)
        assert got[group] == pytest.approx((n, (sum(e * e for e in errors) / n) ** 0.5, sum(errors) / n))
