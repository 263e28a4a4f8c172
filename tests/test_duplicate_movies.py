"""Merging movies that the catalog lists more than once."""

from cinestat.plans import ingest
from cinestat.plans.common import read_sql
from tests.helpers import assert_same_rows


def test_matches_sql(spark, sf_mid):
    assert_same_rows(ingest.duplicate_movies_merge(spark, sf_mid), sf_mid, read_sql(ingest.__file__, "duplicate_movies_merge"))


def test_titles_that_are_the_same(spark, tmp_path):
    # Made-up titles; 3, 5 and 8 are the same movie, those without a year or with an accent are not.
    titles = {8: "Quiet  Harbor (1995)", 3: "quiet harbor (1995) ", 5: "　QUIET\tHarbor (1995)", 4: "Quiét Harbor (1995)", 6: "Alone", 7: "Alone", 9: None, 2: "Other (1995)"}
    movies = spark.createDataFrame([(i, t, f"g{i}") for i, t in titles.items()], "movie_id bigint, title string, genres string")
    ratings = [(1, 1, 8, 4.0), (2, 1, 3, 2.0), (3, 2, 5, 3.0), (4, 2, 7, 1.0), (5, 2, 99, 5.0)]
    valid = spark.createDataFrame(ratings, "event_id bigint, user_id bigint, movie_id bigint, rating double")
    rows = {r.movie_id: r for r in ingest.merge_duplicate_movies(movies, valid, str(tmp_path / "a")).collect()}
    assert sorted(rows) == [2, 3, 4, 6, 7, 9] and sum(r.merged for r in rows.values()) == len(titles)
    assert tuple(rows[3]) == (3, titles[3], "g3", 3, 3, 3.0) and (rows[2].n, rows[2]["mean"]) == (0, None)
    moved = spark.read.parquet(str(tmp_path / "a/ratings"))
    assert sorted((r.event_id, r.movie_id) for r in moved.collect()) == [(1, 3), (2, 3), (3, 3), (4, 7), (5, 99)]
    again = ingest.merge_duplicate_movies(spark.read.parquet(str(tmp_path / "a/movies")), moved, str(tmp_path / "b"))
    assert {r.movie_id: r.merged for r in again.collect()} == dict.fromkeys(rows, 1)
    assert ingest.merge_duplicate_movies(movies.limit(0), valid, str(tmp_path / "c")).count() == 0
