"""Genre rankings and preferences on small built tables, against brute force."""

from collections import defaultdict

from pyspark.sql import functions as F

from cinestat.functions.text import genre_list
from cinestat.operators.genres import top_movies_by_genre, user_genre_affinity

RATINGS = "event_id bigint, user_id bigint, movie_id bigint, rating double"
MOVIES = "movie_id bigint, title string, genres string"


def test_genre_list_drops_blanks_repeats_and_the_marker(spark):
    rows = [
        ("Drama|Comedy",),
        ("Drama| Drama |Comedy ",),
        ("||Action|",),
        ("",),
        (None,),
        ("(no genres listed)",),
        ("Sci-Fi|(no genres listed)",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "g string").select(genre_list(F.col("g"))).collect()]
    assert got == [["Drama", "Comedy"], ["Drama", "Comedy"], ["Action"], [], [], [], ["Sci-Fi"]]


def _movies(spark):
    return spark.createDataFrame(
        [
            (1, "One (1990)", "Drama"),
            (2, "Two (1991)", "Drama"),
            (3, "Three (1992)", "Drama"),
            (4, "Four (1993)", "Comedy|Drama"),
            (5, "Five (1994)", None),
            (6, "Six (1995)", "Comedy| Comedy|"),
        ],
        MOVIES,
    )


def _ratings(spark):
    # Ratings made up for the test: movie 7 is not in the catalog, movie 3
    # ties movie 2 on every sort key but its id.
    rows = []
    eid = 0
    plan = {1: [5.0, 4.0, 4.5], 2: [3.0, 3.0], 3: [3.0, 3.0], 4: [2.0, 5.0, 5.0, 1.0], 5: [4.0], 6: [0.5, 1.0], 7: [5.0, 5.0]}
    for movie, values in plan.items():
        for i, v in enumerate(values):
            eid += 1
            rows.append((eid, 100 + (eid % 3), movie, v))
    return spark.createDataFrame(rows, RATINGS), rows


def test_top_movies_by_genre_matches_brute_force(spark):
    ratings, rows = _ratings(spark)
    movies = {r[0]: r for r in _movies(spark).collect()}
    k, m, w = 2, 2, 3.0
    got = top_movies_by_genre(ratings, _movies(spark), k=k, min_ratings=m, prior_weight=w).collect()

    mu = sum(r[3] for r in rows) / len(rows)
    per_movie = defaultdict(list)
    for r in rows:
        per_movie[r[2]].append(r[3])
    by_genre = defaultdict(list)
    for movie, values in per_movie.items():
        if movie not in movies or movies[movie]["genres"] is None or len(values) < m:
            continue
        n, total = len(values), sum(values)
        by_genre[movies[movie]["genres"]].append((-(total + w * mu) / (n + w), -n, movie))
    expected = set()
    for g, items in by_genre.items():
        for rank, (neg_shrunk, neg_n, movie) in enumerate(sorted(items)[:k], start=1):
            expected.add((g, rank, movie))
    assert {(r["genres"], r["rank"], r["movie_id"]) for r in got} == expected
    assert ("Drama", 2, 2) in expected and all(r["movie_id"] != 3 for r in got)


def test_user_genre_affinity_matches_brute_force(spark):
    ratings, rows = _ratings(spark)
    genres_of = {1: ["Drama"], 2: ["Drama"], 3: ["Drama"], 4: ["Comedy", "Drama"], 5: [], 6: ["Comedy"], 7: []}
    got = {(r["user_id"], r["genre"]): r for r in user_genre_affinity(ratings, _movies(spark)).collect()}

    user_vals, genre_vals = defaultdict(list), defaultdict(list)
    for _, user, movie, v in rows:
        user_vals[user].append(v)
        for g in genres_of[movie]:
            genre_vals[(user, g)].append(v)
    assert set(got) == set(genre_vals)
    for key, values in genre_vals.items():
        r = got[key]
        user_mean = sum(user_vals[key[0]]) / len(user_vals[key[0]])
        assert r["n"] == len(values)
        assert r["user_n"] == len(user_vals[key[0]])
        assert abs(r["mean"] - sum(values) / len(values)) < 1e-12
        assert abs(r["affinity"] - (sum(values) / len(values) - user_mean)) < 1e-12
