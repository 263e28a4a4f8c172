"""Titles with typing errors and confidence intervals against plain computations."""

import random

import numpy as np
import pytest

from cinestat.operators import spelling
from cinestat.plans import ingest
from cinestat.sources import tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_texts_within_two_errors_are_found(spark):
    draw = random.Random(7)

    def text():
        return "".join(draw.choices("abé東 ", k=draw.choice([0, 1, 2, 3, 4, 6, 9, 30])))

    def changed(value):  # made-up typing errors
        for _ in range(draw.randrange(4)):
            i = draw.randrange(len(value) + 1)
            value = value[:i] + draw.choice(["", "x", "é"]) + value[i + draw.randrange(2) :]
        return value

    known = [text() for _ in range(150)]
    asked = [changed(t) for t in known] + [text() for _ in range(50)]
    frames = [spark.createDataFrame([(t,) for t in [*values, None]], f"{name} string") for values, name in ((asked, "a"), (known, "b"))]
    expected = {(a, b, distance(a, b)) for a in set(asked) for b in set(known) if distance(a, b) <= 2}
    got = spelling.similar_texts(*frames, "a", "b").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_lines_are_matched_to_movies(spark, sf_mid):
    lines = spark.createDataFrame([(1, "f", 1, "x7::Quiet Harbour (1995)::Drama"), (2, "f", 2, "1:: quiet harbor (1995) ::"), (3, "f", 3, "9::QUIET HARBOR (1995)\r")], "line_id bigint, file_name string, line_no bigint, line string")
    movies = spark.createDataFrame([(1, "Quiet Harbor (1995)", None), (2, "Quiet Harbor (1995) ", None), (3, "Other", None)], "movie_id bigint, title string, genres string")
    got = sorted((r.line_id, r.movie_id, r.distance) for r in ingest.match_titles(lines, movies).collect())
    assert got == [(1, 1, 1), (1, 2, 1), (3, 1, 0), (3, 2, 0)]
    catalog = [(r.movie_id, r.title.strip().lower()) for r in tables.movies(spark, sf_mid).collect()]
    found = ingest.catalog_title_match(spark, sf_mid).collect()
    for line in found[:5]:
        own = {m: d for m, t in catalog if (d := distance(line.title.lower(), t)) <= 2}
        assert own == {r.movie_id: r.distance for r in found if r.line_id == line.line_id}
