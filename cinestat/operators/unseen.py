"""The best movies that a user has not rated, for all users at once.

A linear model without interaction terms scores a movie for a user as a user
part plus a movie part, so all users share one order of movies.  A user's
list is the first places of that order that they have not rated; pairs of
users and unrated movies are never formed.

Both parts are rounded to multiples of 2**-40.  Their sum is then exact, so
movies tie for one user exactly if they tie for all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.features import MOVIE_SIDE_COLUMNS, USER_SIDE_COLUMNS, filled
from cinestat.operators.linear import LinearFit
from cinestat.operators.recommend import rank_within
from cinestat.session import checkpointed

#: Places of the common order that the first round looks at, and how many times more each further one does.
FIRST_PLACES, GROWTH = 1024, 16
#: A part of the order with so many places at most is sent to every task.
BROADCAST_PLACES = 1 << 17

_GRID = float(1 << 40)


def on_grid(value: Column) -> Column:
    return F.rint(value * _GRID) / _GRID


def score_parts(fit: LinearFit, calendar: dict[str, Column]) -> tuple[Column, Column]:
    """The user part (with intercept and calendar terms) and the movie part of the model's value.

    ``calendar`` has the calendar features at one moment.  A part is NULL if
    one of its features is.
    """
    sides: dict[bool, list[Column]] = {False: [F.lit(float(fit.intercept))], True: [F.lit(0.0)]}
    for term, weight in zip(fit.terms, fit.coef, strict=True):
        value = calendar[term] if term in calendar else filled(term)
        if term not in calendar and term not in MOVIE_SIDE_COLUMNS + USER_SIDE_COLUMNS:
            raise ValueError(f"{term} belongs neither to a user, to a movie nor to a moment")
        sides[term in MOVIE_SIDE_COLUMNS].append(F.lit(float(weight)) * value.cast("double"))
    user, movie = (on_grid(reduce(lambda a, b: a + b, sides[k])) for k in (False, True))
    return user, movie


def first_unseen(places: DataFrame, n_places: int, users: DataFrame, seen: DataFrame, k: int = 10, first: int = FIRST_PLACES) -> DataFrame:
    """user_id, rank and place of every user's ``k`` first places that are not ``seen``.

    ``places`` (movie_id, place) numbers the movies from 1; ``users`` has one
    row per user_id; ``seen`` (user_id, movie_id) may repeat pairs.  Most
    users find their places among the first ones, so only ratings of those
    movies are looked at; the users left over are tried with more places.
    """
    found, size = [], first
    while True:
        size = min(size, n_places)
        top = places.where(F.col("place") <= size).select("movie_id", "place")
        taken = seen.join(F.broadcast(top) if size <= BROADCAST_PLACES else top, "movie_id").select("user_id", "place")
        if found:
            taken = taken.join(users, "user_id", "left_semi")
        taken = taken.distinct().unionByName(users.select("user_id", F.lit(0).alias("place")))
        # A user's rows: place 0, then the seen places.  Ahead of the i-th seen place are place - i unseen ones.
        own = Window.partitionBy("user_id").orderBy("place")
        gaps = taken.select("user_id", "place", (F.row_number().over(own) - 1).alias("i"), F.lead("place", 1, size + 1).over(own).alias("next"))
        ahead, last = F.col("place") - F.col("i"), F.least(F.lit(k), F.col("next") - 1 - F.col("i"))
        ranks = F.when(last > ahead, F.sequence(ahead + 1, last))
        lists = checkpointed(gaps.where(ahead < k).select("user_id", "i", F.explode(ranks).alias("rank")).select("user_id", "rank", (F.col("rank") + F.col("i")).alias("place")))
        if size == n_places:
            return reduce(DataFrame.unionByName, [*found, lists])
        full = lists.where(F.col("rank") == k).select("user_id")
        found.append(lists.join(full, "user_id", "left_semi"))
        users = checkpointed(users.join(full, "user_id", "left_anti"))
        if users.isEmpty():
            return reduce(DataFrame.unionByName, found)
        size *= GROWTH


def recommend_unseen(movies: DataFrame, users: DataFrame, seen: DataFrame, k: int = 10, first: int = FIRST_PLACES) -> DataFrame:
    """user_id, rank, movie_id, title and raw of every user's ``k`` best unseen movies.

    ``movies`` (movie_id, title, movie_part) are the candidates, ``users``
    (user_id, user_part) get a list each, and both parts lie on the grid.
    Higher sums come first, ties go to the smaller movie_id, and a list ends
    early only when the candidates run out.  Rows with a NULL part take no part.
    """
    candidates = movies.where(F.col("movie_part").isNotNull()).withColumn("all", F.lit(1))
    places = checkpointed(rank_within(candidates, "all", [F.desc("movie_part"), F.col("movie_id")], "place").drop("all"))
    users = users.where(F.col("user_part").isNotNull())
    lists = first_unseen(places, places.count(), users.select("user_id"), seen, k, first)
    return lists.join(places, "place").join(users, "user_id").select("user_id", "rank", "movie_id", "title", (F.col("user_part") + F.col("movie_part")).alias("raw"))
