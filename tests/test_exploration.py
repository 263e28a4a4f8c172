"""Exploratory queries against their DuckDB statements at sf0.01."""

import pytest

from cinestat.plans import exploration
from cinestat.plans.common import read_sql
from tests.helpers import assert_same_rows

QUERIES = [
    "user_rating_stats",
    "movie_rating_stats",
    "item_popularity",
    "user_activity",
    "rating_histogram",
    "genre_rating_stats",
    "distinct_rated_titles",
    "ratings_with_movies",
    "movie_release_year",
    "movie_title_words",
    "rating_calendar_parts",
    "movie_rating_profile",
    "interval_by_month",
    "interval_by_day",
    "interval_by_weekday",
    "interval_by_hour",
    "interval_by_rating_year",
    "interval_by_release_year",
    "interval_by_title_words",
    "interval_by_genre",
    "rating_quality_report",
    "rating_trend_by_month",
    "genre_rating_by_year",
    "top_movies_by_genre",
    "user_genre_affinity",
]


ODD_ROW_QUERIES = [
    "interval_by_genre",
    "genre_rating_stats",
    "rating_quality_report",
    "movie_title_words",
    "top_movies_by_genre",
    "user_genre_affinity",
    "rating_trend_by_month",
    "genre_rating_by_year",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_density_matches_sql(spark, data_root, scale):
    from cinestat.plans import modeling

    folder = f"{data_root}/{scale}"
    assert_same_rows(modeling.rating_density(spark, folder), folder, read_sql(modeling.__file__, "rating_density"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exploration_run_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    df = exploration.exploration_tables_run(spark, folder)
    assert_same_rows(df, folder, read_sql(exploration.__file__, "exploration_tables_run"))


@pytest.mark.parametrize("name,key", [("movie_popularity_trend", "movie_id"), ("user_activity_trend", "user_id")])
def test_trends_have_one_point_per_entity_and_a_band(spark, sf_mid, name, key):
    from cinestat.operators.clean import valid_ratings
    from cinestat.sources import tables

    rows = getattr(exploration, name)(spark, sf_mid).collect()
    entities = valid_ratings(tables.ratings_log(spark, sf_mid)).select(key).distinct().count()
    assert len(rows) == entities == len({r[key] for r in rows})
    assert all(r["lower"] <= r["fit"] <= r["upper"] for r in rows)
