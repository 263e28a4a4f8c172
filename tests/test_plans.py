"""Physical-plan checks: relational queries stay in the JVM, filters and
column pruning reach the Parquet scan, and ranking needs no per-user window."""

import contextlib
import io

import pytest

from cinestat.operators import recommend
from cinestat.plans import exploration, ingest, modeling

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        exploration.user_rating_stats,
        exploration.movie_rating_stats,
        exploration.interval_by_genre,
        exploration.interval_by_hour,
        exploration.ratings_with_movies,
        exploration.distinct_rated_titles,
        exploration.movie_rating_profile,
        exploration.rating_trend_by_month,
        exploration.user_genre_affinity,
        exploration.top_movies_by_genre,
        exploration.movie_popularity_trend,
        ingest.rating_line_quarantine,
        ingest.catalog_line_quarantine,
        ingest.movie_line_fields,
    ],
)
def test_relational_queries_run_in_the_jvm(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert not [op for op in PYTHON_OPERATORS if op in text]


def test_quality_report_runs_in_the_jvm(spark, sf_small):
    from cinestat.operators.clean import quality_report
    from cinestat.sources import tables

    text = plan_text(quality_report(tables.ratings_log(spark, sf_small), tables.movies(spark, sf_small)))
    assert not [op for op in PYTHON_OPERATORS if op in text]


def test_filters_and_pruning_reach_the_scan(spark, sf_small):
    text = plan_text(exploration.user_rating_stats(spark, sf_small))
    scan = text[text.index("Scan parquet") :]
    assert "In(rating, [0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0])" in scan
    read = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "logged_at" not in read


def test_ranking_has_no_window_by_user(spark, sf_small):
    holdout = modeling.model_run(spark, sf_small).table(spark, "scored").where("split = 'holdout'")
    text = plan_text(recommend.rank_recommendations(holdout))
    window_args = [line for line in text.splitlines() if "windowspecdefinition" in line]
    # One window only, and it sums the per-(user, partition) row counts:
    # it runs over the small span table, never over the rating rows.
    assert len(window_args) == 1
    assert "sum(_cnt" in window_args[0]


def test_top_movies_limit_each_genre_before_the_shuffle(spark, sf_small):
    text = plan_text(exploration.top_movies_by_genre(spark, sf_small))
    tree = text[: text.index("\n(1) ")].splitlines()
    # The rank filter becomes a group limit on both sides of the exchange:
    # Final above it, Partial below it.
    limits = [i for i, line in enumerate(tree) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line and "Broadcast" not in line]
    assert len(limits) == 2
    assert limits[0] < exchanges[0] < limits[1]


def test_genre_affinity_reads_the_ratings_once_without_a_join_on_user(spark, sf_small):
    text = plan_text(exploration.user_genre_affinity(spark, sf_small))
    tree = text[: text.index("\n(1) ")]
    assert tree.count("Scan parquet") == 2  # the ratings log and the catalog, once each
    assert "SortMergeJoin" not in tree
