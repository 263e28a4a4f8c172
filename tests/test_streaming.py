"""Streaming jobs: equal to their batch counterparts, across several
micro-batches, with repeated and late deliveries and a restart."""

import datetime as dt


from cinestat.operators import upsert
from cinestat.operators.clean import valid_ratings
from cinestat.operators.stats import rating_stats
from cinestat.plans import ingest, streams
from cinestat.schema import RATINGS_LOG
from cinestat.streaming import charts, jobs
from tests.helpers import assert_same_rows
from cinestat.plans.common import read_sql


def _log_rows():
    # Made-up log records: copies of events in later files, a late record
    # with an older ts, a re-rating, and invalid records.
    t = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    return [
        [(1, 10, 100, 4.0, 1000, t), (2, 10, 100, 3.0, 2000, t), (3, 11, 101, 5.0, 1500, t), (4, None, 101, 4.0, 10, t)],
        [(1, 10, 100, 4.0, 1000, t), (5, 10, 100, 2.0, 500, t), (6, 12, 101, 4.25, 100, t), (7, 12, 100, 1.5, 50, t)],
        [(2, 10, 100, 3.0, 2000, t), (8, 13, 102, 0.5, 5, t), (3, 11, 101, 5.0, 1500, t)],
    ]


def _land(spark, folder, files):
    for rows in files:
        spark.createDataFrame(rows, RATINGS_LOG).coalesce(1).write.mode("append").parquet(folder)


def test_stream_jobs_match_batch_and_restart(spark, tmp_path):
    files = _log_rows()
    src = str(tmp_path / "src")
    _land(spark, src, files[:2])
    out = str(tmp_path / "out")

    def run_all():
        jobs.ingest_stream(jobs.log_stream(spark, src, batch_bytes=1), f"{out}/clean", f"{out}/q", f"{out}/ck1")
        jobs.current_ratings_stream(jobs.log_stream(spark, src, batch_bytes=1), f"{out}/cur", f"{out}/ck2")
        jobs.movie_stats_stream(jobs.log_stream(spark, src, batch_bytes=1), f"{out}/ms", f"{out}/ck3")

    run_all()
    _land(spark, src, files[2:])  # a third file arrives after the first run
    run_all()
    run_all()  # a restart with nothing new changes nothing

    log = spark.read.schema(RATINGS_LOG).parquet(src)
    valid = valid_ratings(log)
    got = jobs.read_ingested(spark, f"{out}/clean")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, valid.collect()))
    cur = jobs.read_current_ratings(spark, f"{out}/cur")
    assert sorted(map(tuple, cur.collect())) == sorted(map(tuple, upsert.current_ratings(valid).collect()))
    ms = jobs.read_movie_stats(spark, f"{out}/ms")
    want = rating_stats(valid, "movie_id")
    g = {r["movie_id"]: tuple(r)[1:] for r in ms.collect()}
    w = {r["movie_id"]: tuple(r)[1:] for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0]
        for a, b in zip(g[k][1:], w[k][1:]):
            assert abs(a - b) < 1e-9


def test_charts_equal_sql(spark, sf_small):
    assert_same_rows(streams.trending_movies(spark, sf_small), sf_small, read_sql(ingest.__file__, "trending_movies"))


def test_late_ratings_correct_charts_after_a_restart(spark, tmp_path):
    # Made-up log: user 1 rates movie 7 twice in a week; a late file adds day 1 again and a copy.
    t, day = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc), 86400
    first = [(1, 1, 7, 4.0, day, t), (2, 1, 7, 2.0, 3 * day, t), (3, 2, 8, 5.0, 9 * day, t), (4, 2, 8, 5.0, 0, t)]
    late = [(5, 3, 9, 1.0, day, t), (6, 4, 9, 2.0, day, t), (1, 1, 7, 4.0, day, t), (7, 1, None, 3.0, day, t)]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for rows in (first, late):
        _land(spark, src, [rows])
        charts.chart_stream(jobs.log_stream(spark, src, batch_bytes=1), out, size=2)
    rated = {e: (u, m, r, ts // day) for e, u, m, r, ts, _ in first + late if m and ts}.values()
    expected = []
    for d in range(1, 17):
        week = {m: [(u, r) for u, x, r, at in rated if x == m and d - 7 < at <= d] for m in (7, 8, 9)}
        ranked = sorted((-len({u for u, _ in v}), m, sum(r for _, r in v) / len(v)) for m, v in week.items() if v)[:2]
        expected += [(dt.date(1970, 1, 1) + dt.timedelta(d), k + 1, m, -n, mean) for k, (n, m, mean) in enumerate(ranked)]
    assert sorted(map(tuple, charts.read_charts(spark, out).collect())) == expected


def test_latest_per_key_takes_the_newest_batch(spark):
    # Made-up change rows: key 1 changes in batches 0, 3 and 1 (out of order),
    # key 2 is hot with a change in every one of 200 batches.
    rows = [(1, 0, 5.0), (1, 3, 7.0), (1, 1, 6.0)] + [(2, b, float(b)) for b in range(200)]
    changes = spark.createDataFrame(rows, "k bigint, batch_id int, value double")
    got = {r["k"]: r["value"] for r in jobs.latest_per_key(changes, ["k"], ["value"]).collect()}
    assert got == {1: 7.0, 2: 199.0}


def test_snapshot_plus_later_batches_equals_the_whole_change_table(spark, tmp_path):
    files = _log_rows()
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _land(spark, src, files[:2])
    jobs.current_ratings_stream(jobs.log_stream(spark, src, batch_bytes=1), f"{out}/cur", f"{out}/ck1")
    jobs.movie_stats_stream(jobs.log_stream(spark, src, batch_bytes=1), f"{out}/ms", f"{out}/ck2")
    jobs.snapshot_changes(spark, f"{out}/cur", f"{out}/cur_snap", jobs.CURRENT_KEYS, jobs.CURRENT_VALUES)
    jobs.snapshot_changes(spark, f"{out}/ms", f"{out}/ms_snap", jobs.MOVIE_KEYS, jobs.MOVIE_VALUES)
    _land(spark, src, files[2:])  # batches after the snapshot
    jobs.current_ratings_stream(jobs.log_stream(spark, src, batch_bytes=1), f"{out}/cur", f"{out}/ck1")
    jobs.movie_stats_stream(jobs.log_stream(spark, src, batch_bytes=1), f"{out}/ms", f"{out}/ck2")

    whole = sorted(map(tuple, jobs.read_current_ratings(spark, f"{out}/cur").collect()))
    snap = sorted(map(tuple, jobs.read_current_ratings(spark, f"{out}/cur", f"{out}/cur_snap").collect()))
    assert whole == snap
    valid = valid_ratings(spark.read.schema(RATINGS_LOG).parquet(src))
    assert whole == sorted(map(tuple, upsert.current_ratings(valid).collect()))
    a = sorted(map(tuple, jobs.read_movie_stats(spark, f"{out}/ms").collect()))
    b = sorted(map(tuple, jobs.read_movie_stats(spark, f"{out}/ms", f"{out}/ms_snap").collect()))
    assert a == b
