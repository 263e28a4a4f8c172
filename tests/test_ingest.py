"""Ingest and merge queries against their DuckDB statements, plus the
idempotence and batch-order laws of the merges."""

import pytest
from pyspark.sql import functions as F

from cinestat.operators import clean, upsert
from cinestat.plans import ingest

QUERIES = [
    "rating_line_quarantine",
    "ratings_file_ingest",
    "movie_line_fields",
    "catalog_line_quarantine",
    "catalog_update_merge",
    "ratings_log_clean_load",
    "current_ratings_upsert",
    "incremental_stats_refresh",
]


def test_every_line_lands_once(spark, data_root):
    folder = f"{data_root}/odd"
    good = ingest.ratings_file_ingest(spark, folder).select("line_id")
    bad = ingest.rating_line_quarantine(spark, folder).select("line_id")
    total = spark.read.parquet(f"{folder}/rating_lines.parquet").count()
    both = good.unionByName(bad)
    assert both.count() == total == both.distinct().count()


def test_parse_cases(spark):
    # Made-up export lines covering each rejection reason.
    rows = [
        (1, "f", 1, "7::42::3.5::1000000000"),
        (2, "f", 2, " 7::42::4::1000000000\r"),
        (3, "f", 3, "userId::movieId::rating::timestamp"),
        (4, "f", 4, "   "),
        (5, "f", 5, "7:42::3::100"),
        (6, "f", 6, "7::42::3,5::100"),
        (7, "f", 7, "7::42::4.25::100"),
        (8, "f", 8, "7::42::4::1000000000000"),
        (9, "f", 9, "7\t42\t4\t100"),
        (10, "f", 10, "7::42::NaN::100"),
        (11, "f", 11, "7::42::4.0::100::9"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    from cinestat.sources.lines import parse_rating_lines

    got = {r["line_id"]: (r["reason"], r["rating"]) for r in parse_rating_lines(lines).collect()}
    assert got[1] == (None, 3.5)
    assert got[2] == (None, 4.0)
    assert got[3][0] == "bad_id"
    assert got[4][0] == "blank"
    assert got[5][0] == "field_count"
    assert got[6][0] == "bad_rating"
    assert got[7][0] == "bad_rating"
    assert got[8][0] == "bad_timestamp"
    assert got[9][0] == "field_count"
    assert got[10][0] == "bad_rating"
    assert got[11][0] == "field_count"


def test_current_ratings_rerun_and_batches(spark, tmp_path):
    events = spark.createDataFrame(
        [
            (1, 10, 100, 3.0, 50),
            (2, 10, 100, 4.0, 70),
            (3, 10, 100, 5.0, 70),  # same ts, greater event wins
            (4, 11, 100, 2.0, 10),
            (5, 10, 101, 1.0, 90),
        ],
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    path = str(tmp_path / "current")
    ingest.apply_events(spark, events.where("event_id in (3, 5)"), path)
    ingest.apply_events(spark, events.where("event_id in (1, 2, 4)"), path)
    once = sorted(tuple(r) for r in ingest.apply_events(spark, events, path).collect())
    again = sorted(tuple(r) for r in ingest.apply_events(spark, events, path).collect())
    assert once == again
    assert once == sorted([(10, 100, 5.0, 70, 3, 3), (11, 100, 2.0, 10, 4, 1), (10, 101, 1.0, 90, 5, 1)])
    direct = sorted(tuple(r) for r in upsert.current_ratings(events).collect())
    assert direct == once


def test_catalog_merge_is_idempotent(spark, tmp_path, data_root):
    folder = f"{data_root}/sf0.01"
    movies = spark.read.parquet(f"{folder}/movies.parquet")
    lines = spark.read.parquet(f"{folder}/movie_lines.parquet")
    first = ingest.apply_catalog_updates(movies, lines, str(tmp_path / "a"))
    second = ingest.apply_catalog_updates(first, lines, str(tmp_path / "b"))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_ingest_rerun_adds_nothing(spark, tmp_path, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/rating_lines.parquet")
    path = str(tmp_path / "r")
    n1 = ingest.ingest_rating_lines(lines, path).count()
    n2 = ingest.ingest_rating_lines(lines.where(F.col("line_no") > 0), path).count()
    assert n1 == n2


def test_file_in_two_parts_keeps_its_lines_and_name(spark, tmp_path):
    # Made-up export lines; the last one has an id too large for 64 bits.
    rows = [(1, "0012", 1, "7::42::3.5::1000"), (2, "0012", 2, "8::42::4::1001"), (3, "0012", 3, "99999999999999999999::42::4::1001")]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    ingest.ingest_rating_lines(lines.where("line_id = 1"), str(tmp_path / "r"))
    got = ingest.ingest_rating_lines(lines.where("line_id > 1"), str(tmp_path / "r")).collect()
    assert sorted((r.line_id, r.file_name) for r in got) == [(1, "0012"), (2, "0012")]


@pytest.mark.parametrize("stop_after", ["current", "applied"])
def test_merge_survives_a_crash_after_each_write(spark, tmp_path, monkeypatch, stop_after):
    events = spark.createDataFrame([(1, 10, 100, 3.0, 50), (2, 10, 100, 4.0, 70), (3, 11, 100, 2.0, 10)], "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint")
    path = str(tmp_path / "current")
    ingest.apply_events(spark, events.where("event_id = 1"), path)
    whole = ingest.versions.publish

    def dies(spark, path, tables):
        written = dict(list(tables.items())[: list(tables).index(stop_after) + 1])
        monkeypatch.setattr(ingest.versions, "MARKER", "_never")
        try:
            whole(spark, path, written)
        finally:
            monkeypatch.setattr(ingest.versions, "MARKER", "_PUBLISHED")
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest.versions, "publish", dies)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.apply_events(spark, events, path)
    monkeypatch.setattr(ingest.versions, "publish", whole)
    got = sorted(tuple(r) for r in ingest.apply_events(spark, events, path).collect())
    assert got == [(10, 100, 4.0, 70, 2, 2), (11, 100, 2.0, 10, 3, 1)]


def test_raw_text_files_parse_like_the_table(spark, tmp_path):
    from cinestat.sources.lines import parse_rating_lines, read_text_lines, with_line_ids

    # Made-up export files with a header, a CR line ending and a blank line.
    (tmp_path / "a.dat").write_text("userId::movieId::rating::timestamp\n7::42::3.5::1000000000\r\n\n8::1::4::5\n")
    (tmp_path / "b.dat").write_text("9::2::five::7")
    lines = read_text_lines(spark, str(tmp_path / "*.dat"))
    assert {r.file_name.rsplit("/", 1)[0].removeprefix("file:").replace("//", "/") for r in lines.collect()} == {str(tmp_path)}
    lines = lines.withColumn("file_name", F.substring_index("file_name", "/", -1))
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [
        ("a.dat", 1, "userId::movieId::rating::timestamp"),
        ("a.dat", 2, "7::42::3.5::1000000000\r"),
        ("a.dat", 3, ""),
        ("a.dat", 4, "8::1::4::5"),
        ("b.dat", 1, "9::2::five::7"),
    ]
    parsed = {(r["file_name"], r["line_no"]): r["reason"] for r in parse_rating_lines(with_line_ids(lines)).collect()}
    assert parsed == {("a.dat", 1): "bad_id", ("a.dat", 2): None, ("a.dat", 3): "blank", ("a.dat", 4): None, ("b.dat", 1): "bad_rating"}


def test_large_text_file_is_read_in_blocks(spark, tmp_path):
    from cinestat.sources.lines import read_text_lines

    text = [f"{i}::{'x' * (i % 50)}" for i in range(3000)]
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "same.dat").write_text("\n".join(text) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        assert spark.read.text(str(tmp_path / "*/same.dat")).rdd.getNumPartitions() > 10
        rows = read_text_lines(spark, str(tmp_path / "*/same.dat")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r.file_name for r in rows}) == 2
    assert sorted((r.line_no, r.line) for r in rows) == sorted((i + 1, line) for i, line in enumerate(text) for _ in "ab")


def test_copies_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 50)
    ids = [*range(400), *range(0, 400, 7)]
    rows = [(i, i % 9, i % 5, 3.5, 1000 + i, None) for i in ids]
    log = spark.createDataFrame(rows, "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, logged_at timestamp")
    valid = clean.valid_ratings(log.coalesce(1))
    sizes = [r["count"] for r in valid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400
    assert len(sizes) > 5 and max(sizes) < 100
