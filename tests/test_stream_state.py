"""Streams keep their state where it may outgrow the executors' memory."""

from datetime import datetime

from cinestat.schema import RATINGS_LOG
from cinestat.streaming import jobs


def test_stream_state_is_kept_on_disk(spark, tmp_path):
    rows = [(e, e % 3, 1, 4.0, 100 + e, datetime(2001, 1, 1)) for e in range(9)]
    spark.createDataFrame(rows, RATINGS_LOG).write.parquet(f"{tmp_path}/log")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    jobs.current_ratings_stream(jobs.log_stream(spark, f"{tmp_path}/log"), f"{tmp_path}/current", f"{tmp_path}/checkpoint")
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.get(provider) == before
    found = jobs.read_current_ratings(spark, f"{tmp_path}/current").select("user_id", "event_id", "versions").collect()
    assert sorted(map(tuple, found)) == [(0, 6, 3), (1, 7, 3), (2, 8, 3)]
