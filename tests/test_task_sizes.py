"""Jobs bound what a task holds, whatever the session's settings."""

from pyspark.sql import functions as F

from cinestat import session
from cinestat.session import TASK_SIZES, checkpointed
from cinestat.sources import versions
from cinestat.sources.artifacts import load_table, save_table


def test_written_steps_read_little_per_task(spark, tmp_path, monkeypatch):
    spark.range(0, 600, numPartitions=12).write.parquet(f"{tmp_path}/in")
    before = [spark.conf.get(name) for name in TASK_SIZES]
    monkeypatch.setattr(session, "TASK_BYTES", 1 << 20)
    rows = load_table(spark, f"{tmp_path}/in")
    assert checkpointed(rows).rdd.getNumPartitions() >= 12
    save_table(rows, f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("part-*"))) >= 12
    assert load_table(spark, f"{tmp_path}/out").count() == 600
    assert [spark.conf.get(name) for name in TASK_SIZES] == before


def test_large_shuffles_of_written_steps_are_cut_further(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 1 << 20)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = spark.range(0, 1_500_000, numPartitions=4).groupBy(F.rand(1).alias("key")).count()
    assert checkpointed(groups).rdd.getNumPartitions() > parts
    versions.publish(spark, f"{tmp_path}/stored", {"groups": groups})
    assert len(list((tmp_path / "stored").glob("v*/groups/part-*"))) > parts
    assert spark.conf.get(session.FIRST_PARTS, None) is None
