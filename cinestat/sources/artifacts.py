"""Saving and reloading job results: tables as Parquet, small documents
(model parameters) as one-line text files written through Spark, so any
file system the cluster mounts works the same way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.session import small_tasks


# Folders that a task writes to at the same time.
OPEN_FOLDERS = 4


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df``.  A task keeps a file open for each of its first few values
    of ``partition_by``, instead of sorting all its rows by them."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if not partition_by:
        with small_tasks(df.sparkSession):
            writer.parquet(path)
        return
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_FOLDERS))
    try:
        with small_tasks(df.sparkSession):
            writer.partitionBy(partition_by).parquet(path)
    finally:
        conf.set(name, before)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_document(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_document(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())
