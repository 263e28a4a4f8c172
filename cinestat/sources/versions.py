"""Tables that change in published versions.

Every change writes its tables to a new folder and publishes that folder in
one last step, by creating a marker file in it.  Readers see published
versions only, so a job that dies in between leaves the stored tables as they
were, and its rerun starts from them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cinestat.session import small_tasks

MARKER = "_PUBLISHED"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in files or []]


def published(spark: SparkSession, path: str) -> list[str]:
    """Folders of the published versions, oldest first; none before the first change."""
    return sorted(f.removesuffix(f"/{MARKER}") for f in _found(spark, f"{path}/v*/{MARKER}"))


def publish(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` as the next version and publish it."""
    taken = [int(re.search(r"/v(\d+)$", f)[1]) for f in _found(spark, f"{path}/v*")]
    folder = f"{path}/v{max(taken, default=0) + 1:012d}"
    with small_tasks(spark):
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKER}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()


def read_latest(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """The table as the last published version has it; None before the first."""
    versions = published(spark, path)
    return spark.read.parquet(f"{versions[-1]}/{name}") if versions else None


def read_all(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """The rows that all published versions have added; None before the first."""
    versions = published(spark, path)
    return spark.read.parquet(*[f"{v}/{name}" for v in versions]) if versions else None
