"""Readers for the service's tables, with declared schemas.

Declaring the schema avoids inference and lets Catalyst prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``ratings_log``, ``movies``, ``rating_lines``,
    ``movie_lines`` from a folder of Parquet tables."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def ratings_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings_log")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_lines")
