"""Shared inputs of the query functions: each takes a session and the folder
holding the service's tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.clean import valid_ratings
from cinestat.sources import tables


def load_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings, one row per event."""
    return valid_ratings(tables.ratings_log(spark, folder))


def load_movies(spark: SparkSession, folder: str) -> DataFrame:
    return tables.movies(spark, folder)


def input_state(spark: SparkSession, folder: str) -> tuple:
    """Number, size and a hash of paths and times of the rating log's and the catalog's files; no file is opened."""
    files = spark.read.format("binaryFile").load([tables.table_path(folder, name) for name in ("ratings_log", "movies")])
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.sum(each)).first())


def read_sql(module_file: str, name: str) -> str:
    """Text of a ``.sql`` file kept beside a query module."""
    return (Path(module_file).parent / "sql" / f"{name}.sql").read_text()
