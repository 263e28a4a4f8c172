"""Structured Streaming versions of the ingest and state-keeping jobs.

The rating log is read as a file stream (new Parquet files in a folder are
new micro-batches).  All jobs run with a checkpoint location, so stopping
and restarting resumes from the saved offsets and state, and every sink
write is idempotent per micro-batch: a batch replayed after a failure
overwrites exactly what its first attempt wrote.

* ``ingest_stream`` drops repeated deliveries with streaming
  de-duplication on ``event_id`` (the state remembers every id seen, so a
  copy arriving any time later is dropped; nothing is dropped for being
  late) and appends valid events to the clean table, invalid ones to the
  quarantine, each partitioned by batch id.
* ``current_ratings_stream`` and ``movie_stats_stream`` keep per-key state
  in a streaming aggregation (update mode).  Each micro-batch appends the
  new state of the keys it changed, under its batch id, to a change table,
  so a batch costs what it changed, never a rewrite of the table; the
  current table is the row of the latest batch per key
  (``latest_per_key``, a partially aggregated ``max_by``, so a hot key costs
  one partial row per task).  ``snapshot_changes`` compacts a change table
  into a new snapshot folder so readers skip the batches it covers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.numeric import sd_from_sums
from cinestat.operators.clean import LOG_COLUMNS, invalid_reason, is_invalid_rating, is_valid_rating
from cinestat.schema import RATINGS_LOG, SENTINEL
from cinestat.session import RECOMMENDED_CONF
from cinestat.sources.artifacts import load_document, save_document


def log_stream(spark: SparkSession, source: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """The rating log as a stream.  ``source`` is a folder of Parquet files
    or a glob of files inside one folder.  A micro-batch takes files up to
    ``batch_bytes``, so state is committed per amount of data, not per file."""
    reader = spark.readStream.schema(RATINGS_LOG).option("maxBytesPerTrigger", batch_bytes)
    if any(ch in source for ch in "*?[{"):
        reader = reader.option("basePath", os.path.dirname(source))
    return reader.parquet(source)


# State has an entry per event, too many for the executors' memory, so RocksDB
# keeps it on disk; counting the entries would read each key before it is written.
STATE_SETTINGS = {
    name: RECOMMENDED_CONF[name]
    for name in ("spark.sql.streaming.stateStore.providerClass", "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows")
}


def _run(spark: SparkSession, writer, checkpoint: str, available_now: bool = True) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        query = writer.start()  # keeps the settings of this moment
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def _write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_stream(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Clean-table ingest of a log stream until no input is left."""
    events = stream.dropDuplicates(["event_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(is_valid_rating()).select(*LOG_COLUMNS)
        invalid = batch.where(is_invalid_rating()).select(*LOG_COLUMNS, invalid_reason().alias("reason"))
        batch.persist()  # one de-duplication serves both writes
        _write_batch_partition(valid, batch_id, table)
        _write_batch_partition(invalid, batch_id, quarantine)
        batch.unpersist()

    _run(stream.sparkSession, events.writeStream.foreachBatch(write), checkpoint)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*LOG_COLUMNS)


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the latest batch for each key of a change table."""
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


CURRENT_KEYS, CURRENT_VALUES = ["user_id", "movie_id"], ["rating", "ts", "event_id", "versions"]
MOVIE_KEYS, MOVIE_VALUES = ["movie_id"], ["n", "total", "total_sq"]


def snapshot_changes(spark: SparkSession, table: str, snapshot: str, keys: list[str], values: list[str]) -> None:
    """Compact a change table into a snapshot at ``snapshot`` (a new folder).

    ``rows`` holds the latest row per key with its batch id and ``upto`` the
    last batch id covered.  Reading the snapshot with the change table's
    later batches (``changes_since``) gives the same current table while
    the older batch partitions are never listed or read again.
    """
    changes = spark.read.parquet(table)
    upto = changes.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    covered = changes.where(F.col("batch_id") <= F.lit(upto))
    rows = latest_per_key(covered, keys, values + ["batch_id"])
    rows.write.mode("overwrite").parquet(f"{snapshot}/rows")
    save_document(spark, str(int(upto)), f"{snapshot}/upto")


def changes_since(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """The change rows a reader needs: all of them, or the snapshot's rows
    plus the batches after it (pruned by the batch-id partition)."""
    changes = spark.read.parquet(table)
    if not snapshot:
        return changes
    upto = int(load_document(spark, f"{snapshot}/upto"))
    rows = spark.read.parquet(f"{snapshot}/rows")
    later = changes.where(F.col("batch_id") > F.lit(upto))
    return rows.unionByName(later.select(*rows.columns))


def current_ratings_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep each (user, movie)'s newest valid rating and its version count."""
    events = stream.where(is_valid_rating()).dropDuplicates(["event_id"])
    state = events.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "event_id", "rating")).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )
    rows = state.select("user_id", "movie_id", "v.rating", "v.ts", "v.event_id", "versions")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, batch_id, table)

    _run(stream.sparkSession, rows.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_current_ratings(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """The current rating of each (user, movie) from the change table."""
    return latest_per_key(changes_since(spark, table, snapshot), CURRENT_KEYS, CURRENT_VALUES)


def movie_stats_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep per-movie count, sum and sum of squares of valid ratings."""
    events = stream.where(is_valid_rating()).dropDuplicates(["event_id"])
    r = F.col("rating")
    state = events.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("total"), F.sum(r * r).alias("total_sq")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, batch_id, table)

    _run(stream.sparkSession, state.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_movie_stats(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """movie_id, n, mean, sd, se with the sentinel for one rating."""
    t = latest_per_key(changes_since(spark, table, snapshot), MOVIE_KEYS, MOVIE_VALUES)
    sd = sd_from_sums("n", "total", "total_sq")
    return t.select(
        "movie_id",
        "n",
        (F.col("total") / F.col("n")).alias("mean"),
        F.coalesce(sd, F.lit(SENTINEL)).alias("sd"),
        F.coalesce(sd / F.sqrt("n"), F.lit(SENTINEL)).alias("se"),
    )
