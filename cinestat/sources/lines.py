"""Parsers for delimited export lines (``user::movie::rating::ts``) and
catalog update lines (``movie::title::genres``).

Each parser adds typed columns and a ``reason`` column: NULL for a good
line, else the first check it fails.  Good lines and the quarantine are two
filters of the same projection, so every line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.functions.numeric import is_star
from cinestat.functions.text import drop_trailing_cr, is_digits, split_fixed, strip_space
from cinestat.session import new_run_dir
from cinestat.sources.artifacts import load_table, save_table

RATING_FIELDS = 4
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
_EPOCH_SECONDS = r"^[0-9]{1,10}\z"


def _reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for failed, name in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def _is_id(text: Column) -> Column:
    """Decimal digits that fit a 64-bit integer."""
    return is_digits(text) & text.try_cast("bigint").isNotNull()


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Type rating export lines.

    A line loses one trailing carriage return and the white space at both
    ends, then splits on ``::``.  A good line has four fields: user and
    movie ids of decimal digits that fit 64 bits, a decimal rating on the star scale ('4' and
    '4.0' alike) and epoch seconds of one to ten digits.  Reasons, first
    match wins: blank, field_count, bad_id, bad_rating, bad_timestamp.
    """
    text = strip_space(drop_trailing_cr(F.col("line")))
    parts = F.split(text, "::", -1)
    f = [F.get(parts, i) for i in range(RATING_FIELDS)]
    rating_num = F.when(f[2].rlike(_DECIMAL), f[2].try_cast("double"))
    reason = _reason(
        (text == "", "blank"),
        (F.size(parts) != RATING_FIELDS, "field_count"),
        (~(_is_id(f[0]) & _is_id(f[1])), "bad_id"),
        (~F.coalesce(is_star(rating_num), F.lit(False)), "bad_rating"),
        (~f[3].rlike(_EPOCH_SECONDS), "bad_timestamp"),
    )
    return lines.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        f[0].try_cast("bigint").alias("user_id"),
        f[1].try_cast("bigint").alias("movie_id"),
        rating_num.alias("rating"),
        f[3].try_cast("bigint").alias("ts"),
    )


def good_rating_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "file_name", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")


def movie_line_fields(lines: DataFrame) -> DataFrame:
    """Split catalog lines into exactly three raw fields.

    ``f1`` is before the first ``::``, ``f2`` between the first and second,
    ``f3`` the rest (later ``::`` kept); missing fields are ''.  Nothing is
    trimmed except for ``movie_id``, which is ``f1`` without surrounding
    white space as a number when it is decimal digits.
    """
    f1, f2, f3 = split_fixed(F.col("line"), "::", 3)
    id_text = strip_space(f1)
    return lines.select(
        "line_id",
        f1.alias("f1"),
        f2.alias("f2"),
        f3.alias("f3"),
        F.when(is_digits(id_text), id_text.try_cast("bigint")).alias("movie_id"),
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Type catalog update lines.

    A line loses one trailing carriage return, splits into three fields and
    each field is trimmed.  Reasons, first match wins: blank (nothing left
    after trimming), bad_id (id not decimal digits or too large for 64 bits), no_title.
    """
    text = drop_trailing_cr(F.col("line"))
    f1, f2, f3 = (strip_space(c) for c in split_fixed(text, "::", 3))
    reason = _reason(
        (strip_space(text) == "", "blank"),
        (~_is_id(f1), "bad_id"),
        (f2 == "", "no_title"),
    )
    return lines.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        F.when(is_digits(f1), f1.try_cast("bigint")).alias("movie_id"),
        f2.alias("title"),
        f3.alias("genres"),
    )


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """file_name (full path), line_no (1-based), line for every line of the
    text files matching ``pattern``, e.g. ``ratings.dat`` exports.

    Large files are read in blocks by many tasks.  The lines are written once
    with their place in their block; the line counts of a file's earlier
    blocks then give exact line numbers.  A trailing newline adds no empty
    last line, and carriage returns stay in the line for the parsers.
    """
    path = new_run_dir(spark, "text-lines")
    places = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block")]
    raw = spark.read.option("lineSep", "\n").text(pattern)
    save_table(raw.select(*places, F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), path)
    lines = load_table(spark, path)
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(shifts, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` unique per (file_name, line_no), stable across runs."""
    return lines.select(
        F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line"
    )
