"""Blocked Bloom filter built and probed with DataFrame functions only.

Every key belongs to one 64-bit block and sets four bits in it.  The filter
has a fixed number of blocks whatever the number of keys: more keys only let
more false hits through, so a caller always removes those by an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 16


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """Four bits of a 64-bit word, each named by two hexadecimal digits of a second hash."""
    digits = F.lpad(F.hex(F.xxhash64(key, F.lit("bits"))), 16, "0")
    bits = F.transform(F.array(*[F.lit(i) for i in (1, 5, 9, 13)]), lambda i: F.conv(F.substring(digits, i, F.lit(2)), 16, 10).cast("int") % 64)
    return F.aggregate(bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))


def bloom_filter(keys: DataFrame, key: str, blocks: int = BLOCKS) -> Column:
    """The filter of the values of ``keys[key]``: a scalar array of ``blocks`` words."""
    words = keys.groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_mask(F.col(key))).alias("word"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(words, "block", "left").select("block", F.coalesce("word", F.lit(0).cast("long")).alias("word"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("block", "word"))), lambda x: x["word"])
    return filled.agg(ordered.alias("words")).scalar()


def might_contain(words: Column, key: Column, blocks: int = BLOCKS) -> Column:
    """False only for keys that were not put in the filter."""
    mask = _mask(key)
    return F.get(words, _block(key, blocks)).bitwiseAND(mask) == mask
