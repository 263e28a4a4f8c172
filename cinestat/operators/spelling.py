"""Find texts that differ by at most two typing errors.

If two errors turn one text into another, at least one of its three thirds
survives, at most two places from where it was (Li, Deng, Wang and Feng,
2011).  Texts are joined on such thirds and only these pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = 2
PARTS = ERRORS + 1


def _part(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the i-th part of a text with ``length`` characters."""
    ends = [F.floor(length * k / PARTS).cast("int") for k in (i, i + 1)]
    return ends[0], ends[1] - ends[0]


def _key(length: Column, i: int, text: Column, start: Column, size: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(i).alias("part"), F.substring(text, start + 1, size).alias("piece"))


def similar_texts(queries: DataFrame, texts: DataFrame, query: str, text: str) -> DataFrame:
    """Pairs (``query``, ``text``, distance) of distinct values at most two errors apart.

    An error is one character to insert, delete or replace.  NULL matches nothing.
    """
    known = texts.select(F.col(text)).where(F.col(text).isNotNull()).distinct()
    size = F.length(text)
    index = known.select(text, F.explode(F.array(*[_key(size, i, F.col(text), *_part(size, i)) for i in range(PARTS)])).alias("key"))
    asked = queries.select(F.col(query)).where(F.col(query).isNotNull()).distinct()
    own, keys = F.length(query), []
    for more in range(-ERRORS, ERRORS + 1):  # the other text may be so much longer
        length = own + more
        for i in range(PARTS):
            start, part = _part(length, i)
            for shift in range(-ERRORS, ERRORS + 1):
                inside = (length >= 0) & (start + shift >= 0) & (start + shift + part <= own)
                keys.append(F.when(inside, _key(length, i, F.col(query), start + shift, part)))
    tried = asked.select(query, F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    pairs = tried.join(index, "key").select(query, text).distinct()
    return pairs.withColumn("distance", F.levenshtein(query, text, ERRORS)).where("distance >= 0")
