"""Find texts that hold benchmark passages, with some words exchanged.

Spaced seeds are fixed masks over ``SPAN`` words in a row; a mask's hash
ignores the words at its open places, so an exchanged word spoils few seeds.
Hashes of benchmark and training texts are joined, and around every hit the
aligned words are compared: a match is a stretch of ``2 * REACH + SPAN`` words
(or the whole item, if shorter) with at least ``AGREE`` of them equal.  An
item of fewer than ``SPAN`` words has no such mask: its whole word sequence is
looked for as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.common import word_count
from cinestat.llm.words import mix, text_pieces, word_hashes

#: Places of a span that a mask compares.
MASKS = ("11101011", "11010111", "10111101")
SPAN = 8
REACH = 4
AGREE = 0.8
#: Bits of the fixed-size table that tells which hashes the benchmark may have.
TABLE_BITS = 24


def _seeds(column: pa.Array, masks: list[str], whole: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece and mask: first text, words, word offsets, seed positions and their hashes.

    With ``whole``, masks shorter than ``SPAN`` fit texts of their length only.
    """
    for first, data, offsets in text_pieces(column):
        words, bounds = word_hashes(data, offsets)
        begins, ends = (np.repeat(x, np.diff(bounds)) for x in (bounds[:-1], bounds[1:]))
        for number, mask in enumerate(masks):
            if len(words) < len(mask):
                continue
            fits = np.arange(len(words)) + len(mask) <= ends
            if whole and len(mask) < SPAN:
                fits &= ends - begins == len(mask)
            positions = np.flatnonzero(fits)
            hashes = np.full(len(words) - len(mask) + 1, number + 1, np.uint64)
            for i, place in enumerate(mask):
                if place == "1":
                    hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(hashes)]
            yield first, words, bounds, positions, mix(hashes[positions])


def _contexts(words: np.ndarray, bounds: np.ndarray, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Words around each seed; 0 where the text has begun or ended."""
    around = positions[:, None] + np.arange(-REACH, SPAN + REACH)
    inside = (around >= bounds[text][:, None]) & (around < bounds[text + 1][:, None])
    return np.where(inside, words[np.clip(around, 0, len(words) - 1)], np.uint64(0)).view(np.int64)


def _seed_table(texts: DataFrame, key: str, masks: list[str], wanted: np.ndarray | None) -> DataFrame:
    """Seeds as (key, seed, context); with ``wanted``, only those whose bit is set."""
    kind = dict(texts.dtypes)[key]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds, positions, hashes in _seeds(batch.column("text"), masks, wanted is None):
                if wanted is not None:
                    at = hashes >> np.uint64(64 - TABLE_BITS)
                    hit = (wanted[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    positions, hashes = positions[hit], hashes[hit]
                text = np.searchsorted(bounds, positions, "right") - 1
                context = _contexts(words, bounds, text, positions)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(positions) + 1, dtype=np.int32) * context.shape[1]), pa.array(context.ravel()))
                ids = batch.column(key).take(pa.array(first + text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64)), lists], [key, "seed", "context"])

    return texts.mapInArrow(rows, f"{key} {kind}, seed long, context array<long>")


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """Fixed-size bit table (2**TABLE_BITS bits) of the seeds' top bits."""
    place = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    word = F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for at, bits in seeds.groupBy(F.expr(f"cast(shiftrightunsigned(seed, {64 - TABLE_BITS + 3}) as int)")).agg(F.bit_or(word)).toLocalIterator():
        table[at] = bits
    return table


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """doc_id, item_id, agreement and hits of every text that holds a passage of an item.

    ``agreement`` is the largest share of equal words around a seed, ``hits``
    the number of seeds that passed.  An item of fewer than ``SPAN`` words
    matches every text that holds all of them in a row, however common they
    are; NULL texts are empty, and items without words match nothing.  Rows that repeat an id count as one text or item.  Other columns
    are ignored; without a match the result is empty.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    n = word_count(F.col("text"))
    short = [row[0] for row in items.select(n.alias("n")).where(F.col("n").between(1, SPAN - 1)).distinct().orderBy("n").collect()]
    masks = [*MASKS, *["1" * n for n in short]]
    tested = _seed_table(items, "item_id", masks, None).distinct()
    found = _seed_table(texts, "doc_id", masks, _bit_table(tested))
    pairs = found.join(tested.withColumnRenamed("context", "passage"), "seed")
    equal = F.aggregate(F.zip_with("context", "passage", lambda a, b: F.when((a == b) & (b != 0), 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    length = F.size(F.filter("passage", lambda b: b != 0))
    return (
        pairs.select("doc_id", "item_id", (equal / length).alias("share"))
        .where(F.col("share") >= AGREE)
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("agreement"), F.count("*").alias("hits"))
    )
