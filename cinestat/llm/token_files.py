"""Token ids in binary files with direct access to every token.

Ids are stored as directly addressable codes (Brisaboa, Ladra and Navarro,
2013).  An id is cut into chunks of eight bits, lowest first; level 0 holds
the first chunk of every id, level 1 the second chunk of those that have one,
and so on.  A bitmap per level tells which ids continue, and a directory of
running counts turns an id's place in one level into its place in the next.
One token is read from a few bytes per level, without decoding its neighbours.

File layout, all numbers little-endian:

1. ``TOKENDAC``, then eight 64-bit integers: range and number of the file,
   texts, tokens, and the sizes of the four levels;
2. text ids (64 bits each), a byte per text that is 1 where the id is
   missing, offsets of the texts among the tokens (64 bits, one more);
3. per level its chunks and, if a further level follows, its bitmap (lowest
   bit first) and directory: the set bits before every 512th bit (64 bits each);
4. a line feed.

Files are in the order of (range, number), and so are the texts in them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.llm.common import saved, text_slices
from cinestat.llm.tokens import token_encoder

MAGIC = b"TOKENDAC"
LEVELS = 4
BLOCK = 512
#: A file is closed once it holds so many tokens.
FILE_TOKENS = 1 << 22


def pack(values: np.ndarray) -> tuple[list[int], bytes]:
    """Directly addressable codes of 32-bit ids: sizes of the levels, and their bytes."""
    values, sizes, parts = values.astype(np.uint32, copy=False), [], []
    while len(values):
        sizes.append(len(values))
        parts.append(values.astype(np.uint8).tobytes())  # the lowest eight bits
        more = values > 255
        values = values[more]
        values >>= np.uint32(8)
        if len(values):
            parts.append(np.packbits(more, bitorder="little").tobytes())
            ends = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64)
            parts.append((np.cumsum(ends) - ends).astype("<i8").tobytes())
    return sizes + [0] * (LEVELS - len(sizes)), b"".join(parts)


class TokenFile:
    """A token file in memory (bytes or a memory map); nothing is decoded before it is asked for."""

    def __init__(self, data):
        self.data = memoryview(data)
        if self.data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        self.range, self.number, self.n_texts, self.n_tokens, *sizes = self._array("<i8", len(MAGIC), 4 + LEVELS).tolist()
        at, self.levels = len(MAGIC) + 8 * (4 + LEVELS) + self.n_texts * 17 + 8, []
        for size, following in zip(sizes, [*sizes[1:], 0], strict=True):
            bits = at + size
            directory = bits + -(-size // 8)
            self.levels.append((size, at, bits if following else None, directory))
            at = directory + 8 * -(-size // BLOCK) if following else bits

    def _array(self, kind: str, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.data, kind, n, at)

    @cached_property
    def text_ids(self) -> list[int | None]:
        at = len(MAGIC) + 8 * (4 + LEVELS)
        missing = self._array("u1", at + 8 * self.n_texts, self.n_texts)
        return [None if m else i for i, m in zip(self._array("<i8", at, self.n_texts).tolist(), missing.tolist(), strict=True)]

    @cached_property
    def offsets(self) -> np.ndarray:
        """Place of every text's first token in this file, and the number of all tokens."""
        return self._array("<i8", len(MAGIC) + 8 * (4 + LEVELS) + 9 * self.n_texts, self.n_texts + 1)

    def _rank(self, level: int, i: int) -> int:
        """Number of ids ahead of place ``i`` of a level that continue in the next one."""
        size, _, bits, directory = self.levels[level]
        block = min(i, size - 1) // BLOCK  # the level's end has no entry of its own
        part = int.from_bytes(self.data[bits + block * BLOCK // 8 : bits + -(-i // 8)], "little") & ((1 << (i - block * BLOCK)) - 1)
        return int(self._array("<i8", directory + 8 * block, 1)[0]) + part.bit_count()

    def token(self, i: int) -> int:
        """The token at place ``i`` of the file."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value = 0
        for level, (_, chunks, bits, _) in enumerate(self.levels):
            value |= self.data[chunks + i] << 8 * level
            if bits is None or not self.data[bits + i // 8] >> i % 8 & 1:
                return value
            i = self._rank(level, i)
        return value

    def tokens(self, first: int, last: int, level: int = 0) -> np.ndarray:
        """The tokens from place ``first`` up to ``last``."""
        (_, chunks, bits, _), first, last = self.levels[level], int(first), int(last)
        values = self._array("u1", chunks + first, last - first).astype(np.uint32)
        if bits is not None and last > first:
            byte = first // 8
            more = np.unpackbits(self._array("u1", bits + byte, -(-last // 8) - byte), bitorder="little")[first - 8 * byte :][: last - first].view(bool)
            values[more] |= self.tokens(self._rank(level, first), self._rank(level, last), level + 1) << np.uint32(8)
        return values


def _file(of_range: int, number: int, ids: list, counts: list[np.ndarray], tokens: list[np.ndarray]) -> bytes:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    joined = np.concatenate(tokens)
    tokens.clear()  # so that a file's tokens are held once
    sizes, codes = pack(joined)
    head = np.array([of_range, number, len(ids), len(joined), *sizes], "<i8")
    missing = np.array([i is None for i in ids], np.uint8)
    return b"".join([MAGIC, head.tobytes(), np.array([i or 0 for i in ids], "<i8").tobytes(), missing.tobytes(), offsets.astype("<i8").tobytes(), codes])


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, end: int = 0, doc_id: str = "doc_id", text: str = "text", file_tokens: int = FILE_TOKENS) -> None:
    """Encode every text, add the id ``end`` after it, and write all ids below ``path`` in rising order of ``doc_id``.

    Texts are range-sorted by id, so each task writes the files of one range.
    NULL texts are empty.  NULL ids come first; rows with equal ids follow
    each other in the order of a hash of their texts.  Other columns are
    ignored; an empty table gives a folder without files.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_range, encoder, number, size = TaskContext.get().partitionId(), token_encoder(vocabulary), 0, 0
        held: tuple[list, list, list] = ([], [], [])
        for batch in (part for whole in batches for part in text_slices(whole, size=1 << 21)):
            ids, offsets = encoder.encode(batch.column("text"))
            held[0].extend(batch.column("doc_id").to_pylist())
            held[1].append(np.diff(offsets) + 1)
            held[2].append(np.insert(ids, offsets[1:], np.uint32(end)))
            size += len(held[2][-1])
            if size >= file_tokens:
                yield pa.RecordBatch.from_arrays([pa.array([_file(of_range, number, *held)], pa.binary())], ["file"])
                number, size, held = number + 1, 0, ([], [], [])
        if held[0]:
            yield pa.RecordBatch.from_arrays([pa.array([_file(of_range, number, *held)], pa.binary())], ["file"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    blobs = ordered.select("doc_id", "text").mapInArrow(files, "file binary")
    # Every row becomes a file of its own; the writer adds the line feed at its end.
    blobs.select(F.col("file").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every text of the files below ``path``, in columns doc_id, start, n_tokens and ids_crc32.

    ``start`` is the number of tokens in all texts before it, ``ids_crc32``
    the CRC-32 of its ids as little-endian 32-bit integers.  Columns range,
    number and place tell the file and the text's first token in it.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer())
                ids, offsets = file.text_ids, file.offsets.tolist()
                sums, step = [], 1 << 10
                for first in range(0, len(ids), step):  # a thousand texts at a time are decoded
                    bounds = offsets[first : first + step + 1]
                    data = memoryview(file.tokens(bounds[0], bounds[-1]).astype("<u4")).cast("B")
                    sums += [zlib.crc32(data[4 * (a - bounds[0]) : 4 * (b - bounds[0])]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [ids, file.offsets[:-1], np.diff(file.offsets), sums, [file.range] * len(ids), [file.number] * len(ids)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "place", "n_tokens", "ids_crc32", "range", "number"])

    files = spark.read.format("binaryFile").load(path).select("content")
    found = saved(files.mapInArrow(texts, "doc_id long, place long, n_tokens long, ids_crc32 long, range long, number long"), "token-places")
    earlier = Window.orderBy("range", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    sizes = found.groupBy("range", "number").agg(F.sum("n_tokens").alias("size"))
    starts = sizes.select("range", "number", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return found.join(starts, ["range", "number"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "range", "number", "place")
