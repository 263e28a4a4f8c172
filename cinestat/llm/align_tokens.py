"""Align the tokens of two tokenizers over a corpus.

Both tokenizers encode every whole text.  Where tokens of both end at the
same byte and the next ones both begin with a space, the text is cut into
windows, mostly of one word.  A window's alignment depends on its token ids
alone, so it is worked out once and then looked up by them.

An id pair's count is the number of texts that have it linked.  The most
frequent pairs form a table of at most ``FREQUENT`` rows that goes to every
task; the others are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinestat.llm.common import saved, text_slices
from cinestat.llm.tokens import PieceEncoder, byte_level_tokens, spread, token_encoder

FREQUENT = 1 << 20
#: Windows, and words of each tokenizer, that a task keeps at hand.
MOST_WINDOWS = MOST_WORDS = 1 << 19

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, row long, n_best long, count_sum long, rare array<long>, rare_times array<long>"


class TokenBytes:
    """Bytes of every token of a vocabulary, to be looked up for many ids at once."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.fromiter((t[:1] == b" " for t in tokens), bool, len(tokens))

    def join(self, ids: np.ndarray, step: int = 1 << 16) -> np.ndarray:
        """Bytes of all tokens in a row; the places of few bytes at a time are worked out."""
        runs = (ids[i : i + step] for i in range(0, len(ids), step))
        return np.concatenate([self.data[:0], *(self.data[spread(self.starts[run], self.lengths[run])] for run in runs)])


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """Tokens of a sentence-piece vocabulary by id; U+2581 is a space, and a byte piece is its byte."""
    return [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


def align(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two rows of token ids over the same bytes, given where each token ends.

    Returns the place of every link's A and B token (tokens that share a byte
    are linked) and the group of every A and B token (a group ends where both
    rows end a token).  Between two neighbouring ends of either row lies
    exactly one pair of tokens.
    """
    every = np.union1d(a_ends, b_ends)
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return np.searchsorted(a_ends, every), np.searchsorted(b_ends, every), np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)


class Runs:
    """Runs of numbers, one after the other, to be looked up for many at once."""

    def __init__(self):
        self.values, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        self.values = np.concatenate([self.values, values])

    def sizes(self, at: np.ndarray) -> np.ndarray:
        return self.ends[at + 1] - self.ends[at]

    def join(self, at: np.ndarray) -> np.ndarray:
        return self.values[spread(self.ends[at], self.sizes(at))]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


class Aligner:
    """Both tokenizers of a worker, with the alignments of recent windows."""

    def __init__(self, byte_vocabulary: bytes, piece_vocabulary: bytes):
        self.encoder = token_encoder(byte_vocabulary, plain=True, most_words=MOST_WORDS)
        self.piece_encoder = PieceEncoder(piece_vocabulary, MOST_WORDS)
        self.a, self.b = TokenBytes(byte_level_tokens(byte_vocabulary)), TokenBytes(piece_tokens(self.piece_encoder.pieces))
        self.n_a, self.n_b = len(self.a.lengths), len(self.b.lengths)
        # How an id is written in a group: a comma, a bar or a semicolon follows it.
        self.written = TokenBytes([b"%d%c" % (i, mark) for mark in b",|;" for i in range(max(self.n_a, self.n_b))])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.n_groups, self.links, self.names = np.zeros(0, np.int64), Runs(), Runs()

    def _learn(self, windows: list[bytes]) -> None:
        """Align new windows, given as the 32-bit ids of A and then those of B, which are counted on from A's."""
        ids = np.frombuffer(b"".join(windows), np.uint32).astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, windows), np.int64, len(windows)) // 4)
        is_b, window = ids >= self.n_a, np.repeat(np.arange(len(windows)), np.diff(ends, prepend=0))
        a, b = ids[~is_b], ids[is_b] - self.n_a
        i, j, a_group, b_group = align(a, np.cumsum(self.a.lengths[a]), b, np.cumsum(self.b.lengths[b]))
        a_window, b_window = window[~is_b], window[is_b]
        self.links.add(a[i] * self.n_b + b[j], np.bincount(a_window[i], minlength=len(windows)))
        last_a, last_b = (np.diff(g, append=g[-1] + 1) > 0 for g in (a_group, b_group))
        step = max(self.n_a, self.n_b)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        self.names.add(np.concatenate([a + step * last_a, b + 2 * step * last_b])[order], np.bincount(window, minlength=len(windows)))
        self.n_groups = np.append(self.n_groups, np.bincount(a_window[last_a], minlength=len(windows)))
        self.known.update(zip(windows, range(len(self.known), len(self.known) + len(windows)), strict=True))

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which texts both tokenizers reproduce byte by byte, and the ids and offsets of those."""
        spaced = pa.array([f" {t}" for t in texts], pa.large_string())
        (a, a_at), (b, b_at) = self.encoder.encode(spaced), self.piece_encoder.encode(spaced)
        _, raw_at, data = spaced.buffers()
        raw_at, data, good = np.frombuffer(raw_at, np.int64)[: len(texts) + 1], np.frombuffer(data, np.uint8), np.fromiter(map(bool, texts), bool, len(texts))
        for ids, at, table in ((a, a_at, self.a), (b, b_at, self.b)):
            ends = np.concatenate([[0], np.cumsum(table.lengths[ids])])[at]
            joined = table.join(ids)
            if np.array_equal(ends, raw_at) and np.array_equal(joined, data[: raw_at[-1]]):
                continue
            for k in np.flatnonzero(good):
                good[k] = np.array_equal(joined[ends[k] : ends[k + 1]], data[raw_at[k] : raw_at[k + 1]])
        kept = []
        for ids, at in ((a, a_at), (b, b_at)):
            n = np.diff(at)
            kept += [ids[np.repeat(good, n)].astype(np.int64), np.concatenate([[0], np.cumsum(n[good])])]
        return good, *kept

    def _windows(self, a: np.ndarray, a_at: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of every window, and the offsets of the texts among them."""
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        at = np.searchsorted(b_ends, a_ends)  # all texts are joined, so both rows end at the same byte
        a_next, b_next = self.a.spaced[np.append(a[1:], 0)], self.b.spaced[np.append(b[1:], 0)]
        cut = (b_ends[at] == a_ends) & a_next & b_next[at]
        cut[a_at[1:] - 1] = True
        a_cuts, b_cuts = np.flatnonzero(cut) + 1, at[cut] + 1
        # A window's ids stand together, first those of A, then those of B.
        ids = np.zeros(len(a) + len(b), np.uint32)
        ids[np.arange(len(a)) + np.repeat(np.append(0, b_cuts[:-1]), np.diff(a_cuts, prepend=0))] = a
        ids[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = b + self.n_a
        bounds = pa.py_buffer(4 * np.append(0, a_cuts + b_cuts))
        windows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(a_cuts), [None, bounds, pa.py_buffer(ids)]).dictionary_encode()
        distinct = windows.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return numbers[windows.indices.to_numpy()], np.append(0, np.searchsorted(a_cuts, a_at[1:], "right"))

    def rows(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """n_a, n_b, n_groups, n_links, groups_sha256, linked id pairs (one number each) and how often each occurs."""
        if len(self.known) > MOST_WINDOWS:
            self._forget()
        good, a, a_at, b, b_at = self._encoded(texts)
        nothing = 0, 0, 0, 0, "", a[:0], a[:0]
        if not len(a):
            yield from (nothing for _ in texts)
            return
        windows, at = self._windows(a, a_at, b)
        n_groups, n_links = _sums(self.n_groups[windows], at), _sums(self.links.sizes(windows), at)
        names = self.names.join(windows)
        name_at = np.concatenate([[0], np.cumsum(self.written.lengths[names])])[np.concatenate([[0], np.cumsum(_sums(self.names.sizes(windows), at))])]
        written = memoryview(self.written.join(names))
        # The pairs of all texts are sorted at once, with the text's number in the upper bits.
        text = np.repeat(np.arange(len(at) - 1), n_links)
        linked, times = np.unique(text << 44 | self.links.join(windows), return_counts=True)
        pair_at = np.searchsorted(linked, np.arange(len(at)) << 44)
        pairs = linked & ((1 << 44) - 1)
        facts = [x.tolist() for x in (np.diff(a_at), np.diff(b_at), n_groups, n_links)]
        k = 0
        for is_good in good.tolist():
            if not is_good:
                yield nothing
                continue
            digest = hashlib.sha256(written[name_at[k] : name_at[k + 1] - 1]).hexdigest()  # without the last semicolon
            own = slice(pair_at[k], pair_at[k + 1])
            yield *(x[k] for x in facts), digest, pairs[own], times[own]
            k += 1


@lru_cache(2)
def _aligner(byte_vocabulary: bytes, piece_vocabulary: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_vocabulary)


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    values = column.to_pylist()
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(values), kind).astype(np.int64), np.fromiter((len(v) // size for v in values), np.int64, len(values))


def align_documents(docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token groups and links of every text; linked pairs and their numbers are packed as 64- and 32-bit integers.

    Tokenizer A is byte-level and gets the text after a space; tokenizer B is
    a sentence-piece model, which adds that space.  Special tokens inside a
    text are plain text.  NULL and empty texts, and texts that either
    tokenizer does not reproduce byte by byte, have no tokens.  Rows with
    equal or missing ids stay rows of their own.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_vocabulary, piece_vocabulary)
        names, kinds = [c.split()[0] for c in ALIGNED.split(", ")], [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.binary()]
        for batch in (part for whole in batches for part in text_slices(whole, size=1 << 21)):
            *facts, pairs, times = zip(*aligner.rows(batch.column("text").to_pylist()), strict=True)
            packed = [[x.astype("<i8").tobytes() for x in pairs], [x.astype("<u4").tobytes() for x in times]]
            columns = [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip([*facts, *packed], kinds[1:], strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.mapInArrow(rows, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, n (texts that have it linked) and best (no pair with the same A id has more)."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_numbers(batch.column("pairs"), "<i8")[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def count_links(aligned: DataFrame, n_b: int, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` with n_best (links whose pair is the most frequent of its A id, ties included) and count_sum.

    ``n_b`` is the size of tokenizer B's vocabulary.
    """
    counts = saved(pair_counts(aligned), "pair-counts")
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / n_b)))  # at most n_b rows each
    counts = saved(counts.select("pair", "n", (F.col("n") == most).alias("best")), "pair-table")
    # The table takes whole classes of similar counts from the top, as far as they fit.
    size_class, room, least = F.floor(F.log2("n") * 8), frequent, None
    for r in sorted(counts.groupBy(size_class.alias("k")).agg(F.count("*").alias("pairs"), F.min("n").alias("n")).collect(), reverse=True):
        room -= r["pairs"]
        if room < 0:
            break
        least = r["n"]
    common = counts.where(F.lit(False) if least is None else F.col("n") >= least).toArrow()  # at most ``frequent`` rows
    table = np.sort(np.rec.fromarrays([common[c].to_numpy() for c in ("pair", "n", "best")], names="pair,n,best"), order="pair")
    keys, sizes, best = (np.append(table[c], 0) for c in ("pair", "n", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in COUNTED.split(", ")]
        for batch in batches:
            (pairs, counts_of), (times, _) = _numbers(batch.column("pairs"), "<i8"), _numbers(batch.column("times"), "<u4")
            at = np.searchsorted(keys[:-1], pairs)
            known, ends = (keys[at] == pairs) & (at < len(keys) - 1), np.concatenate([[0], np.cumsum(counts_of)])
            sums = [np.concatenate([[0], np.cumsum(np.where(known, x[at] * times, 0))])[ends] for x in (best, sizes)]
            rare_at = pa.array(np.concatenate([[0], np.cumsum(~known)])[ends].astype(np.int32))
            rare = [pa.ListArray.from_arrays(rare_at, pa.array(x[~known])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:7]), *(pa.array(np.diff(x)) for x in sums), *rare], names)

    found = saved(aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(look_up, COUNTED), "counted-links")
    rare = found.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("x")).select("row", F.col("x.rare").alias("pair"), F.col("x.rare_times").alias("times"))
    rest = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_count")
    )
    more = found.join(rest, "row", "left")
    return more.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def compare_tokenizers(docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of both tokenizers over every text, with the corpus-wide counts of its links."""
    aligned = saved(align_documents(docs, byte_vocabulary, piece_vocabulary, doc_id, text), "aligned-tokens")
    return count_links(aligned, SentencePieceProcessor(model_proto=piece_vocabulary).get_piece_size())
