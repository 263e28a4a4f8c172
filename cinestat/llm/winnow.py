"""Document fingerprints by winnowing.

Every ``GRAM`` characters in a row get a rolling hash; of each ``WINDOW``
neighbouring hashes the smallest is kept (the rightmost of equal ones) with
its position.  Two texts that share ``GRAM + WINDOW - 1`` characters in a row
therefore share a fingerprint hash.  (Schleimer, Wilkerson and Aiken, 2003.)
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.common import text_slices

GRAM = 16
WINDOW = 8  # a power of two

_PLACES = 1 << 24
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SLICE = _PLACES // 4

RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 1 << 14)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 1 << 14)


def _gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """40-bit hash of every run of ``gram`` characters (of all, if fewer)."""
    global _UP, _DOWN
    if len(codes) > len(_UP):
        _UP, _DOWN = _powers(_BASE, 2 * len(codes)), _powers(pow(_BASE, -1, 1 << 64), 2 * len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _UP[: len(codes)], out=total[1:])
    gram = min(gram, len(codes))
    h = (total[gram:] - total[:-gram]) * _DOWN[: len(codes) - gram + 1]
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h >> np.uint64(24)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Kept hashes of a text in order: 40 bits of hash, 24 bits of position.

    A text shorter than a gram is one gram; an empty text has no hash.
    Positions are counted modulo 2**24.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint64)
    kept = []
    for start in range(0, max(len(codes) - gram - window + 2, 1), _SLICE):
        h = _gram_hashes(codes[start : start + _SLICE + gram + window - 2], gram)
        place = (_PLACES - 1) - np.arange(len(h), dtype=np.uint64)  # later positions sort first among equals
        least = (h << np.uint64(24)) | place
        step = 1
        while step < min(window, len(h)):
            reach = min(step, min(window, len(h)) - step)
            least = np.minimum(least[:-reach], least[reach:])
            step += reach
        least = least[np.concatenate([[True], least[1:] != least[:-1]])]
        place = (np.uint64(_PLACES - 1) - (least & np.uint64(_PLACES - 1)) + np.uint64(start)) % np.uint64(_PLACES)
        found = (least >> np.uint64(24) << np.uint64(24)) | place
        # The first window of a slice may keep the hash that the last one before it kept.
        kept.append(found[1:] if kept and len(kept[-1]) and found[0] == kept[-1][-1] else found)
    return np.concatenate(kept)


def as_text(kept: np.ndarray) -> str:
    """Sixteen hexadecimal digits per kept hash: ten of hash, six of position."""
    return kept.astype(">u8").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of the hashes of two fingerprints; 1 for two empty ones."""
    a, b = np.unique(a >> np.uint64(24)), np.unique(b >> np.uint64(24))
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared) if len(both) else 1.0


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows dealt into ranges of falling (doc_id, hash of the text); every range ends with the next range's first row.

    An id with many texts is spread over several ranges by the hash.  The
    ranges' bounds and first rows' keys (a few numbers per range) go through
    the driver; texts are moved once.
    """
    spark = docs.sparkSession
    docs = docs.withColumns({"key": F.coalesce("doc_id", F.lit(-(2**63))), "tie": F.xxhash64("text")})
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(docs.approxQuantile("key", [i / (2 * parts) for i in range(1, 2 * parts)], 0.1 / parts))
    every = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<long>")
    above, equal = F.size(F.filter(every, lambda b: b > F.col("key"))), F.size(F.filter(every, lambda b: b == F.col("key")))
    # An id that is several bounds has as many ranges more; its texts' hashes, falling too, share them evenly.
    share = F.greatest(F.lit(0.5) - F.col("tie") / F.lit(2.0**64), F.lit(0.0))
    docs = docs.withColumn("bucket", above + F.least(F.floor(share * (equal + 1)), equal).cast("int"))
    heads = {r[0]: r[1] for r in docs.groupBy("bucket").agg(F.max(F.struct("key", "tie"))).collect()}
    order = sorted(heads)
    before = {b: order[i - 1] for i, b in enumerate(order)}  # the first range follows the last one
    keys, ties, prior = ([of(b) for b in range(len(bounds) + 1)] for of in (lambda b: heads.get(b, (0, 0))[0], lambda b: heads.get(b, (0, 0))[1], lambda b: before.get(b, 0)))
    head = [F.get(F.lit(x).cast("array<long>"), F.col("bucket")) for x in (keys, ties)]
    is_head = (F.col("key") == head[0]) & (F.col("tie") == head[1])
    here = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("guest"))
    there = F.struct(F.get(F.lit(prior).cast("array<int>"), F.col("bucket")).alias("bucket"), F.lit(True).alias("guest"))
    places = F.explode(F.when(is_head, F.array(here, there)).otherwise(F.array(here)))
    dealt = docs.select("doc_id", "text", "key", "tie", places.alias("at")).select("doc_id", "text", "key", "tie", "at.bucket", "at.guest")
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "guest", F.desc("key"), F.desc("tie"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RESULT.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held = None
    # A fingerprint is longer than its text, so results leave after every slice of texts.
    for batch in (part for whole in batches for part in text_slices(whole)):
        rows = []
        for doc_id, text, bucket, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "bucket", "guest")), strict=True):
            if held and held[3] != bucket:
                held = None
            if held is None and guest:
                continue  # a further copy of the row that the next range begins with
            kept = winnow(text)
            if held:
                own_id, own, own_kept, _ = held
                half = len(own) // 2
                edited = own[: len(own) - half] + text[:half]
                edited_kept = winnow(edited)
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                rows.append((own_id, len(own), digest, as_text(own_kept), as_text(edited_kept), likeness(own_kept, edited_kept), likeness(own_kept, kept)))
            held = None if guest else (doc_id, text, kept, bucket)
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def compare_with_edit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and its edited text, and compare them.

    In the edited text the last half (rounded down) of the characters is
    replaced by as many first characters of the next text in falling order of
    ``doc_id`` (or all of them); after the last text comes the first.  NULL
    texts are empty, NULL ids come last, rows with equal ids follow each other
    in the order of a hash of their texts.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return _with_next(texts).mapInArrow(_compare, RESULT)
