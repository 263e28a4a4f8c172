"""Vectorised 64-bit word and shingle hashes of Arrow text columns.

Words are runs of bytes other than ASCII white space, with A-Z folded to
a-z.  The work is done on the UTF-8 bytes of many texts at once, in pieces
that fit a processor's cache, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
# One fixed random value per byte; white space adds nothing to a word's sum.
_VALUE = np.random.default_rng(20240521).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]
_VALUE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _BASE
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest piece seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (np.full(n, b, np.uint64) for b in (_BASE, pow(int(_BASE), -1, 1 << 64)))
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``piece_bytes``.

    Yields (index of the first text, UTF-8 bytes, offsets of the texts in
    those bytes).  NULL counts as an empty text; a single longer text is one
    piece.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where words begin; a word never spans two texts."""
    if not len(data):
        return np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    start[begins] = inside[begins]
    return np.flatnonzero(start)


def word_endings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last three bytes of every word as one number, and the offsets of the texts' words."""
    starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    last = ~_SPACE[data]
    last[:-1] &= _SPACE[data[1:]]
    finals = offsets[1:][np.diff(offsets) > 0] - 1
    last[finals] = ~_SPACE[data[finals]]
    ends, number = np.flatnonzero(last), np.zeros(len(starts), np.int64)
    for back in range(3):
        at = ends - back
        number = number * 256 + np.where(at >= starts, _FOLD[data[np.maximum(at, 0)]], 0)
    return number, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the offsets of the texts' words among them."""
    starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _POWERS.upto(len(data))
    # White space adds nothing, so a word's sum is what the running total
    # gains until the next word; the inverse power makes it position-free.
    total = np.cumsum(_VALUE[data] * up)
    before = np.concatenate([total[starts[1:] - 1], total[-1:]])
    before[1:] -= before[:-1].copy()
    return mix(before * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and their offsets.

    A text of fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    counts = np.diff(offsets)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for i in range(size):
        hashes = hashes * _STEP + padded[i : i + len(words)]
    valid = np.arange(len(words)) <= np.repeat(offsets[1:], counts) - size
    for n in range(1, size):
        firsts = offsets[:-1][counts == n]
        whole = np.full(len(firsts), n, np.uint64)
        for i in range(n):
            whole = whole * _STEP + words[firsts + i]
        hashes[firsts] = whole
        valid[firsts] = True
    bounds = np.concatenate([[0], np.cumsum(valid)])[offsets]
    hashes = mix(hashes[valid])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
