"""Token ids of texts by public tokenizers, inside Spark tasks.

A vocabulary file is read where the job starts and travels to the tasks as
bytes, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinestat.llm.words import text_pieces

_SPACE, _SOLID, _LETTER, _MARK = (1 << i for i in range(4))
#: What a byte can be: ASCII white space, a sure end of another character, an ASCII letter, a punctuation mark.
_KIND = np.full(256, _SOLID, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[0x1C:0x20] = 0
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] |= _LETTER
_KIND[[ord(c) for c in ".,;:!?"]] |= _MARK


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of many runs in a row: ``lengths[i]`` of them from ``starts[i]`` on."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def byte_level_tokens(vocabulary: bytes) -> list[bytes]:
    """Tokens of a byte-level vocabulary by id.

    Printable characters of Latin-1 stand for their own byte; the other bytes
    in order are written as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(vocabulary)
    ids = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


def _solid(data: np.ndarray) -> np.ndarray:
    """Bytes that surely end a character other than white space."""
    solid = (_KIND[data] & _SOLID) > 0
    # Some characters of two and three bytes are white space.
    solid[1:] &= data[:-1] != 0xC2
    solid[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return solid


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where texts can be cut without changing their byte-level tokens.

    Such a tokenizer never joins white space to what stands before it, nor a
    letter to a punctuation mark behind it.
    """
    kind, solid = _KIND[data], _solid(data)
    start = np.zeros(len(data), bool)
    start[1:] = ((kind[1:] & _SPACE) > 0) & solid[:-1] | ((kind[1:] & _MARK) > 0) & ((kind[:-1] & _LETTER) > 0)
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def _strings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words in a row, and the end of each."""
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def single_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where texts begin, and of single spaces between other characters."""
    start = np.zeros(len(data), bool)
    # What follows may be any character but those whose first byte also begins wide spaces and marks.
    after = ((_KIND[data[2:]] & _SOLID) > 0) & ~np.isin(data[2:], [0xC2, 0xE1, 0xE2, 0xE3, 0xEF])
    start[1:-1] = (data[1:-1] == 0x20) & _solid(data)[:-2] & after
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


#: Words whose tokens are looked up in one call: a tokenizer holds many times their size until it returns.
LEARNT_AT_ONCE = 1 << 14


class WordMemory:
    """Ids of whole texts, word by word, with the ids of recent words at hand."""

    def __init__(self, most_words: int):
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts can be cut into words without changing their tokens."""
        raise NotImplementedError

    def _learn(self, words: pa.Array) -> None:
        """Add the ids of new words."""
        raise NotImplementedError

    def _add(self, words: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words.to_numpy(zero_copy_only=False), range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])

    def _add_lists(self, words: pa.Array, found: list[list[int]]) -> None:
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self._add(words, np.fromiter(chain.from_iterable(found), np.uint32, ends[-1] if len(ends) else 0), ends)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return np.fromiter(map(self.known.get, words.to_numpy(zero_copy_only=False), repeat(-1)), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of the texts among them; NULL is an empty text."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for _, data, offsets in text_pieces(texts, 1 << 22):
            if len(self.known) > self.most_words:
                self._forget()
            starts = self._starts(data, offsets)
            bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
            words = pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
            numbers = self._numbers(words.dictionary)
            new = numbers < 0
            if new.any():
                fresh = words.dictionary.filter(pa.array(new))
                for first in range(0, len(fresh), LEARNT_AT_ONCE):
                    self._learn(fresh.slice(first, LEARNT_AT_ONCE))
                numbers[new] = self._numbers(fresh)
            at = numbers[words.indices.to_numpy()]
            lengths = self.ends[at + 1] - self.ends[at]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids.append(self.ids[spread(self.ends[at], lengths)])
            counts.append(np.diff(ends[np.searchsorted(starts, offsets)]))
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))


class TokenEncoder(WordMemory):
    """A byte-level tokenizer; ``plain`` reads special tokens inside a text as ordinary text.

    Special tokens that are read as such must not hold white space or punctuation marks.
    """

    def __init__(self, vocabulary: bytes, plain: bool = False, most_words: int = 1 << 19):
        super().__init__(most_words)
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = plain
        tokens = byte_level_tokens(vocabulary)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return word_starts(data, offsets)

    def _learn(self, words: pa.Array) -> None:
        """Words that begin with a space and end without one are encoded as one text."""
        data, ends = _strings(words)
        apart = pa.array((data[np.concatenate([[0], ends[:-1]])] == 0x20) & _solid(data)[ends - 1])
        joined, others = words.filter(apart), words.filter(pc.invert(apart))
        data, ends = _strings(joined) if len(joined) else (np.zeros(0, np.uint8), np.zeros(0, np.int64))
        whole, *found = (e.ids for e in self.tokenizer.encode_batch_fast([data.tobytes().decode(), *others.to_pylist()], add_special_tokens=False))
        ids = np.array(whole, np.uint32)
        self._add(joined, ids, np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)
        self._add_lists(others, found)


class PieceEncoder(WordMemory):
    """A sentence-piece tokenizer that adds a space before every text; texts are given with that space."""

    def __init__(self, vocabulary: bytes, most_words: int = 1 << 19):
        super().__init__(most_words)
        self.pieces = SentencePieceProcessor(model_proto=vocabulary)
        # No token may reach over a single space; else only whole texts are encoded.
        self.by_word = not any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in range(self.pieces.get_piece_size()))

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return single_spaces(data, offsets) if self.by_word else offsets[:-1][np.diff(offsets) > 0]

    def _learn(self, words: pa.Array) -> None:
        self._add_lists(words, self.pieces.encode([w[1:] for w in words.to_numpy(zero_copy_only=False)], num_threads=1))


@lru_cache(4)
def token_encoder(vocabulary: bytes, plain: bool = False, most_words: int = 1 << 19) -> TokenEncoder:
    """The worker's byte-level encoder for a vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    return TokenEncoder(vocabulary, plain, most_words)


def read_vocabulary(path: str) -> bytes:
    """Content of a vocabulary file of the machine where the job starts."""
    with open(path, "rb") as file:
        return file.read()
