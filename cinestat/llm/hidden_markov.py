"""Hidden Markov language model of word sequences.

Latent states emit words.  Each of the ``FREQUENT`` most common words has
emissions of its own; a rarer or unseen word is emitted through its class
(words with equal last three bytes, hashed to ``CLASSES``), which emits its
words by their corpus counts.  Classes also steady the emissions of words with
few counts.
Baum-Welch trains the states: every pass computes expected counts in all
partitions of the training texts, and Spark adds them up.  A scaled forward
recursion over the whole text gives its exact probability.

Counts and emissions of the most common words are tables of fixed size that
every task gets; the counts of all other words reach the texts by a join, in
which no word is common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.common import saved
from cinestat.llm.words import mix, text_pieces, word_endings, word_hashes

STATES = 8
CLASSES = 1024
#: Words per training sequence; a text's last one may be shorter.
STRETCH = 64
PASSES = 3
FREQUENT = 1 << 17
#: Texts that the starting point of the training is fitted to, and their largest length.
START_TEXTS, START_CHARS, START_PASSES = 1000, 20_000, 15
SMOOTHING = 0.1
#: Weight of its class in a word's emissions, in counts.
BACKING = 5.0
_PIECE = 1 << 19


def class_sequences(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Classes of the texts' words, each text closed by the end mark ``CLASSES``."""
    for first, data, offsets in text_pieces(column, _PIECE):
        endings, bounds = word_endings(data, offsets)
        classes = np.full(len(endings) + len(bounds) - 1, CLASSES, np.int64)
        classes[np.arange(len(endings)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = (
            mix(endings.astype(np.uint64)) % np.uint64(CLASSES)
        ).astype(np.int64)
        yield first, classes, bounds + np.arange(len(bounds))


def find_words(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``words`` in the sorted ``known`` ones, and which of them are there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return place, known[place] == words


def symbols(classes: np.ndarray, bounds: np.ndarray, place: np.ndarray, common: np.ndarray, n_known: int) -> np.ndarray:
    """What the states emit: the place of a common word, else ``n_known`` and the class or end mark."""
    out = classes + n_known
    inside = np.ones(len(classes), bool)
    inside[bounds[1:] - 1] = False
    out[np.flatnonzero(inside)[common]] = place[common]
    return out


def symbol_sequences(column: pa.Array, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Symbols of the texts, each closed by the end mark, and their offsets."""
    for (_, data, offsets), (_, classes, bounds) in zip(text_pieces(column, _PIECE), class_sequences(column), strict=True):
        yield symbols(classes, bounds, *find_words(word_hashes(data, offsets)[0].view(np.int64), known), len(known)), bounds


@dataclass
class StateModel:
    """First-state chances, transitions (from, to) and emissions (symbol, state)."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, word_classes: np.ndarray | None = None) -> StateModel:
        """Smoothed model of expected counts; ``word_classes`` are the classes of the common words, whose symbols come first."""
        k = STATES
        first, moves, emits = counts[:k] + SMOOTHING, counts[k : k + k * k].reshape(k, k) + SMOOTHING, counts[k + k * k :].reshape(-1, k)
        overall = (emits.sum(1, keepdims=True) + SMOOTHING) / (emits.sum() + SMOOTHING * len(emits))
        if word_classes is not None and len(word_classes):
            n = len(word_classes)
            shared = emits[n:] + SMOOTHING
            shared = shared + np.stack([np.bincount(word_classes, emits[:n, i], len(shared)) for i in range(k)], 1)
            shared /= shared.sum(1, keepdims=True)
            seen = emits[:n].sum(1, keepdims=True)
            own = (emits[:n] + BACKING * shared[word_classes]) * (seen + SMOOTHING) / (seen + BACKING)
            emits = np.concatenate([own, emits[n:]])
        emits = emits + overall * 10
        return cls(first / first.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))

    def expected_counts(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Forward-backward over stretches of the texts: expected first states, moves and emissions."""
        lengths = np.diff(bounds)
        pieces = -(-lengths // STRETCH)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(bounds[:-1], pieces) + within * STRETCH
        sizes = np.minimum(np.repeat(bounds[1:], pieces) - starts, STRETCH)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = [int(np.searchsorted(-sizes, -t, "left")) for t in range(int(sizes[0]))]
        forward, scales, seen = [], [], []
        state = np.broadcast_to(self.first, (len(starts), STATES))
        for t, n in enumerate(active):
            seen.append(classes[starts[:n] + t])
            state = (state[:n] @ self.moves if t else state) * self.emits[seen[-1]]
            scales.append(state.sum(1, keepdims=True))
            state = state / scales[-1]
            forward.append(state)
        moves, ahead, shares = np.zeros((STATES, STATES)), None, []
        for t in range(len(active) - 1, -1, -1):
            back = np.ones((active[t], STATES))
            if ahead is not None:
                back[: len(ahead)] = ahead @ self.moves.T
                moves += forward[t][: len(ahead)].T @ ahead
            shares.append(forward[t] * back)
            ahead = self.emits[seen[t]] * back / scales[t]
        shares, seen = np.concatenate(shares), np.concatenate(seen[::-1])
        emits = np.stack([np.bincount(seen, shares[:, k], len(self.emits)) for k in range(STATES)], 1)
        return np.concatenate([shares[-active[0] :].sum(0), (moves * self.moves).ravel(), emits.ravel()])

    def log10_likelihood(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Exact log10 probability of every whole class sequence, by the scaled forward recursion."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, falling = bounds[:-1][order], -lengths[order]
        total = np.zeros(len(order))
        state = np.broadcast_to(self.first, (len(order), STATES))
        for t in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(falling, -t, "left"))
            state = (state[:n] @ self.moves if t else state) * self.emits[classes[starts[:n] + t]]
            scale = state.sum(1)
            state = state / scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = total
        return out


def train_states(texts: DataFrame, known: np.ndarray, word_classes: np.ndarray, passes: int = PASSES) -> StateModel:
    """Baum-Welch over all ``texts`` (column text), from a start fitted to a bounded sample.

    ``known`` are the sorted hashes of the common words, ``word_classes`` their classes.
    """
    start = texts.where(F.length("text") <= START_CHARS).orderBy(F.xxhash64("text")).limit(START_TEXTS).toArrow()["text"]
    sample = list(symbol_sequences(start, known))
    size = STATES + STATES * STATES + (len(known) + CLASSES + 1) * STATES
    model = StateModel.from_counts(np.random.default_rng(5).gamma(1.0, 1.0, size) * 10, word_classes)
    for _ in range(START_PASSES if sample else 0):
        model = StateModel.from_counts(sum(model.expected_counts(c, b) for c, b in sample), word_classes)

    states = [f"n{k}" for k in range(STATES)]

    def expectation(current: StateModel) -> Callable:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(size)
            for batch in batches:
                for found, bounds in symbol_sequences(batch.column(0), known):
                    counts += current.expected_counts(found, bounds)
            rows = counts.reshape(-1, STATES)
            place = np.flatnonzero(rows.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(place), *(pa.array(x) for x in rows[place].T.copy())], ["place", *states])

        return count

    for _ in range(passes):
        sent = texts.select("text").mapInArrow(expectation(model), ", ".join(["place long", *(f"{x} double" for x in states)]))
        sums = sent.groupBy("place").agg(*(F.sum(x).alias(x) for x in states)).toArrow()
        counts = np.zeros((size // STATES, STATES))  # bounded, whatever the corpus
        counts[sums["place"].to_numpy()] = np.stack([sums[x].to_numpy() for x in states], 1)
        model = StateModel.from_counts(counts.ravel(), word_classes)
    return model


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, class, n) over all ``texts``; words are 64-bit hashes, each task sends a word once per batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for (_, data, offsets), (_, classes, bounds) in zip(text_pieces(batch.column(0), _PIECE), class_sequences(batch.column(0)), strict=True):
                inside = np.ones(len(classes), bool)
                inside[bounds[1:] - 1] = False
                words, firsts, n = np.unique(word_hashes(data, offsets)[0], return_index=True, return_counts=True)
                found.append((words, classes[inside][firsts], n))
            if found:
                words, classes, n = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(words, kind="stable")
                begins = np.flatnonzero(np.concatenate([[True], np.diff(words[order]) != 0])) if len(words) else np.zeros(0, np.int64)
                sums = np.add.reduceat(n[order], begins) if len(words) else n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[order][begins].view(np.int64)), pa.array(classes[order][begins]), pa.array(sums)], ["word", "class", "n"]
                )

    sent = texts.select("text").mapInArrow(count, "word long, class long, n long")
    return sent.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows where ``train`` holds and score every row of ``docs``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (smoothed unigram log10 probability)
    and score (log10 probability under the hidden Markov model).  NULL texts
    are empty: an end only.  Equal rows get equal scores; other columns are
    ignored; an empty table gives no rows.  Without training rows the scores
    are those of the smoothing alone.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), train.alias("train"))
    learned = texts.where("train").select("text")
    counts = saved(word_counts(learned), "word-counts")
    ends = learned.count()
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow()
    n_tokens, n_words = sum(by_class["n"].to_pylist()) + ends, by_class["v"].to_pylist()
    vocabulary = sum(n_words) + (ends > 0)
    common = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "class", "n").toArrow().sort_by("word")
    known, word_classes, known_n = (common[x].to_numpy() for x in ("word", "class", "n"))
    model = train_states(learned, known, word_classes)
    # The classes emit only the words that are not common.
    room = np.full(CLASSES + 1, SMOOTHING)
    room[by_class["class"].to_numpy()] += by_class["n"].to_numpy() + SMOOTHING * by_class["v"].to_numpy()
    room -= np.bincount(word_classes, known_n + SMOOTHING, CLASSES + 1)
    known_n = np.log10(known_n + SMOOTHING)
    room = np.concatenate([known_n, np.log10(np.maximum(room, SMOOTHING))])
    room[-1] = 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list] = {name: [] for name in ("n_tokens", "n_common", "common_sum", "room", "rare", "n_rare", "emitted")}
            for (_, data, offsets), (_, classes, bounds) in zip(text_pieces(batch.column("text"), _PIECE), class_sequences(batch.column("text")), strict=True):
                words, at = word_hashes(data, offsets)
                words = words.view(np.int64)
                place, common = find_words(words, known)
                logs = np.zeros(len(words))
                logs[common] = known_n[place[common]]
                emitted = symbols(classes, bounds, place, common, len(known))
                for name, each, bound in (("n_common", common, at), ("common_sum", logs, at), ("n_rare", ~common, at), ("room", room[emitted], bounds)):
                    parts[name].append(np.diff(np.concatenate([[0], np.cumsum(each)])[bound]))
                parts["n_tokens"].append(np.diff(bounds))
                parts["rare"].append(words[~common])
                parts["emitted"].append(emitted.astype(np.int32))
            if parts["n_tokens"]:
                got = {name: np.concatenate(arrays) for name, arrays in parts.items()}
                # One recursion for the whole batch: its steps are shared by all texts.
                path = model.log10_likelihood(got["emitted"], np.concatenate([[0], np.cumsum(got["n_tokens"])])) - got["room"]
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(got["n_rare"])]).astype(np.int32)), pa.array(got["rare"]))
                arrays = [pa.array(x) for x in (got["n_tokens"], got["n_common"], got["common_sum"], path)]
                names = ["row", "doc_id", "n_tokens", "n_common", "common_sum", "path", "rare"]
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *arrays, rare], names)

    kind = f"row long, doc_id {dict(texts.dtypes)['doc_id']}, n_tokens long, n_common long, common_sum double, path double, rare array<long>"
    scored = saved(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(score, kind), "common-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"), F.count("n").alias("n_rare"))
    )
    words_sum = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0))
    base = words_sum + float(np.log10(ends + SMOOTHING)) - F.col("n_tokens") * float(np.log10(n_tokens + SMOOTHING * (vocabulary + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (words_sum + F.col("path")).alias("score"),
    )
