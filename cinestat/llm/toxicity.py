"""Toxicity scores that see through disguised spelling.

Disguised words (``1d10t``, ``i d i o t``, ``id iot``, ``iddiot``) are read as a noisy
channel: each written character may stand for several letters, a separator
may be a true gap or noise, and a repeated letter may be one letter.  Viterbi
decoding of that lattice under a character language model of the whole
corpus restores the text; a word model learned from labelled texts scores it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import text_pieces

#: Letters that a written character can stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "!": "il", "|": "il", "@": "a", "$": "s", "+": "t", "(": "c", "<": "c",
}
#: Natural-log costs of the channel.
SUBSTITUTED, DROPPED, SEPARATED, REPEATED = -0.7, -6.0, -1.0, -0.5

#: Characters of the language model: 0 for anything that is no letter, a-z, 27 for other letters' bytes.
_CODES = 28
_CODE = np.zeros(256, np.int32)
_CODE[ord("a") : ord("z") + 1] = _CODE[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CODE[128:] = 27
_CONTEXT = _CODES**3

_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Punctuation that stands for no letter: at a word's ends it changes no reading.
_NOISE = "".join(c for c in _PUNCTUATION if c not in STANDS_FOR)
_DOUBLED = re.compile(r"(.)\1+", re.DOTALL)
_SPACED = re.compile(r"(?<= )(?:\S ){3,}")
#: One letter for all that a character can stand for (i and l share theirs).
_OUTLINE = str.maketrans({**dict.fromkeys(_NOISE), **{c: x[0].replace("l", "i") for c, x in STANDS_FOR.items()}, "l": "i"})

#: Labelled texts that the word model is learned from at most; those with the smallest hashed ids are taken.
MAX_LABELLED = 20_000
#: A word counts with the lower bound of its toxic share, this many standard errors down.
CAUTION = 3.0
MIN_TOXIC = 4


def character_model(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Natural-log probability of each character after the three before it.

    Learned from four-character counts over every text; at most 28**4 counts
    reach the Spark driver.  Shorter contexts smooth longer ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CODES**4, np.int64)
        for batch in batches:
            for _, data, _ in text_pieces(batch.column(0)):
                c = np.concatenate([np.zeros(3, np.int32), _CODE[data], np.zeros(1, np.int32)])
                grams = ((c[:-3] * _CODES + c[1:-2]) * _CODES + c[2:-1]) * _CODES + c[3:]
                found, n = np.unique(grams, return_counts=True)
                counts[found] += n
        gram = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(counts[gram])], ["gram", "n"])

    sums = texts.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_CODES**4)
    counts[sums["gram"].to_numpy()] = sums["n"].to_numpy()
    chance = np.full(_CODES, 1 / _CODES)
    for order in range(1, 5):
        seen = counts.reshape(-1, _CODES**order).sum(0).reshape(-1, _CODES)
        chance = (seen + 5 * np.tile(chance.reshape(-1, _CODES), (len(seen) // max(chance.size // _CODES, 1), 1))) / (seen.sum(1, keepdims=True) + 5)
    return np.log(chance).ravel().astype(np.float32)


def _letters(path: tuple) -> str:
    found = []
    while path:
        letter, path = path
        found.append(letter)
    return "".join(reversed(found))


def restore(written: str, model: np.ndarray) -> str:
    """Most likely intended text of a disguised stretch, by Viterbi decoding.

    The lattice keeps, for every three last letters, the best reading so far;
    the work grows with the length of ``written`` only.
    """
    best: dict[int, tuple[float, tuple]] = {0: (0.0, ())}  # a path is its last letter and the path before
    before = ""
    for character in written:
        if character in STANDS_FOR:
            readings = [(x, SUBSTITUTED) for x in STANDS_FOR[character]] + [("", REPEATED if character == before else DROPPED), (" ", DROPPED)]
        elif character.isalpha():
            readings = [(character, 0.0)] + ([("", REPEATED)] if character == before else [])
        else:
            readings = [("", SEPARATED), (" ", SEPARATED)]
        before = character
        reached: dict[int, tuple[float, tuple]] = {}
        for context, (score, path) in best.items():
            for letter, cost in readings:
                after, total = context, score + cost
                if letter and not (letter == " " and context % _CODES == 0):
                    at = context * _CODES + (ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter != " " else 0)
                    after, total = at % _CONTEXT, total + float(model[at])
                if after not in reached or total > reached[after][0]:
                    reached[after] = (total, (letter, path) if letter else path)
        best = reached
    ends = [(score + float(model[context * _CODES]), path) for context, (score, path) in best.items()]
    top = max(score for score, _ in ends)
    return max(_letters(path) for score, path in ends if score == top).strip()


def outline(written: str) -> str:
    """What all spellings of a word have in common: noise gone, one letter per look, no letter twice in a row."""
    return _DOUBLED.sub(r"\1", written.rstrip("!").lstrip("(<").translate(_OUTLINE))


class Readings(dict):
    """Outline and possible words of every written token; remembers recent ones."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> tuple[str, list[str]]:
        if len(self) > 400_000:
            self.clear()
        bare = token.strip(_NOISE)
        found = self[bare] if bare != token else (outline(token), self.words(token))
        self[token] = found
        return found

    def words(self, token: str) -> list[str]:
        """The word as written, and what the lattice makes of it.

        A character at an end may be a letter or punctuation (``idio+``,
        ``(lown``, ``idiot!``), so it is read both ways.  Without any letter a
        token is a number or a sign, not a word.
        """
        if token.isalpha() and not _DOUBLED.search(token):
            return [token]  # the only path of its lattice
        if not any(c.isalpha() for c in token):
            return [token]
        left, right = token.lstrip(_PUNCTUATION), token.rstrip(_PUNCTUATION)
        bare = left.rstrip(_PUNCTUATION)
        found = {bare: None}
        for written in {token: 0, left: 0, right: 0, bare: 0}:
            found.update(dict.fromkeys(restore(written, self.model).split()))
        return list(found)


@dataclass
class Restorer:
    """Reads the words of a text through disguised spelling.

    Words cut by spaces are looked for where neighbouring tokens together have
    the outline of one of the words ``sought``; the lattice then tells whether
    they are one word.
    """

    model: np.ndarray
    sought: Iterable[str] = ()

    def __post_init__(self):
        self.readings = Readings(self.model)
        self.outlines = {outline(word) for word in self.sought} - {""}
        self.joined: dict[str, list[str]] = {}

    def _restored(self, written: str) -> list[str]:
        words = self.joined.get(written)
        if words is None:
            if len(self.joined) > 200_000:
                self.joined.clear()
            words = self.joined[written] = restore(written, self.model).split()
        return words

    def _cut_words(self, written: list[str], outlines: list[str]) -> Iterator[str]:
        """Words of the stretches of two or more whole tokens with a sought outline."""
        whole = "".join(outlines)
        present = [x for x in self.outlines if x in whole]
        if not present:
            return
        ends = list(accumulate(map(len, outlines)))
        first = {end - len(x): i for i, (end, x) in enumerate(zip(ends, outlines, strict=True)) if x}
        last = {end: i for i, (end, x) in enumerate(zip(ends, outlines, strict=True)) if x}
        for sought in present:
            at = whole.find(sought)
            while at >= 0:
                i, j = first.get(at), last.get(at + len(sought))
                if i is not None and j is not None and i < j:
                    yield from self._restored(" ".join(written[i : j + 1]))
                at = whole.find(sought, at + 1)

    def words(self, text: str) -> list[str]:
        """Possible words of the text, in lower case; those cut by spaces follow at the end."""
        written = text.lower().split()
        if not written:
            return []
        outlines, readings = zip(*map(self.readings.__getitem__, written), strict=True)
        words = list(chain.from_iterable(readings))
        for found in _SPACED.finditer(f" {' '.join(written)} "):
            if any(c.isalpha() for c in found[0]):
                words += self._restored(found[0].strip())
        if self.outlines:
            words += self._cut_words(written, outlines)
        return words


@dataclass
class ToxicityModel:
    """Character model, share of toxic texts, and how strongly words mark them."""

    characters: np.ndarray
    base: float
    weights: dict[str, float]

    def scorer(self) -> Callable[[str], float]:
        restorer, marks = Restorer(self.characters, self.weights), self.weights.keys()

        def score(text: str | None) -> float:
            clean = 1 - self.base
            for word in marks & set(restorer.words(text or "")):
                clean *= 1 - self.weights[word]
            return 1 - clean

        return score


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Learn the character model from all texts and the word model from labelled ones.

    ``labels`` (id, 0/1) holds the rows to learn from; NULL labels are left
    out.  A word's evidence is counted once per pair of neighbouring words,
    so copies of a text do not add up.
    """
    characters = character_model(docs, text)
    order = F.xxhash64(F.lit("labelled"), F.col(doc_id))
    chosen = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    chosen = chosen.withColumnRenamed("id", doc_id).orderBy(order, doc_id).limit(max_labelled)
    # The chosen labels are at most ``max_labelled`` pairs of numbers.
    texts = docs.select(F.col(doc_id), F.col(text).alias("text")).join(F.broadcast(chosen), doc_id).select("text", "toxic")

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(characters)
        for batch in batches:
            found = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = restorer.words(text or "")
                around = {}
                for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
                    around[word] = f"{before} {word} {after}"
                found += [(word, near, toxic) for word, near in around.items()]
            yield pd.DataFrame(found, columns=["word", "around", "toxic"])

    seen = texts.mapInPandas(evidence, "word string, around string, toxic int")
    seen = seen.groupBy("word", F.xxhash64("around").alias("around")).agg(F.max("toxic").alias("toxic"))
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    base = texts.agg(F.avg("toxic")).first()[0] or 0.0
    share, z2 = F.col("t") / F.col("n"), CAUTION**2
    spread = CAUTION * F.sqrt(share * (1 - share) / F.col("n") + z2 / (4 * F.col("n") * F.col("n")))
    bound = (share + z2 / (2 * F.col("n")) - spread) / (1 + z2 / F.col("n"))
    marks = counts.where(F.col("t") >= MIN_TOXIC).withColumn("bound", bound).where(F.col("bound") > max(0.25, 2 * base))
    return ToxicityModel(characters, float(base) / 2, {r["word"]: (r["bound"] - base) / (1 - base) for r in marks.collect()})


def toxicity_score(model: ToxicityModel) -> Callable[[Column], Column]:
    """Column function: the score (0 to 1) of a text; NULL and empty texts get the base score."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series([scorer(text) for text in texts], dtype="float64")

    return score
