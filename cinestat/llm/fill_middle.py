"""Rearrange documents so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix; marks name the parts and the
middle comes last.  No task holds a whole output: texts are cut into pieces
of at most ``UNIT`` characters, keyed by document and place in the output,
and one shuffle brings a document's pieces together in that order (a
secondary sort; ``repartition`` with ``sortWithinPartitions`` is its DataFrame
form).  Pieces then stream through the checks and writers that follow.  To
restore a text its pieces are only sorted again where they are: the marks
found in the output tell each piece's place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.common import text_slices

UNIT = 4096
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Of 100 texts so many stay as they are, and of 100 others so many begin with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20

#: Columns that name a document: where it is dealt to, its row, and what is told of it.
_DOCUMENT = "deal long, row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
OUTPUT = f"{_DOCUMENT}, place long, piece string"
_ORIGINAL = f"{_DOCUMENT}, part int, place long, piece string, output_sha256 string"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [c.split() for c in ddl.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[Iterator[tuple]]:
    """Rows in groups of about 1 MB of text, so that little is held at a time."""
    for batch in batches:
        for part in text_slices(batch, column):
            yield zip(*(c.to_pylist() for c in part.columns), strict=True)


def arrange(text: str, doc_id: int | None, seed: int) -> tuple[str, int, int, list[tuple[str, int, int]]]:
    """Form, ends of prefix and middle, and the output's parts in order: mark, first character, end.

    The cuts and the form depend on the SHA-256 of seed and id only.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not n or any(mark in text for mark in MARKS) or h3 % 100 >= 100 - PLAIN:
        return "plain", n, n, [("", 0, n)]
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    parts = [(PREFIX, 0, a), (SUFFIX, b, n), (MIDDLE, a, b)]
    return ("spm", a, b, [parts[1], parts[0], parts[2]]) if h4 % 100 < SUFFIX_FIRST else ("psm", a, b, parts)


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: int = UNIT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of every document's output, each document's together and in order.

    Columns: doc_id, n (characters of the text), form (psm, spm or plain),
    prefix_chars and middle_chars (NULL if plain), place of the piece in the
    output, piece; deal and row name the document's row.  A NULL text is
    empty and has one empty piece, a NULL id counts as an empty one, and rows
    with equal ids stay apart.  Other columns are ignored; an empty table
    gives no rows.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rows(batches, "text"):
            out = []
            for deal, row, doc, value in rows:
                form, a, b, parts = arrange(value, doc, seed)
                facts = (deal, row, doc, len(value), form, *((None, None) if form == "plain" else (a, b - a)))
                place = 0
                for mark, first, last in parts:
                    for start in range(first, max(last, first + 1), unit):
                        piece = (mark if start == first else "") + value[start : min(start + unit, last)]
                        out.append((*facts, place, piece))
                        place += len(piece)
            yield _batch(out, OUTPUT)

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Documents are dealt by content, so a repeated task deals them alike; row numbers only keep equal rows apart.
    keyed = texts.select(F.xxhash64("doc_id", "text").alias("deal"), F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return keyed.mapInArrow(pieces, OUTPUT).repartition("deal").sortWithinPartitions("deal", "row", "place")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and text of every output, joined from the pieces of ``fill_in_middle``."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = None, []
        for rows in _rows(batches, "piece"):
            out = []
            for deal, row, doc, _, form, _, _, _, piece in rows:
                if held != (deal, row, doc, form):
                    if held:
                        out.append((*held[2:], "".join(parts)))
                    held, parts = (deal, row, doc, form), []
                parts.append(piece)
            yield _batch(out, "doc_id long, form string, text string")
        if held:
            yield _batch([(*held[2:], "".join(parts))], "doc_id long, form string, text string")

    return pieces.mapInArrow(joined, "doc_id long, form string, text string")


def _to_original(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest every output as it passes; send its pieces on with their part of the original text.

    A row without a piece (part 0) follows with the digest.
    """
    order = {PREFIX: 1, MIDDLE: 2, SUFFIX: 3}
    held, digest, part = None, None, 1
    for rows in _rows(batches, "piece"):
        out = []
        for *document, place, piece in rows:
            if held != document:
                if held:
                    out.append((*held, 0, 0, "", digest.hexdigest()))
                held, digest, part = document, hashlib.sha256(), 1
            digest.update(piece.encode("utf-8", "surrogatepass"))
            if document[4] != "plain" and piece[:3] in order:
                part, piece = order[piece[:3]], piece[3:]
            out.append((*document, part, place, piece, None))
        yield _batch(out, _ORIGINAL)
    if held:
        yield _batch([(*held, 0, 0, "", digest.hexdigest())], _ORIGINAL)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, digest = None, None
    for rows in _rows(batches, "piece"):
        out = []
        for _, _, *facts, part, _, piece, output in rows:
            if part == 0:
                if held:
                    out.append((*held, digest.hexdigest()))
                held, digest = (*facts, output), hashlib.sha256()
            digest.update(piece.encode("utf-8", "surrogatepass"))
        yield _batch(out, DIGESTS)
    if held:
        yield _batch([(*held, digest.hexdigest())], DIGESTS)


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces of ``fill_in_middle`` without marks and in the order of the original text.

    Columns part and place give that order; each document begins with a row
    of part 0 that has no text but the SHA-256 of the whole output.
    """
    return pieces.mapInArrow(_to_original, _ORIGINAL).sortWithinPartitions("deal", "row", "part", "place")


def digests(pieces: DataFrame) -> DataFrame:
    """A row per document with the SHA-256 of its output and of the text restored from it."""
    return restored_pieces(pieces).mapInArrow(_digests, DIGESTS)
