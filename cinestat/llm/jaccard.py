"""Exact join of texts whose word-shingle sets have a high Jaccard similarity.

1. Every text becomes a set of shingle hashes; texts with equal sets are one
   set from then on.
2. Two sets that reach the similarity share one of the first few shingles of
   each in any common order, and several of a somewhat longer beginning.  A
   fixed-size count sketch of the whole corpus orders shingles roughly; those
   of the longer beginning are counted exactly, and each set is filed under
   its rarest ones that some other set has too.  Sets filed under a common
   shingle, directly or through others, form a block; every link lies within
   a block, and passages that many different texts quote do not join them.
3. In a block, T-occurrence search finds each set's partners: the short
   inverted lists of its shingles are merged with a heap, and candidates that
   can still reach the required overlap are looked up in the long lists by
   binary search (DivideSkip; Li, Lu and Lu, 2008).  A block that is too large
   for one task is cut into chunks, and every pair of chunks is searched.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.bloom import bloom_filter, might_contain
from cinestat.llm.common import saved
from cinestat.llm.components import connected_components
from cinestat.llm.words import mix, shingle_hashes, text_pieces, word_hashes

SKETCH_BITS = 18
#: Shingles that one search task holds at most (one set may exceed it alone).
TASK_SHINGLES = 1 << 20
#: Stands for a missing id while texts are looked up.
NO_ID = -(2**63)
#: Weight of a merge step against a binary search, as DivideSkip's paper sets it.
MERGE_COST = 0.0085


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_pieces(batch.column("text")):
        yield first, *shingle_hashes(*word_hashes(data, offsets), size)


def shingle_sketch(docs: DataFrame, size: int) -> np.ndarray:
    """Number of texts per group of shingles; a shingle's group is its top bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for _, hashes, _ in _sets(batch, size):
                counts += np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
        group = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(counts[group])], ["group", "n"])

    sums = docs.select("text").mapInArrow(count, "group long, n long").groupBy("group").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    sums = sums.toArrow()  # at most 2**SKETCH_BITS rows
    counts[sums["group"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _filed(n, percent: int):
    """Number of shingles that a set of ``n`` is filed under at most."""
    return n - -(-percent * n // 100) + 1


def _counted(n, percent: int):
    """Length of the longer beginning of a set of ``n``: half as much again, rounded up, if it has so many."""
    return np.minimum(_filed(n, percent) + (_filed(n, percent) + 1) // 2, n)


def _prefixes(docs: DataFrame, size: int, percent: int, sketch: np.ndarray) -> DataFrame:
    """doc_id, set_id (hash of the whole set), n and its first shingles in the sketch's order.

    Of ``k = n - least overlap + 1`` shingles at the beginning a partner
    shares one at least; of the longer beginning it shares all but ``k - 1``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, hashes, bounds in _sets(batch, size):
                n = np.diff(bounds)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)))])
                set_ids = mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)
                order = np.lexsort((hashes, sketch[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], np.repeat(np.arange(len(n)), n)))
                length = np.where(n > 0, _counted(n, percent), 0)
                place = np.arange(len(hashes)) - np.repeat(bounds[:-1], n)
                chosen = hashes[order][place < np.repeat(length, n)].view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(chosen))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(n)), pa.array(set_ids), pa.array(n.astype(np.int64)), lists], ["doc_id", "set_id", "n", "prefix"]
                )

    return docs.mapInArrow(rows, "doc_id long, set_id long, n long, prefix array<long>")


def t_occurrence(query: np.ndarray, least: int, lists: dict[int, np.ndarray]) -> dict[int, int]:
    """Positions that occur in at least ``least`` of the query's inverted lists, with their counts."""
    found = sorted((lists[x] for x in query.tolist() if x in lists), key=len)
    if len(found) < least:
        return {}
    n_long = min(int(least / (MERGE_COST * math.log2(len(found[-1]) + 1) + 1)), least - 1)
    short, long = found[: len(found) - n_long], found[len(found) - n_long :]
    need, candidates, counts = least - n_long, [], []
    last, count = -1, 0
    for position in heapq.merge(*[x.tolist() for x in short]):
        if position == last:
            count += 1
            continue
        if count >= need:
            candidates.append(last)
            counts.append(count)
        last, count = position, 1
    if count >= need:
        candidates.append(last)
        counts.append(count)
    candidates, counts = np.array(candidates, np.int64), np.array(counts, np.int64)
    for i, probe in enumerate(long):
        if not len(candidates):
            break
        at = np.searchsorted(probe, candidates)
        counts += probe[np.minimum(at, len(probe) - 1)] == candidates
        alive = counts + (len(long) - i - 1) >= least
        candidates, counts = candidates[alive], counts[alive]
    return dict(zip(candidates.tolist(), counts.tolist(), strict=True))


def search_chunk(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the sets of one chunk, or of two different chunks.

    Returns (set_id, other, links): each set with the copies it is linked to
    here, and one neighbour in its group (itself for the group's first set).
    """
    rows = rows.drop_duplicates("set_id").sort_values(["n", "set_id"], ignore_index=True)
    ids, sizes, copies = rows["set_id"].tolist(), rows["n"].tolist(), rows["copies"].tolist()
    across = int((rows["low"] != rows["high"]).any())  # then only pairs from different chunks are new
    parent, links = list(range(len(ids))), [0] * len(ids)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    # Every shingle has an inverted list for each of the two chunks; the lists grow as the sets are searched.
    lengths = rows["shingles"].str.len().to_numpy()
    names, shingles = np.unique(np.concatenate(rows["shingles"].tolist()), return_inverse=True)
    shingles = 2 * shingles + np.repeat((rows["part"] == rows["high"]).to_numpy() * across, lengths)
    owners = np.repeat(np.arange(len(ids)), lengths)[np.argsort(shingles, kind="stable")]
    begins = np.cumsum(np.bincount(shingles, minlength=2 * len(names))) - np.bincount(shingles, minlength=2 * len(names))
    filled = np.zeros(2 * len(names), np.int64)
    for i, own in enumerate(np.split(shingles, np.cumsum(lengths)[:-1])):
        asked = own ^ across
        asked = asked[filled[asked] > 0]
        least = -(-percent * sizes[i] // 100)  # a partner of any size shares at least this much
        if len(asked) >= least:
            lists = {x: owners[b : b + n] for x, b, n in zip(asked.tolist(), begins[asked].tolist(), filled[asked].tolist(), strict=True)}
            for j, shared in t_occurrence(asked, least, lists).items():
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links[i] += copies[j]
                    links[j] += copies[i]
                    a, b = root(i), root(j)
                    parent[max(a, b)] = min(a, b)
        filled[own] += 1
    return pd.DataFrame({"set_id": ids, "other": [ids[root(i)] for i in range(len(ids))], "links": links})


def similar_components(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every row of ``docs``.

    Two texts are linked when ``100 * shared >= percent * united`` over their
    sets of ``size``-word shingles, A-Z in lower case; a text of fewer words
    has its whole word sequence as one shingle.  ``component_id`` is the
    smallest doc_id reachable by links, ``n_links`` the number of other rows
    directly linked.  NULL texts and texts without words have no shingles,
    no links and themselves as component.  Rows that repeat an id are rows of
    their own, and so are rows without one: they link others, but their id is
    no component's unless all of its rows lack one (NULL); other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = saved(_prefixes(texts, size, percent, shingle_sketch(texts, size)), "shingle-prefixes")
    filled = rows.where("n > 0")
    first = F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("first_id")
    sets = saved(filled.groupBy("set_id", "n").agg(first, F.min("doc_id").alias("least_id"), F.count("*").alias("copies")), "shingle-sets")

    blocks = saved(connected_components(_shared_files(filled, sets, percent), "set_id", "hub"), "shingle-blocks")
    members = sets.join(blocks, sets.set_id == blocks.node).select("set_id", "n", "first_id", "copies", F.col("component").alias("block"))
    members = saved(members, "block-members")
    weights = members.groupBy("block").agg(F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    members = members.join(weights, "block").withColumn("part", part)
    found = _search(texts, members, size, percent)
    groups = connected_components(found.where("set_id != other"), "set_id", "other")
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))

    labelled = sets.join(groups, sets.set_id == groups.node, "left").select("set_id", "n", "least_id", "copies", F.coalesce("component", "set_id").alias("group"))
    smallest = labelled.groupBy("group").agg(F.min("least_id").alias("component_id"))
    labelled = labelled.join(smallest, "group").join(links, "set_id", "left")
    result = labelled.select("set_id", "n", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(result, ["set_id", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _shared_files(filled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, hub): sets filed under a common shingle, tied to the smallest of them."""
    postings = filled.select("set_id", F.explode("prefix").alias("shingle"))
    common = postings.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b")
    # A set's shingles that no other set has come first, then the others from rare to common.
    shared = postings.join(common.select("shingle", "texts"), "shingle").groupBy("set_id")
    ordered = shared.agg(F.sort_array(F.collect_set(F.struct("texts", "shingle"))).alias("shared")).join(sets.select("set_id", "n"), "set_id")
    # One more than needed covers the rounding of sets of slightly different size.
    filed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    left = filed + 1 - (F.least(filed + F.ceil(filed / 2), F.col("n")) - F.size("shared"))
    filed = ordered.where(left > 0).select("set_id", F.explode(F.slice("shared", F.lit(1), left.cast("int"))["shingle"]).alias("shingle")).distinct()
    filed = saved(filed, "filed-sets")
    hubs = filed.groupBy("shingle").agg(F.min("set_id").alias("hub"))
    return filed.join(hubs, "shingle").where("set_id != hub").select("set_id", "hub").distinct()


def _search(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Shingle the first text of every set in a block again and search the blocks."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _sets(batch, size):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                set_sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)))])
                ids = mix(set_sums[bounds[1:]] - set_sums[bounds[:-1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(ids)), pa.array(ids), lists], ["first_id", "set_id", "shingles"])

    texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    wanted = texts.where(might_contain(bloom_filter(members, "first_id"), F.col("doc_id")))
    full = wanted.mapInArrow(shingles, "first_id long, set_id long, shingles array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = members.select("*", other.alias("with")).join(full, ["first_id", "set_id"])
    key = ["block", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")]
    found = paired.select("set_id", "n", "copies", "part", "shingles", *key).groupBy("block", "low", "high")
    return saved(found.applyInPandas(lambda rows: search_chunk(rows, percent), "set_id long, other long, links long"), "similar-sets")
