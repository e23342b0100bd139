"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a chosen-path join. A document's set is embedded in a
fixed number of min-hash tokens. From the root of a random tree, each set
follows those of its tokens that the node's hash selects, 1 / similarity of
them on average, so similar sets reach a common leaf with a probability that
hardly depends on all others, while each level parts dissimilar sets. The leaf
buckets are small and compared by brute force on short sketches. Deeper trees
part more similar sets too, so the number of trees follows from the depth and
the wanted recall.

Candidates are then joined to components, and inside each component all pairs
are compared exactly on the whole shingle sets, which also finds links that no
tree had found. Copies (equal sets) are one member with a weight throughout.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.llm.arrow_text import binary_column, flat_text, prepare_session, ragged, text_slices, word_hashes
from voxtable.llm.graphs import connected_components, count_links
from voxtable.llm.languages import _words
from voxtable.operators.lookup import derived_lookup
from voxtable.session import materialize

TOKENS = 64
SMALL_BUCKET = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit hashes of each text's shingles, and their offsets.

    Words are lower-cased (ASCII). A text with fewer words than ``width`` has one
    shingle of all its words; one without words has none.
    """
    upper = (data >= 65) & (data <= 90)
    data = data + upper.astype(np.uint8) * np.uint8(32)
    starts, lengths = _words(data, offsets)
    words = np.diff(np.searchsorted(starts, offsets))
    hashes = word_hashes(data, starts, lengths)[0]
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    doc = np.repeat(np.arange(len(words)), words)
    left = np.repeat(np.cumsum(words), words) - np.arange(len(hashes))
    value = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        value = (value ^ np.where(left > i, padded[i:len(hashes) + i], 0).astype(np.uint64)) * _MIX
        value ^= value >> np.uint64(31)
    kept = (left >= width) | ((left == words[doc]) & (left < width))
    keyed = np.unique((doc[kept].astype(np.uint64) << np.uint64(32)) | (value[kept] >> np.uint64(32)))
    return keyed.astype(np.uint32), np.searchsorted(keyed, np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(32))


def min_hashes(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``TOKENS`` min-hash values for each set that isn't empty."""
    first, rng = offsets[:-1][np.diff(offsets) > 0], np.random.default_rng(1)
    seeds = rng.integers(1, 1 << 32, (TOKENS, 2), np.uint32) | np.uint32(1)
    return np.stack([np.minimum.reduceat((sets ^ a) * b, first) for a, b in seeds], axis=1) if len(first) else np.zeros((0, TOKENS), np.uint32)


def chosen_paths(tokens: np.ndarray, depth: int, trees: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and leaf of every path that a row of min-hash ``tokens`` takes through the trees."""
    chance = np.uint64(int(2 ** 32 / (similarity * TOKENS)))
    marked = tokens.astype(np.uint64) * np.uint64(TOKENS) + np.arange(TOKENS, dtype=np.uint64)
    rows, leaves = [], []
    for tree in range(trees):
        row = np.arange(len(tokens))
        path = np.full(len(tokens), (tree + 1) * 0x5851F42D4C957F2D % (1 << 64), np.uint64)
        for _ in range(depth):
            child = (marked[row] ^ path[:, None]) * _MIX
            child ^= child >> np.uint64(29)
            child *= np.uint64(0xBF58476D1CE4E5B9)
            at, token = np.nonzero((child >> np.uint64(32)) < chance)
            path = child[at, token] * _MIX + np.uint64(1)
            row = row[at]
        rows.append(row)
        leaves.append(path)
    return np.concatenate(rows), np.concatenate(leaves)


def trees_needed(depth: int, similarity: float, recall: float) -> int:
    """Trees in which two sets of that similarity share a leaf with a chance of ``recall``."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    shared = np.arange(TOKENS + 1)
    share = np.array([math.comb(TOKENS, k) * similarity ** k * (1 - similarity) ** (TOKENS - k) for k in shared.tolist()])
    meet = np.ones(TOKENS + 1)
    for _ in range(depth):
        meet = 1 - (1 - meet / (similarity * TOKENS)) ** shared
    trees = 1
    while share @ (1 - meet) ** trees > 1 - recall:
        trees += 1
    return trees


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int, depth: int, trees: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets, offsets = shingle_sets(*flat_text(part.column("text")), width)
            full = np.flatnonzero(np.diff(offsets))
            tokens = min_hashes(sets, offsets)
            row, leaf = chosen_paths(tokens, depth, trees, similarity)
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(len(full) + 1)).astype(np.int32)
            raw, marks = sets.tobytes(), (offsets * 4).tolist()
            copies = [hashlib.blake2b(raw[marks[i]:marks[i + 1]], digest_size=16).digest() for i in full.tolist()]
            sketch = (tokens * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(full)), pa.array(copies, pa.binary()),
                 binary_column(sketch.ravel(), np.arange(len(full) + 1) * TOKENS),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order].view(np.int64)))],
                ["id", "copy", "sketch", "leaves"])


def _shared_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose leaf occurs more than once, from rows sorted by leaf; the last row waits for the next batch."""
    held, as_before = np.zeros((2, 0), np.int64), False
    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate((held, np.stack([batch.column(c).to_numpy() for c in ("id", "leaf")])), axis=1)
            same = np.concatenate(([as_before], rows[1, 1:] == rows[1, :-1]))
            kept = np.flatnonzero(same[:-1] | same[1:])
            held, as_before = rows[:, -1:], bool(same[-1])
            yield pa.RecordBatch.from_arrays([pa.array(rows[0, kept]), pa.array(rows[1, kept])], ["id", "leaf"])
    if as_before:
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], ["id", "leaf"])


def _bucket_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links each member of a bucket to the first one that it reaches over similar sketches.

    A bucket over ``SMALL_BUCKET`` is mostly one large group of near copies. There
    every member looks for others only among those that no group has reached yet.
    """
    for batch in _whole_buckets(batches):
        leaf = batch.column("leaf").to_numpy()
        ids = batch.column("id").to_numpy()
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
        first = np.flatnonzero(np.diff(leaf, prepend=leaf[0] - 1 if len(leaf) else 0))
        size = np.diff(first, append=len(leaf))
        a, b = [], []
        small = (size > 1) & (size <= SMALL_BUCKET)
        starts, sizes = first[small], size[small]
        for gap in range(1, int(sizes.max(initial=1))):
            n = np.maximum(sizes - gap, 0)
            left = ragged(starts, n)
            close = left[(sketches[left] == sketches[left + gap]).mean(axis=1) >= least]
            a.append(close)
            b.append(close + gap)
            starts, sizes = starts[n > 1], sizes[n > 1]
        for start, n in zip(first[size > SMALL_BUCKET].tolist(), size[size > SMALL_BUCKET].tolist()):
            open_ = np.arange(start, start + n)
            while len(open_):
                reached, open_ = [open_[0]], open_[1:]
                for member in reached:
                    if not len(open_):
                        break
                    close = (sketches[open_] == sketches[member]).mean(axis=1) >= least
                    if close.any():
                        a.append(np.full(int(close.sum()), member))
                        b.append(open_[close])
                        reached.extend(open_[close])
                        open_ = open_[~close]
        if a:
            root = _first_linked(len(ids), np.concatenate(a), np.concatenate(b))
            linked = np.flatnonzero(ids[root] != ids)
            pairs = np.unique(np.stack((ids[root[linked]], ids[linked])), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _first_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """First row that each of ``n`` rows reaches over the pairs ``a``, ``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            return root
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches cut so that no bucket of this task is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            leaf = batch.column("leaf").to_numpy()
            start = int(np.searchsorted(leaf, leaf[-1]))
            if start or (held and held[-1].column("leaf")[-1].as_py() != leaf[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, start)]) if start else pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def jaccard_links(similarity: float):
    """Function that tells which members of two tables have sets at least ``similarity`` alike."""

    def linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(b"".join(t["shingles"].to_pylist()), np.uint32) for t in (left, right)]
        sizes = [np.array([len(x) // 4 for x in t["shingles"].to_pylist()]) for t in (left, right)]
        common = np.intersect1d(*sets)
        shared = np.zeros((left.num_rows, right.num_rows), np.float32)
        places = []
        for values, size in zip(sets, sizes):
            at = np.minimum(np.searchsorted(common, values), max(0, len(common) - 1))
            hit = common[at] == values if len(common) else np.zeros(len(values), bool)
            places.append((np.repeat(np.arange(len(size)), size)[hit], at[hit]))
        for start in range(0, len(common), 4096):
            blocks = []
            for (row, at), size in zip(places, sizes):
                inside = (at >= start) & (at < start + 4096)
                block = np.zeros((len(size), min(4096, len(common) - start)), np.float32)
                block[row[inside], at[inside] - start] = 1
                blocks.append(block)
            shared += blocks[0] @ blocks[1].T
        return shared >= similarity * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-3

    return linked


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every document.

    ``class_id`` is the smallest id reachable over links, ``n_links`` the
    number of other documents linked directly, copies included. ``recall`` is the
    chance that a pair just similar enough is compared. Texts that are
    null or have no words link with nothing. Ids should be unique; rows that
    share one are taken as one document with several texts. Rows without an
    id are left out.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    # Deep enough that sets with a similarity of 0.1 share few leaves, however many there are.
    depth = max(2, math.ceil(math.log(max(1, chosen.count()) / 1000) / math.log(similarity / 0.1)))
    trees = trees_needed(depth, similarity, recall)
    prints = materialize(chosen.mapInArrow(lambda b: _fingerprints(b, width, depth, trees, similarity),
                                           "id long, copy binary, sketch binary, leaves array<long>"), "fingerprints")
    copies = materialize(prints.groupBy("copy").agg(F.min("id").alias("first"), F.count("*").alias("weight"),
                                                    F.min_by(F.struct("sketch", "leaves"), "id").alias("print")), "copies")
    # Most leaves hold one document. Sketches go only to the others.
    leaves = copies.select(F.col("first").alias("id"), F.explode("print.leaves").alias("leaf"))
    shared = materialize(leaves.repartitionByRange("leaf").sortWithinPartitions("leaf").mapInArrow(_shared_leaves, "id long, leaf long"), "shared-leaves")
    buckets = shared.join(copies.select(F.col("first").alias("id"), "print.sketch"), "id")
    buckets = buckets.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id")
    candidates = connected_components(buckets.mapInArrow(lambda b: _bucket_links(b, similarity - 0.2), "a long, b long"))

    weights = copies.select(F.col("first").alias("id"), "weight")
    chosen_members = derived_lookup(candidates.join(weights, "id"), "candidate-members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values, offsets = shingle_sets(*flat_text(part.column("text")), width)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("component", "id", "weight")), binary_column(values, offsets * 4)],
                                                 ["component", "id", "weight", "shingles"])

    members = chosen.join(chosen_members, "id").select("component", "id", "weight", "text")
    members = members.mapInArrow(sets, "component long, id long, weight long, shingles binary")
    found = materialize(count_links(members, jaccard_links(similarity)), "links")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (copies.select("copy", "first", "weight").join(links.withColumnRenamed("id", "first"), "first", "left")
             .join(classes.withColumnRenamed("id", "first"), "first", "left"))
    known = known.select("copy", F.coalesce("component", "first").alias("class_id"),
                         (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    by_id = prints.select("id", "copy").join(known, "copy").groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return (chosen.select("id").distinct().join(by_id, "id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each_class(docs: DataFrame, classes: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with only the first document (smallest id) of each class; rows without an id stay.

    Of several rows that share an id, one stays.
    """
    own = F.col(id_column).cast("long")
    others = derived_lookup(classes.filter("class_id <> doc_id").select(F.col("doc_id").alias("__id")), "later-copies")
    kept = docs.join(others, own == F.col("__id"), "left_anti")
    repeated = docs.groupBy(own.alias("__id")).count().filter("count > 1 and __id is not null").select("__id")
    repeated = derived_lookup(repeated, "repeated-ids")
    single = kept.join(repeated, own == F.col("__id"), "left_anti")
    return single.union(kept.join(repeated, own == F.col("__id"), "left_semi").dropDuplicates([id_column]))
