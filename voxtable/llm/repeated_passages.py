"""Removing passages of text that occur more than once anywhere in a corpus.

Every string of ``length`` bytes that starts at two places or more loses its
bytes at all of them. A suffix array of the corpus would show these strings
side by side. Only a sample of the suffixes is needed for an exact answer:

1. Anchors are positions whose eight bytes have the smallest hash among their
   neighbours. Equal strings have equal anchors, and every string has one
   among its first ``REACH`` bytes. Anchors whose following bytes occur once
   in the corpus are dropped; they can't lie in a repeated string.
2. The suffixes at the other anchors, with the bytes just before them, are
   range-partitioned by their first bytes with sampled splitters, so each
   bucket holds all suffixes that could match.
3. A bucket is sorted by a multikey sort, eight bytes at a time, which only
   goes on where suffixes are still equal. The same is done for the bytes
   before the anchors, read backwards. Neighbours' common lengths then tell for
   every shift which strings around the anchors are equal.

Very many different suffixes can share their first bytes, as where one passage
stands in a large part of all texts. These are not sorted in one bucket: the
digests of the strings around their anchors are counted instead, which divides
the work among all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.llm.arrow_text import binary_column, flat_text, mapped, prepare_session, text_slices, word_hashes
from voxtable.operators.lookup import derived_lookup
from voxtable.session import materialize

REACH = 256
PREFIX = 24
BUCKET_ROWS = 20_000
CROWDED_PREFIX = 50_000
_SLICE = 2 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions of the anchors of all strings of ``length`` bytes that lie within one text."""
    if len(data) < length:
        return np.zeros(0, np.int64)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    value = np.ndarray((len(data),), "<u8", padded.data, 0, (1,)) * _MIX
    bits = np.uint64(len(data).bit_length())
    least = ((value ^ (value >> np.uint64(31))) * _MIX >> bits << bits) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = np.zeros(len(data) + 1, np.int32)
    sizes = np.diff(offsets)
    long_ = sizes >= length
    np.add.at(whole, offsets[:-1][long_], 1)
    np.add.at(whole, offsets[1:][long_] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(whole[:-1]) > 0)
    found = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return found[np.diff(found, prepend=-1) != 0]


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``words`` (big-endian, eight bytes each), and how many bytes each shares with the row before."""
    n, depth = words.shape
    order, shared, group = np.arange(n), np.full(n, 8 * depth), np.zeros(n, np.int64)
    shared[:1] = 0
    live = np.arange(n)
    for k in range(depth):
        if not len(live):
            break
        key = words[order[live], k]
        moved = np.lexsort((key, group[live]))
        order[live], key = order[live][moved], key[moved]
        same = group[live][1:] == group[live][:-1]
        parted = np.flatnonzero(same & (key[1:] != key[:-1])) + 1
        differ = (key[parted] ^ key[parted - 1]).astype(">u8").view(np.uint8).reshape(-1, 8)
        shared[live[parted]] = 8 * k + (differ != 0).argmax(axis=1)
        cut = np.concatenate(([True], ~same))
        cut[parted] = True
        group[live] = live[np.flatnonzero(cut)][np.cumsum(cut) - 1]
        size = np.diff(np.flatnonzero(cut), append=len(live))
        live = live[np.repeat(size > 1, size)]
    return order, shared


def repeated_shifts(context: np.ndarray, before: np.ndarray, after: np.ndarray, weight: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest shift at which the string around each anchor occurs elsewhere; -1 if none does.

    A string with shift s begins s bytes before the anchor. ``context`` holds
    ``REACH`` bytes before and ``length`` bytes from each anchor, of which
    ``before`` and ``after`` lie in the text; ``weight`` is how often it occurs.
    """
    n = len(context)
    words = lambda part: np.ascontiguousarray(np.pad(part, ((0, 0), (0, -part.shape[1] % 8)))).view(">u8").astype(np.uint64)
    right, right_shared = sorted_suffixes(words(context[:, REACH:]))
    left, left_shared = sorted_suffixes(words(context[:, REACH - 1::-1]))
    low, high = np.full(n, -1), np.full(n, -1)
    right_class, left_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for shift in range(min(REACH, length)):
        held = np.flatnonzero((before >= shift) & (after >= length - shift))
        if not len(held):
            continue
        right_class[right] = np.cumsum(right_shared < length - shift)
        left_class[left] = np.cumsum(left_shared < shift)
        _, name = np.unique(right_class[held] * (n + 1) + left_class[held], return_inverse=True)
        found = held[np.bincount(name, weight[held])[name] > 1]
        high[found] = shift
        low[found] = np.where(low[found] < 0, shift, low[found])
    return low, high


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of ``BUCKET_ROWS`` suffixes or more, never cut between suffixes with the same first bytes."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if rows >= BUCKET_ROWS:
            last, own = held[-1].column("prefix")[-1].as_py(), batch.column("prefix").to_pylist()
            same = next((i for i, x in enumerate(own) if x != last), len(own))
            if same < len(own):
                yield pa.Table.from_batches([*held, batch.slice(0, same)])
                held, rows, batch = [], 0, batch.slice(same)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Digests of all strings around each anchor, by shift."""
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            rows = []
            for row in batch.slice(start, 200).to_pylist():
                context, before = row["context"], row["before"]
                for shift in range(max(0, before + length - len(context)), min(before, REACH - 1, length - 1) + 1):
                    string = context[before - shift:before - shift + length]
                    rows.append((row["name"], row["weight"], shift, hashlib.blake2b(string, digest_size=16).digest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["name", "weight", "shift", "string"])


def crowded_shifts(contexts: DataFrame, length: int) -> DataFrame:
    """What :func:`repeated_shifts` finds, as ``(name, low, high)``, by counting equal strings with equal shifts.

    ``contexts`` has one row per ``name`` with ``weight``, ``before`` and ``context``.
    """
    strings = contexts.select("name", "weight", "before", "context").mapInArrow(
        lambda b: _strings(b, length), "name binary, weight long, shift long, string binary")
    twice = strings.groupBy("shift", "string").agg(F.sum("weight").alias("n")).filter("n > 1").select("shift", "string")
    found = strings.join(derived_lookup(twice, "repeated-digests"), ["shift", "string"])
    return found.groupBy("name").agg(F.min("shift").alias("low"), F.max("shift").alias("high"))


def drop_repeated_passages(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (bytes left of the UTF-8 text) and ``removed`` (start and end of each run taken out).

    Null counts as an empty text. Matches lie within one row's text; rows that
    are equal in id and text repeat each other like any others.
    """
    if length < REACH + 32:
        raise ValueError(f"length must be at least {REACH + 32} bytes")
    prepare_session(docs.sparkSession)
    sure = length - REACH
    keyed = docs.withColumns({"__id": F.coalesce(F.col(id_column).cast("long"), F.lit(-1)), "__hash": F.xxhash64(text_column)})
    texts = keyed.select("__id", "__hash", F.col(text_column).alias("text")).filter(F.octet_length("text") >= length)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                data, offsets = flat_text(part.column("text"))
                at = anchors(data, offsets, length)
                doc = np.searchsorted(offsets, at, side="right") - 1
                lead = word_hashes(data, at, np.full(len(at), sure))[0].view(np.int64)
                row = pa.array(doc)
                yield pa.RecordBatch.from_arrays([part.column("__id").take(row), part.column("__hash").take(row), pa.array(at - offsets[doc]), pa.array(lead)],
                                                 ["__id", "__hash", "at", "lead"])

    found = materialize(texts.mapInArrow(sample, "__id long, __hash long, at long, lead long"), "anchors")
    twice = found.groupBy("lead").count().filter("count > 1").select("lead")
    places = found.join(derived_lookup(twice, "repeated-leads"), "lead").groupBy("__id", "__hash")
    places = derived_lookup(places.agg(F.collect_set("at").alias("places")), "anchor-places")

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                rows: list[tuple] = []
                for doc, (text, at) in enumerate(zip(part.column("text"), part.column("places").to_pylist())):
                    raw = text.as_py().encode()
                    for p in sorted(at):
                        before, after = min(p, REACH), min(len(raw) - p, length)
                        context = raw[p - before:p + after]
                        name = hashlib.blake2b(context, digest_size=16, salt=before.to_bytes(8, "little")).digest()
                        rows.append((doc, p, name, before, raw[p:p + PREFIX], None if name in seen else context))
                        seen.add(name)
                if len(seen) > 200_000:
                    seen.clear()
                if rows:
                    doc, at, *columns = zip(*rows)
                    doc = pa.array(doc)
                    yield pa.RecordBatch.from_arrays([part.column("__id").take(doc), part.column("__hash").take(doc), pa.array(at),
                                                      *(pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.binary(), pa.binary())))],
                                                     ["__id", "__hash", "at", "name", "before", "prefix", "context"])

    contexts = texts.join(places, ["__id", "__hash"]).mapInArrow(
        cut_contexts, "__id long, __hash long, at long, name binary, before long, prefix binary, context binary")
    contexts = materialize(contexts, "suffixes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buckets(batches):
            texts, before = table["context"].to_pylist(), table["before"].to_numpy()
            padded = b"".join(bytes(REACH - b) + t + bytes(length + b - len(t)) for t, b in zip(texts, before.tolist()))
            after = np.array([len(t) for t in texts]) - before
            low, high = repeated_shifts(np.frombuffer(padded, np.uint8).reshape(-1, REACH + length), before, after, table["weight"].to_numpy(), length)
            kept = np.flatnonzero(high >= 0)
            yield pa.RecordBatch.from_arrays([table["name"].take(pa.array(kept)).combine_chunks(), pa.array(low[kept]), pa.array(high[kept])], ["name", "low", "high"])

    def named(rows: DataFrame) -> DataFrame:
        return rows.groupBy("name").agg(F.count("*").alias("weight"), *(F.max(c).alias(c) for c in ("prefix", "before", "context")))

    crowded = contexts.groupBy("prefix").agg(F.approx_count_distinct("name").alias("n")).filter(F.col("n") > CROWDED_PREFIX)
    crowded = derived_lookup(crowded.select("prefix"), "crowded-prefixes")
    ranged = named(contexts.join(crowded, "prefix", "left_anti")).repartitionByRange("prefix").sortWithinPartitions("prefix")
    shifts = ranged.mapInArrow(compare, "name binary, low long, high long")
    if not crowded.isEmpty():
        shifts = shifts.union(crowded_shifts(named(contexts.join(crowded, "prefix", "left_semi")), length))
    shifts = derived_lookup(shifts, "repeated-strings")
    spans = contexts.select("__id", "__hash", "at", "name").join(shifts, "name").groupBy("__id", "__hash").agg(
        F.collect_set(F.struct((F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("end"))).alias("__spans"))
    joined = keyed.join(derived_lookup(spans, "repeated-spans"), ["__id", "__hash"], "left")
    return mapped(joined, "kept binary, removed array<struct<start:long,end:long>>", lambda part: _cut(part, text_column),
                  ("__id", "__hash", "__spans"), text_column)


def _cut(part: pa.RecordBatch, text_column: str) -> list[pa.Array]:
    data, offsets = flat_text(part.column(text_column))
    spans = part.column("__spans")
    doc = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = spans.flatten()
    depth = np.zeros(len(data) + 1, np.int64)
    if len(doc):
        start, end = (flat.field(i).to_numpy(zero_copy_only=False) + offsets[doc] for i in (0, 1))
        np.add.at(depth, start, 1)
        np.add.at(depth, end, -1)
    gone = np.cumsum(depth)[:-1] > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(gone & (~np.concatenate(([False], gone[:-1])) | edge[:-1]))
    ends = np.flatnonzero(gone & (~np.concatenate((gone[1:], [False])) | edge[1:])) + 1
    owner = np.searchsorted(offsets, starts, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(starts - offsets[owner]), pa.array(ends - offsets[owner])], ["start", "end"])
    left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
    bounds = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
    return [binary_column(data[~gone], left), pa.ListArray.from_arrays(pa.array(bounds), runs)]
