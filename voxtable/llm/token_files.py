"""Token ids of a corpus in compressed files that are read back in independent blocks.

The ids of every text are counted over the whole corpus, and a canonical
Huffman code of at most ``MAX_BITS`` bits is made from the counts. A token
folder holds three Parquet tables: ``blocks`` (a row per document with its
coded ids, and the bit offset of every ``INTERVAL``-th id), ``codebook`` (the
code length of each id) and ``parts`` (the number of ids before each file).
Files and their rows follow ascending ``doc_id``. Spark's own writer commits
them, so a lost executor or a repeated task leaves no half-written file.

All bit work is done on whole arrays: coding places the ids of many documents
at once, and decoding advances all checkpoints of a batch in step, each
reading its next id from one table.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtable.llm.arrow_text import WordTable, binary_column, flat_text, held_by_worker, ragged, sums, text_slices
from voxtable.session import materialize, ship_package

MAX_BITS = 16
FILE_TOKENS = 8_000_000
INTERVAL = 128

# Kinds of bytes: 0 other, 1 letter, 2 digit, 3 punctuation, 4 apostrophe, 5 space, 6 other white space, 7 not ASCII.
_KIND = np.zeros(256, np.uint8)
for _kind, _pattern in enumerate((rb"[A-Za-z]", rb"[0-9]", rb"[!-&(-;=?@\[-`{}~]", rb"'", rb" ", rb"[\t\n\r]", rb"[\x80-\xff]"), 1):
    _KIND[[_b for _b in range(256) if re.fullmatch(_pattern, bytes([_b]), re.DOTALL)]] = _kind
# Where a byte-level tokenizer surely begins a new piece: rows are the kind before, columns the kind after.
_BREAKS = np.zeros((8, 8), bool)
_BREAKS[1, [2, 3, 4, 5, 6]] = True
_BREAKS[2, [1, 3, 4, 5, 6]] = True
_BREAKS[3, [1, 2, 5, 6]] = True
_BREAKS[4, [2, 5, 6]] = True


def _word_encoder(tokenizer_json: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    model = tokenizer.model
    latin = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
    codes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {b: chr(b) for b in codes} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in codes)}

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A run of Latin letters is one piece, which the model encodes without the pipeline around it."""
        ids: list[int] = []
        counts, rest = np.zeros(len(words), np.int64), []
        for i, word in enumerate(words):
            if latin.fullmatch(text := word.decode()):
                coded = model.tokenize(text.replace(" ", "Ġ") if len(text) == len(word) else word.decode("latin-1").translate(shown))
                ids += [t.id for t in coded]
                counts[i] = len(coded)
            else:
                rest.append(i)
        if not rest:
            return np.array(ids, np.uint32), counts
        coded = tokenizer.encode([words[i].decode() for i in rest], is_pretokenized=True, add_special_tokens=False)
        rest, word = np.array(rest), np.repeat(np.arange(len(words)), counts)
        word = np.concatenate((word, rest[np.array(coded.word_ids, np.int64)]))
        return np.array(ids + coded.ids, np.uint32)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    return encode


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that a byte-level tokenizer codes the parts as it codes the whole."""
    kind = _KIND[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _BREAKS[kind[:-1], kind[1:]] if len(data) else False
    spaces = np.flatnonzero((data[1:] == 32) & (data[:-1] >= 0x80)) + 1
    # A character that may be white space itself: U+0085, U+00A0 and the three-byte ones.
    unsure = (data[spaces - 2] == 0xC2) | np.isin(data[np.maximum(spaces - 3, 0)], (0xE1, 0xE2, 0xE3))
    cut[spaces[~unsure]] = True
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for each row; ``ids`` are packed little-endian unsigned 32-bit integers.

    The result is that of the tokenizer on each whole text, with ``end_id``
    after it. Null and empty texts give the end id alone.
    """
    ship_package(docs.sparkSession)
    name = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held_by_worker(name, lambda: WordTable(_word_encoder(tokenizer_json), np.uint32))
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = flat_text(part.column("text"))
                starts = word_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
                found = table.lookup(data, starts, np.diff(starts, append=len(data)))
                sizes = table.counts(found)
                counts = sums(sizes, np.searchsorted(starts, offsets))
                ends = np.cumsum(counts + 1)
                ids = np.empty(int(ends[-1]), np.uint32)
                inner = np.ones(len(ids), bool)
                inner[ends - 1] = False
                ids[inner] = table.values(found)
                ids[ends - 1] = end_id
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts + 1), binary_column(ids, np.concatenate(([0], ends)) * 4)],
                    ["doc_id", "n_tokens", "ids"])

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch in one array, and where each row's begin."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return np.frombuffer(raw.tobytes(), "<u4"), (offsets - offsets[0]) // 4


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs, summed within tasks before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                counts = np.bincount(_unpacked(batch.column(0))[0])
                total = np.concatenate((total, np.zeros(max(0, len(counts) - len(total)), np.int64)))
                total[:len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``limit`` bits for positive ``counts`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    limit = max(limit, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.float64)[order]
    items, levels = weights, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((weights, pairs))
        merged = np.argsort(both, kind="stable")
        items = both[merged]
        levels.append(merged < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical code: shorter codes first, ids in ascending order within a length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.bits = int(lengths.max(initial=1))
        room = np.int64(1) << (self.bits - lengths)
        first = np.cumsum(room) - room
        size = int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids], self.length[ids] = (first >> (self.bits - lengths)).astype(np.uint64), lengths
        self.symbol, self.step = np.zeros(1 << self.bits, np.uint32), np.ones(1 << self.bits, np.int64)
        self.symbol[:room.sum()], self.step[:room.sum()] = np.repeat(ids, room), np.repeat(lengths, room)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Coded words of all rows and their offsets; checkpoints of all rows and their offsets."""
        lengths = self.length[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        words = np.concatenate(([0], np.cumsum((ends[offsets[1:]] - ends[offsets[:-1]] + 31) // 32)))
        counts = np.diff(offsets)
        inside = ends[:-1] - np.repeat(ends[offsets[:-1]], counts)
        at = inside + np.repeat(words[:-1] * 32, counts)
        shifted = self.code[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(words[-1]) + 1, np.uint64)
        if len(first):
            held = word[first]
            out[held] += np.add.reduceat(shifted >> np.uint64(32), first)
            out[held + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        marks = (counts + INTERVAL - 1) // INTERVAL
        marked = ragged(np.zeros(len(marks), np.int64), marks) * INTERVAL + np.repeat(offsets[:-1], marks)
        return out[:-1].astype(">u4"), words, inside[marked].astype("<u4"), np.concatenate(([0], np.cumsum(marks)))

    def decode(self, payload: np.ndarray, words: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of all rows. ``words``: where each row's coded words begin; ``counts``: ids in each row."""
        marks = (counts + INTERVAL - 1) // INTERVAL
        turn = ragged(np.zeros(len(marks), np.int64), marks)
        left = np.minimum(np.repeat(counts, marks) - turn * INTERVAL, INTERVAL)
        at = checkpoints.astype(np.int64) + np.repeat(words * 32, marks)
        to = turn * INTERVAL + np.repeat(np.cumsum(counts) - counts, marks)
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        padded = np.concatenate((payload.astype(np.uint64), np.zeros(2, np.uint64)))
        pairs = (padded[:-1] << np.uint64(32)) | padded[1:]
        out = np.empty(int(counts.sum()), np.uint32)
        live = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), side="left")
        mask = np.uint64((1 << self.bits) - 1)
        for step, n in enumerate(live.tolist()):
            here = at[:n]
            key = (pairs[here >> 5] >> (64 - self.bits - (here & 31)).astype(np.uint64)) & mask
            out[to[:n] + step] = self.symbol[key]
            here += self.step[key]
        return out


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``(doc_id, n_tokens, ids)`` rows as a token folder in ascending ``doc_id`` order.

    Rows with a null id come first; rows that share an id stay together,
    shorter ones first. ``tokens`` is read three times, so pass a written table.
    """
    spark = tokens.sparkSession
    ship_package(spark)
    counted = count_ids(tokens).toPandas().sort_values("id")  # a row for each id of the vocabulary at most
    ids, lengths = counted["id"].to_numpy(np.int64), code_lengths(counted["n"].to_numpy(np.int64))
    spark.createDataFrame([(int(a), int(b)) for a, b in zip(ids, lengths)], "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for whole in batches:
            for batch in _id_slices(whole):
                values, offsets = _unpacked(batch.column("ids"))
                payload, words, marks, at = book.encode(values, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("n_tokens"), binary_column(payload, words * 4), binary_column(marks, at * 4)],
                    ["doc_id", "n_tokens", "payload", "checkpoints"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column("n_tokens").to_numpy(zero_copy_only=False)
            ends = before + np.cumsum(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), part)), *batch.columns, pa.array(ends - n)],
                ["part", *batch.schema.names, "before"])
            before = int(ends[-1]) if len(n) else before

    files = max(1, math.ceil(int(counted["n"].sum()) / FILE_TOKENS))
    cuts = tokens.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files) if files > 1 else []
    fields = "doc_id long, n_tokens long, payload binary, checkpoints binary"
    file = F.array_size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < F.col("doc_id"))).cast("int")
    ordered = (tokens.mapInArrow(code, fields).repartitionById(files, F.coalesce(file, F.lit(0)))
               .sortWithinPartitions("doc_id", "n_tokens", "payload"))
    ordered.mapInArrow(number, f"part long, {fields}, before long").write.option("compression", "none").parquet(f"{path}/blocks")
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    rows, start = [], 0
    for part, n in totals:  # a row for each file
        rows.append((part, start))
        start += n
    spark.createDataFrame(rows, "part long, start long").coalesce(1).write.parquet(f"{path}/parts")


def _id_slices(batch: pa.RecordBatch, limit: int = 1 << 21, column: str = "n_tokens") -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``limit`` ids each."""
    ends = np.cumsum(batch.column(column).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from a token folder; ``start`` counts the ids of all documents before."""
    ship_package(spark)
    book = spark.read.parquet(f"{path}/codebook").toPandas().sort_values("id")
    ids, lengths = book["id"].to_numpy(np.int64), book["bits"].to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Codebook(ids, lengths)
        for whole in batches:
            for batch in _id_slices(whole):
                counts = batch.column("n_tokens").to_numpy(zero_copy_only=False)
                payload, words = _unpacked(batch.column("payload"))
                marks, _ = _unpacked(batch.column("checkpoints"))
                values = code.decode(payload.view(">u4"), words[:-1], marks, counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                     binary_column(values, np.concatenate(([0], np.cumsum(counts))) * 4)],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    return (blocks.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "payload", "checkpoints")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def tokenize_to_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenize every text of ``docs`` and write the token folder ``path``."""
    write_token_files(materialize(tokenize(docs, tokenizer_json, end_id), "token-ids"), path)
