"""Text columns as flat byte arrays, and tables that remember what was computed per word.

Arrow batches already hold all texts of a batch in one buffer. The operators
here read that buffer with numpy instead of making a Python string for every
word: words are found as byte ranges, hashed eight bytes at a time and looked
up in a table that lives as long as the Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voxtable.session import ship_package

SLICE_BYTES = 2 << 20
NEW_WORDS = 1 << 15
BATCH_ROWS = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def prepare_session(spark: SparkSession) -> None:
    """Send the package to Python workers, and lower the rows in an Arrow batch to ``BATCH_ROWS``: texts are long."""
    ship_package(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``limit`` bytes of text each (one row at least)."""
    offsets = flat_text(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i] .. starts[i] + counts[i] - 1`` for every i, one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + counts, counts) + np.arange(total)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between neighbouring ``offsets``; empty ranges give 0."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def binary_column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Rows of bytes cut from ``data`` at ``offsets`` (bytes), without copying them one by one."""
    small = pa.array(offsets.astype(np.int32)).buffers()[1]
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1, [None, small, pa.py_buffer(np.ascontiguousarray(data))])


def mapped(docs: DataFrame, added: str, run: Callable[[pa.RecordBatch], list[pa.Array] | pa.RecordBatch],
           dropped: tuple[str, ...] = (), size_by: str | None = None) -> DataFrame:
    """``docs`` with the columns ``added`` (DDL), which ``run`` computes for each run of rows.

    Columns of ``docs`` that have one of the new names are replaced. ``dropped``
    are inputs of ``run`` that the result leaves out; ``size_by`` names a text
    column by whose size batches are cut.
    """
    prepare_session(docs.sparkSession)
    new = StructType.fromDDL(added).fields
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names and f.name not in dropped]
    order = [f.name for f in kept]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size_by) if size_by else [batch] if batch.num_rows else []:
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in order), *run(part)], [*order, *(f.name for f in new)])

    return docs.mapInArrow(over, StructType([*kept, *new]))


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit numbers for each byte range: a hash of all bytes, and the first eight mixed with the length."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data) + 1,), "<u8", padded.data, 0, (1,))
    hashes = lengths.astype(np.uint64) * _FOLD
    first = np.zeros(len(starts), np.uint64)
    live, at, left = None, starts, lengths
    while len(at):
        value = words[at]
        short = left < 8
        value = np.where(short, value & ((np.uint64(1) << (np.uint64(8) * np.minimum(left, 7).astype(np.uint64))) - np.uint64(1)), value)
        if live is None:
            first = value ^ hashes
        mixed = ((hashes if live is None else hashes[live]) ^ value) * _MIX
        mixed ^= mixed >> np.uint64(29)
        mixed *= _FOLD
        mixed ^= mixed >> np.uint64(32)
        if live is None:
            hashes = mixed
        else:
            hashes[live] = mixed
        more = np.flatnonzero(left > 8)
        live = more if live is None else live[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes, first


_HELD: dict[str, object] = {}


def held_by_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned for ``name`` in this Python worker; only the latest name is kept, so memory is bounded."""
    if name not in _HELD:
        _HELD.clear()
        pa.default_memory_pool().release_unused()
        _HELD[name] = make()
    return _HELD[name]


class WordTable:
    """Values computed once for each distinct word that a Python worker meets.

    ``compute`` takes a list of words (bytes) and returns a flat array of their
    values and the number of values of each. ``lookup`` gives every byte range
    the number of its word; ``values`` gathers the values of many words. When
    the table holds ``capacity`` words it starts anew, so memory is bounded
    and only repeated work is lost.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], dtype, capacity: int = 1 << 21):
        self.compute, self.dtype, self.capacity = compute, dtype, capacity
        self.clear()

    def clear(self) -> None:
        self.slots = np.full(1 << (self.capacity * 2 - 1).bit_length(), -1, np.int32)
        self.keys = np.zeros((2, 1024), np.uint64)
        self.starts = np.zeros(1025, np.int64)
        self.flat = np.zeros(4096, self.dtype)
        self.size = 0

    def _find(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        mask = np.uint64(len(self.slots) - 1)
        slot = keys & mask
        found = self.slots[slot]
        open_ = np.flatnonzero((found >= 0) & ((self.keys[0][found] != keys) | (self.keys[1][found] != checks)))
        while len(open_):
            slot[open_] = (slot[open_] + np.uint64(1)) & mask
            entry = self.slots[slot[open_]]
            found[open_] = entry
            other = (entry >= 0) & ((self.keys[0][entry] != keys[open_]) | (self.keys[1][entry] != checks[open_]))
            open_ = open_[other]
        return found

    def _insert(self, keys: np.ndarray, checks: np.ndarray, values: np.ndarray, counts: np.ndarray) -> None:
        new = self.size + len(keys)
        if new > self.keys.shape[1]:
            grown = np.zeros((2, max(new, 2 * self.keys.shape[1])), np.uint64)
            grown[:, :self.size] = self.keys[:, :self.size]
            self.keys = grown
            self.starts = np.concatenate((self.starts[:self.size + 1], np.zeros(grown.shape[1] - self.size, np.int64)))
        used = int(self.starts[self.size])
        if used + len(values) > len(self.flat):
            flat = np.zeros(max(used + len(values), 2 * len(self.flat)), self.dtype)
            flat[:used] = self.flat[:used]
            self.flat = flat
        self.flat[used:used + len(values)] = values
        self.starts[self.size + 1:new + 1] = used + np.cumsum(counts)
        self.keys[0, self.size:new], self.keys[1, self.size:new] = keys, checks
        entry, mask = np.arange(self.size, new, dtype=np.int32), np.uint64(len(self.slots) - 1)
        slot = keys & mask
        while len(entry):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = entry[free]
            left = self.slots[slot] != entry
            entry, slot = entry[left], (slot[left] + np.uint64(1)) & mask
        self.size = new

    def lookup(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        keys, checks = word_hashes(data, starts, lengths)
        found = self._find(keys, checks)
        missing = np.flatnonzero(found < 0)
        if len(missing) and self.size + len(missing) > self.capacity and self.size:
            self.clear()
            found = np.full(len(keys), -1, np.int32)
            missing = np.arange(len(keys))
        while len(missing):
            _, first = np.unique(keys[missing], return_index=True)
            new = missing[first]
            if self.size + len(new) > len(self.slots) // 2:
                self.capacity = self.size + len(new)
                self._widen()
            raw = data.tobytes()
            for at in range(0, len(new), NEW_WORDS):
                some = new[at:at + NEW_WORDS]
                words = [raw[a:b] for a, b in zip(starts[some].tolist(), (starts[some] + lengths[some]).tolist())]
                self._insert(keys[some], checks[some], *self.compute(words))
            found[missing] = self._find(keys[missing], checks[missing])
            missing = missing[found[missing] < 0]
        return found

    def _widen(self) -> None:
        """More slots, for a single text with more distinct words than the table was made for."""
        self.slots = np.full(1 << (self.capacity * 2 - 1).bit_length(), -1, np.int32)
        keys, checks, starts, flat, size = *self.keys[:, :self.size].copy(), self.starts, self.flat, self.size
        self.size = 0
        self._insert(keys, checks, flat[:starts[size]].copy(), np.diff(starts[:size + 1]))

    def counts(self, found: np.ndarray) -> np.ndarray:
        return self.starts[found + 1] - self.starts[found]

    def values(self, found: np.ndarray) -> np.ndarray:
        return self.flat[ragged(self.starts[found], self.counts(found))]
