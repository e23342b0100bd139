"""Periodic stretches of text: words that repeat with a fixed period, as loops of a model or a broken page do.

A run is a stretch of words in which each word equals the one ``period`` words
before, at least four periods and six words long, and as long as possible. For
every period, places on a grid of three periods are compared with the word one
period on; no run slips between them, and the grids of all periods together have
few more places than the text has words. Where the words agree, the run is as
long as the two places agree backwards and forwards.

How far two places agree is read from a sorted sample of the suffixes. The sampled
places form a difference cover, so any two places are followed, after the same
few words, by two sampled ones. Their common length is the least of those
between neighbours in the sorted order, which a sparse table holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voxtable.llm.arrow_text import binary_column, flat_text, mapped, ragged

# Every difference modulo 57 lies between two of these residues.
CYCLE = 57
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])
PAIRS_AT_ONCE = 1 << 20
LEAST_WORDS, LEAST_PERIODS = 6, 4
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _steps_to_cover() -> np.ndarray:
    """Smallest step after which residues ``a`` and ``b`` are both in the cover."""
    held = np.isin(np.arange(CYCLE), COVER)
    both = np.stack([np.roll(held, -s)[:, None] & np.roll(held, -s)[None, :] for s in range(CYCLE)])
    return both.argmax(axis=0)


STEPS = _steps_to_cover()


def equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are equal, up to ``most``."""
    found, live = np.zeros(len(a), np.int64), np.arange(len(a))
    for step in range(int(most.max(initial=0))):
        live = live[most[live] > step]
        live = live[words[a[live] + step] == words[b[live] + step]]
        if not len(live):
            break
        found[live] = step + 1
    return found


class CommonLengths:
    """How far the words after any two places of ``words`` agree.

    Any two different suffixes must differ before the end of ``words``, as they do if
    every text ends in a number that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate((words, np.full(2 * CYCLE, -1, words.dtype)))
        places = np.sort(np.concatenate([np.arange(c, len(words), CYCLE) for c in COVER]))
        index = np.full(len(words) + CYCLE, -1, np.int64)
        index[places] = np.arange(len(places))
        levels = [self._names(places)]
        while levels[-1].max(initial=-1) + 1 < len(places):
            # Names of twice as many blocks; -1 stands for the end of the words.
            after = np.minimum(places + (CYCLE << (len(levels) - 1)), len(words))
            follow = np.where(index[after] >= 0, levels[-1][index[after]], -1) + 1
            levels.append(np.unique(levels[-1] * (len(places) + 2) + follow, return_inverse=True)[1])
        self.index, self.rank = index, levels[-1]
        order = np.argsort(self.rank)
        self.table = [self._blocks_in_common(levels, places, index, order)]
        while 2 << (len(self.table) - 1) <= len(order) - 1:
            last, step = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.minimum(last[:-step], last[step:]))

    def _names(self, places: np.ndarray) -> np.ndarray:
        """Numbers for the ``CYCLE`` words from each place on; only places that still share theirs are looked at further."""
        names, used, tied = np.zeros(len(places), np.int64), 1, np.arange(len(places))
        for step in range(CYCLE):
            key = (names[tied] << 32) | (self.words[places[tied] + step].astype(np.int64) + 1)
            _, number, times = np.unique(key, return_inverse=True, return_counts=True)
            names[tied] = number + used
            used += len(times)
            tied = tied[times[number] > 1]
            if not len(tied):
                break
        return np.unique(names, return_inverse=True)[1]

    @staticmethod
    def _blocks_in_common(levels: list[np.ndarray], places: np.ndarray, index: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Whole blocks that each sampled suffix shares with the next one in the order."""
        a, b = places[order[:-1]], places[order[1:]]
        found, end = np.zeros(len(a), np.int32), len(index) - CYCLE
        for level in range(len(levels) - 1, -1, -1):
            inside = (a < end) & (b < end)
            same = inside & (levels[level][index[np.where(inside, a, 0)]] == levels[level][index[np.where(inside, b, 0)]])
            found += same.astype(np.int32) << level
            step = same.astype(np.int64) * (CYCLE << level)
            a, b = a + step, b + step
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        near = STEPS[a % CYCLE, b % CYCLE]
        found = equal_words(self.words, a, b, near)
        far = np.flatnonzero(found == near)
        a, b = a[far] + near[far], b[far] + near[far]
        inside = np.maximum(a, b) < len(self.index) - CYCLE
        far, a, b = far[inside], a[inside], b[inside]
        if len(far):
            low, high = np.sort(self.rank[self.index[np.stack((a, b))]], axis=0)
            level = np.frexp((high - low).astype(float))[1] - 1
            blocks = np.zeros(len(far), np.int64)
            for k in np.unique(level):
                of = level == k
                blocks[of] = np.minimum(self.table[k][low[of]], self.table[k][high[of] - (1 << k)])
            whole = blocks * CYCLE
            found[far] += whole + equal_words(self.words, a + whole, b + whole, np.full(len(far), CYCLE))
        return found


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of text number, start, length and period of all runs, in this order, for texts of word numbers (not negative)."""
    sizes = np.diff(offsets)
    count = len(sizes)
    # One number that occurs nowhere else after each text, and all once more backwards, with other such numbers.
    top = int(words.max(initial=-1)) + 1
    ends = offsets[1:] + np.arange(count)
    line = np.empty(len(words) + count, np.int64)
    line[ends] = top + np.arange(count)
    line[np.delete(np.arange(len(line)), ends)] = words
    backwards = line[::-1].copy()
    backwards[backwards >= top] += count + 1
    backwards = np.append(backwards, top + count)
    first = offsets[:-1] + np.arange(count)
    periods = np.where(sizes >= LEAST_WORDS, np.maximum(sizes // LEAST_PERIODS, 1), 0)
    text = np.repeat(np.arange(count), periods)
    period = ragged(np.ones(count, np.int64), periods)
    grid = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    places = -(-(sizes[text] - period) // grid)
    found, total = [], np.cumsum(places)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        number = ragged(np.zeros(end - at, np.int64), places[at:end])
        which = np.repeat(np.arange(at, end), places[at:end])
        here = first[text[which]] + number * grid[which]
        same = line[here] == line[here + period[which]]
        found.append(np.stack((here[same], which[same])))
        at = end
    here, which = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    if not len(here):
        return np.zeros((0, 4), np.int64)
    common = CommonLengths(np.concatenate((line, backwards)))
    step = period[which]
    forward = common(here, here + step)
    behind = 2 * len(line) - here
    back = common(behind, behind - step)
    start, length = here - back, back + forward + step
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * step)
    runs = np.unique(np.stack((text[which], start - first[text[which]], length, step), axis=1)[long], axis=0)
    # The same stretch also has multiples of its period; the smallest comes first.
    return runs[np.concatenate(([True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)))] if len(runs) else runs


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of all words (ASCII white space parts them), and the first word of each text."""
    apart = np.concatenate(([True], _SPACE[data], [True]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~apart[1:] & (apart[:-1] | edge))
    ends = np.flatnonzero(~apart[:-1] & (apart[1:] | edge))
    return starts, ends - starts, np.searchsorted(starts, offsets)


def word_numbers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each word; equal words have equal numbers."""
    packed = binary_column(data[ragged(starts, lengths)], np.concatenate(([0], np.cumsum(lengths))))
    return packed.dictionary_encode().indices.to_numpy().astype(np.int64)


def collapse_periodic_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and with ``collapsed``, the text in which only the first period of each run is left.

    ``runs`` has ``start`` (word number from 0), ``length`` and ``period`` (the
    smallest) in words, in this order. Words are what ASCII white space parts; those of
    ``collapsed`` are joined by one space. Null and empty texts have no runs
    and an empty ``collapsed``. Columns that already have one of these names are replaced.
    """
    def run(part: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = flat_text(part.column(text_column))
        starts, lengths, words = split_words(data, offsets)
        runs = find_runs(word_numbers(data, starts, lengths), words)
        text, start, length, period = runs.T
        start_at = words[text] + start
        gone = np.zeros(len(starts) + 1, np.int64)
        np.add.at(gone, start_at + period, 1)
        np.add.at(gone, start_at + length, -1)
        kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
        of_text = np.searchsorted(kept, words)
        last = np.zeros(len(kept), bool)
        last[of_text[1:][np.diff(of_text) > 0] - 1] = True
        sizes = lengths[kept] + ~last
        ends = np.concatenate(([0], np.cumsum(sizes)))
        out = np.append(data, np.uint8(32))[ragged(starts[kept], sizes)]
        out[ends[1:][~last] - 1] = 32
        spans = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
        edges = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(edges), spans), binary_column(out, ends[of_text], pa.string())]

    return mapped(docs, "runs array<struct<start: long, length: long, period: long>>, collapsed string", run, size_by=text_column)
