"""Language identification that allows for texts in several languages.

Training counts hashed character n-grams per language over all labelled texts.
A new text is cut into units of a few words. Expectation-maximisation then
estimates which share of the units each language explains, for the one most
likely language, the two most likely and so on; a further language is accepted
only while it raises the likelihood by more than its penalty. The answer is
the language with the largest share.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.llm.arrow_text import WordTable, flat_text, held_by_worker, mapped, prepare_session, ragged, sums, text_slices


UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
UNIT_WORDS = 8
ROUNDS = 12
_SEPARATOR = np.array([c <= 32 for c in range(256)])


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of each word, with one space before and after it."""
    raw = np.frombuffer(b" " + b"  ".join(words).lower() + b"    ", np.uint8).astype(np.uint64)
    size = np.array([len(w) + 2 for w in words], np.int64)
    start = np.cumsum(size) - size
    value, found = np.zeros(len(raw), np.uint64), []
    for order in range(1, max(ORDERS) + 1):
        shifted = np.concatenate((raw[order - 1:], np.zeros(order - 1, np.uint64)))
        value = (value << np.uint64(8)) | shifted
        if order in ORDERS:
            mixed = (value + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed >> np.uint64(48)).astype(np.int64) % BUCKETS)
    counts = [np.maximum(size - order + 1, 0) for order in ORDERS]
    word = np.concatenate([np.repeat(np.arange(len(words)), n) for n in counts])
    grams = np.concatenate([g[ragged(start, n)] for g, n in zip(found, counts)])
    return grams[np.argsort(word, kind="stable")].astype(np.uint32), np.sum(counts, axis=0)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the words of all rows; a row's first word never begins in the row before."""
    apart = np.concatenate(([True], _SEPARATOR[data], [True]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~apart[1:] & (apart[:-1] | edge))
    ends = np.flatnonzero(~apart[:-1] & (apart[1:] | edge))
    return starts, ends - starts


def count_grams(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """How often each hashed n-gram occurs in the texts of each language; rows without a label don't count."""
    prepare_session(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = held_by_worker("grams", lambda: WordTable(_grams, np.uint32, 1 << 18)), {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = flat_text(part.column("text"))
                starts, lengths = _words(data, offsets)
                found = table.lookup(data, starts, lengths)
                names = part.column("lang").dictionary_encode()
                code = names.indices.to_numpy()
                word_code = np.repeat(code, np.diff(np.searchsorted(starts, offsets)))
                for i, name in enumerate(names.dictionary.to_pylist()):
                    word, times = np.unique(found[word_code == i], return_counts=True)
                    counts = np.bincount(table.values(word), np.repeat(times, table.counts(word)), BUCKETS)
                    total[name] = total.get(name, 0) + counts
        for name, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(counts[seen].astype(np.int64))],
                                             ["lang", "gram", "n"])

    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    return labelled.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-likelihood of each hashed n-gram in each language, with add-one-half smoothing."""

    def __init__(self, languages: list[str | None], counts: np.ndarray):
        self.name, self.languages = uuid.uuid4().hex, languages
        smooth = counts + 0.5
        self.scores = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)

    @classmethod
    def fit(cls, docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
        """Learn from all rows with a text and a label. The driver gets ``BUCKETS`` rows per language at most.

        Without any label, all texts are taken to be in one language without a name.
        """
        rows = count_grams(docs, text_column, lang_column).toPandas()
        languages = sorted(rows["lang"].unique())
        if not languages:
            return cls([None], np.zeros((BUCKETS, 1)))
        counts = np.zeros((BUCKETS, len(languages)))
        counts[rows["gram"], np.searchsorted(languages, rows["lang"])] = rows["n"]
        return cls(languages, counts)

    def word_scores(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-likelihood of each word's n-grams, times the number of its characters, for each language."""
        grams, counts = _grams(words)
        starts = np.cumsum(counts) - counts
        total = np.add.reduceat(self.scores[grams], starts, axis=0) / len(ORDERS)
        return total.ravel(), np.full(len(words), len(self.languages))


def _shares(likely: np.ndarray, doc: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: the languages' shares of each document, and its log-likelihood under them."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS if allowed.shape[1] > 1 else 1):
        joint = likely * shares[doc]
        whole = joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint / np.maximum(whole, 1e-300), first, axis=0)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
    whole = (likely * shares[doc]).sum(axis=1)
    return shares, np.add.reduceat(np.log(np.maximum(whole, 1e-300)), first)


def language_shares(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of the languages in each document.

    ``scores`` holds a log-likelihood per unit and language, ``counts`` the
    units of each document. Sets of one, two, ... languages are tried in the
    order of their share among all languages, until a document gains no more.
    """
    doc, first = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
    peak = scores.max(axis=1, keepdims=True)
    likely = np.exp(scores - peak)
    n = scores.shape[1]
    every, _ = _shares(likely, doc, first, np.ones((len(counts), n)))
    place = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    best, value = _shares(likely, doc, first, (place < 1).astype(float))
    live = np.arange(len(counts))
    for size in range(2, n + 1):
        units = ragged(first[live], counts[live])
        own = np.repeat(np.arange(len(live)), counts[live])
        shares, reached = _shares(likely[units], own, np.cumsum(counts[live]) - counts[live], (place[live] < size).astype(float))
        better = reached - value[live] > penalty * (1 + np.log(counts[live]))
        live = live[better]
        best[live], value[live] = shares[better], reached[better]
        if not len(live):
            break
    return best


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", penalty: float = 2.0) -> DataFrame:
    """``docs`` with ``lang_pred``, its share ``score`` and the map ``lang_shares`` of all languages found.

    A text that is null or has no letter is ``und`` with score 0. If the model learnt no
    language, other texts have a null ``lang_pred``.
    """
    name, languages = model.name, np.array(model.languages, object)
    named = np.array([language is not None for language in languages])

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        table = held_by_worker(name, lambda: WordTable(model.word_scores, np.float32, 1 << 18))
        column = part.column(text_column)
        data, offsets = flat_text(column)
        letter = ((data | 32) - 97 < 26).astype(np.int64)
        known = sums(letter, offsets) > 0
        for i in np.flatnonzero(~known & (np.diff(offsets) > 0)).tolist():
            known[i] = any(c.isalpha() for c in column[i].as_py())
        starts, lengths = _words(data, offsets)
        words = np.diff(np.searchsorted(starts, offsets))
        found = table.lookup(data, starts, lengths)
        by_word = table.flat[:table.size * len(languages)].reshape(-1, len(languages))[found].astype(np.float64)
        units = (words + UNIT_WORDS - 1) // UNIT_WORDS
        begin = np.cumsum(words) - words
        marks = np.repeat(begin, units) + UNIT_WORDS * ragged(np.zeros(len(units), np.int64), units)
        shares = np.zeros((len(words), len(languages)))
        if len(marks):
            full = units > 0
            shares[full] = language_shares(np.add.reduceat(by_word, marks, axis=0), units[full], penalty)
        best = shares.argmax(axis=1)
        score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0)
        held = (shares > 0.001) & known[:, None] & named
        ends = np.concatenate(([0], np.cumsum(held.sum(axis=1)))).astype(np.int32)
        pairs = pa.MapArray.from_arrays(pa.array(ends), pa.array(languages[np.nonzero(held)[1]].tolist(), pa.string()), pa.array(shares[held]))
        return [pa.array(np.where(known, languages[best], UNDETERMINED).tolist(), pa.string()), pa.array(score), pairs]

    return mapped(docs, "lang_pred string, score double, lang_shares map<string,double>", run, size_by=text_column)
