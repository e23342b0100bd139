"""Learning from a lexicon how words are spoken, and pronouncing words that it lacks.

Each letter of a word speaks zero to three characters of its pronunciation.
Expectation-maximisation finds which: every round counts, over all ways to
divide each pronunciation among its letters, how often a letter speaks what. The
likeliest division then shows what letters speak between which neighbours. A new
word is read from left to right; a beam keeps the likeliest readings,
scored by the widest neighbourhoods that the lexicon knows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.operators.layout import spread
from voxtable.session import materialize, ship_package

MOST_SPOKEN = 3
ROUNDS = 5
MOST_ENTRIES = 200_000
BEAM = 4
# Letters before and after, from the widest neighbourhood to the letter alone.
NEIGHBOURS = ((4, 4), (3, 3), (2, 3), (2, 2), (1, 2), (1, 1), (1, 0), (0, 0))
_FIRST_GUESS = (0.2, 1.0, 0.2, 0.05)

Chances = dict[tuple[str, str], float]


def _steps(word: str, ipa: str, chances: Chances | None) -> list[list[tuple[int, int, float]]]:
    """For each letter, the stretches ``(from, to, chance)`` of ``ipa`` that it may speak."""
    steps, letters, sounds = [], len(word), len(ipa)
    for i, letter in enumerate(word):
        low, high = max(0, sounds - (letters - i) * MOST_SPOKEN), min(sounds, i * MOST_SPOKEN)
        found = []
        for a in range(low, high + 1):
            for b in range(a, min(a + MOST_SPOKEN, sounds) + 1):
                chance = _FIRST_GUESS[b - a] if chances is None else chances.get((letter, ipa[a:b]), 0.0)
                if chance:
                    found.append((a, b, chance))
        steps.append(found)
    return steps


def spoken_shares(word: str, ipa: str, chances: Chances | None) -> Counter:
    """Expected number of times that each letter speaks each stretch of ``ipa``; empty if no division is possible."""
    steps = _steps(word, ipa, chances)
    before = [{0: 1.0}]
    for found in steps:
        reached = defaultdict(float)
        for a, b, chance in found:
            if a in before[-1]:
                reached[b] += before[-1][a] * chance
        before.append(reached)
    total = before[-1].get(len(ipa), 0.0)
    counts: Counter = Counter()
    if total:
        after = {len(ipa): 1.0}
        for i in range(len(word) - 1, -1, -1):
            reached = defaultdict(float)
            for a, b, chance in steps[i]:
                if b in after and a in before[i]:
                    reached[a] += chance * after[b]
                    counts[word[i], ipa[a:b]] += before[i][a] * chance * after[b] / total
            after = reached
    return counts


def divide(word: str, ipa: str, chances: Chances) -> list[str] | None:
    """What each letter speaks in the likeliest division; None if there is none."""
    best = {0: (0.0, ())}
    for found in _steps(word, ipa, chances):
        reached: dict = {}
        for a, b, chance in found:
            if a in best:
                score = best[a][0] + math.log(chance)
                if b not in reached or score > reached[b][0]:
                    reached[b] = (score, (*best[a][1], ipa[a:b]))
        best = reached
    return list(best[len(ipa)][1]) if len(ipa) in best else None


def surroundings(word: str, at: int) -> list[str]:
    """The letter at ``at`` between its neighbours, one text for each of ``NEIGHBOURS``."""
    widest = max(map(max, NEIGHBOURS))
    padded, at = " " * widest + word + " " * widest, at + widest
    return [f"{padded[at - left:at]}[{padded[at]}]{padded[at + 1:at + 1 + right]}" for left, right in NEIGHBOURS]


class Pronouncer:
    """Reads words by what letters speak in ``counts``: ``(surroundings, what was spoken before) -> {spoken: times}``."""

    def __init__(self, counts: dict[tuple[str, str], dict[str, int]]):
        self.counts = counts
        self.letters = {around[1] for around, _ in counts if len(around) == 3}

    def _scores(self, around: list[str], last: str) -> dict[str, float]:
        """Chance of each spoken stretch: narrow neighbourhoods first, each wider one outweighs them by its evidence."""
        scores: dict[str, float] = {}
        for place in reversed(around):
            for key in ((place, ""), (place, last)):
                seen = self.counts.get(key)
                if seen:
                    kinds, total = len(seen), sum(seen.values())
                    scores = {s: (seen.get(s, 0) + kinds * scores.get(s, 0.0)) / (total + (kinds if scores else 0)) for s in {*scores, *seen}}
        return scores

    def __call__(self, word: str) -> str:
        """The pronunciation; letters that the lexicon lacks stay as spelled."""
        beam = [(0.0, "", "^")]
        for i, letter in enumerate(word):
            if letter not in self.letters:
                beam = [(score, spoken + letter, letter) for score, spoken, _ in beam]
                continue
            around, grown = surroundings(word, i), {}
            for score, spoken, last in beam:
                for s, chance in self._scores(around, last).items():
                    new = (score + math.log(chance), spoken + s, s or "-")
                    if new[1:] not in grown or new > grown[new[1:]]:
                        grown[new[1:]] = new
            beam = sorted(grown.values(), key=lambda b: (-b[0], b[1]))[:BEAM]
        return beam[0][1]


def learn_pronunciations(lexicon: DataFrame, most_entries: int = MOST_ENTRIES) -> Pronouncer:
    """A :class:`Pronouncer` learnt from the ``word`` and ``ipa`` of a lexicon.

    Of a lexicon with more than ``most_entries`` entries, those with the smallest
    hashes are used, which bounds what every Python worker holds. Null and empty entries, and those in which a
    letter would speak more than three characters, teach nothing. Neighbourhoods
    are kept only where the next narrower one leaves a choice.
    """
    ship_package(lexicon.sparkSession)
    usable = lexicon.select("word", "ipa").where("word <> '' AND ipa <> ''").distinct()
    entries = materialize(usable.orderBy(F.xxhash64("word", "ipa"), "word", "ipa").limit(most_entries), "pronunciation-entries")
    chances: Chances | None = None
    for _ in range(ROUNDS):
        counts = _count_spoken(entries, chances)
        totals = Counter()
        for (letter, _), n in counts.items():
            totals[letter] += n
        chances = {key: n / totals[key[0]] for key, n in counts.items() if n > 1e-6 * totals[key[0]]}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, ipa in zip(batch["word"], batch["ipa"]):
                last = "^"
                for i, spoken in enumerate(divide(word, ipa, chances) or ()):
                    around = surroundings(word, i)
                    for place, wider in zip(around, [*around[1:], ""]):
                        rows += [(place, "", wider, spoken), (place, last, place, spoken)]
                    last = spoken or "-"
            yield pd.DataFrame(rows, columns=["place", "last", "under", "spoken"])

    seen = (spread(entries).mapInPandas(read, "place string, last string, under string, spoken string")
            .groupBy("place", "last", "under").agg(F.collect_list("spoken").alias("all"))
            .select("place", "last", "under", F.array_distinct("all").alias("kinds"), "all"))
    seen = materialize(seen, "pronunciation-neighbours")
    open_ones = seen.where("last = '' AND size(kinds) > 1").select(F.col("place").alias("under"))
    kept = seen.join(open_ones, "under", "left_semi").union(seen.where("under = ''").select("under", "place", "last", "kinds", "all"))
    return Pronouncer({(r["place"], r["last"]): Counter(r["all"]) for r in kept.collect()})


def _count_spoken(entries: DataFrame, chances: Chances | None) -> Chances:
    """One round of expectation-maximisation: how often each letter speaks what, over all entries."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for word, ipa in zip(batch["word"], batch["ipa"]):
                total.update(spoken_shares(word, ipa, chances))
        yield pd.DataFrame([(*key, n) for key, n in total.items()], columns=["letter", "spoken", "n"])

    counted = spread(entries).mapInPandas(run, "letter string, spoken string, n double")
    return {(r[0], r[1]): r[2] for r in counted.groupBy("letter", "spoken").agg(F.sum("n")).collect()}


def pronounce_words(words: DataFrame, pronouncer: Pronouncer) -> DataFrame:
    """``words`` with the pronunciation of its column ``word`` as ``ipa``."""
    @F.pandas_udf("string")
    def speak(column: pd.Series) -> pd.Series:
        return column.map(pronouncer, na_action="ignore")

    return spread(words).withColumn("ipa", speak("word"))


def held_out_error(lexicon: DataFrame, share: float = 0.05, seed: int = 0) -> DataFrame:
    """Character error rate on words hidden from learning: ``n_words``, ``n_edits``, ``n_chars``, ``error_rate``.

    A random ``share`` of the distinct words is hidden with all their entries; each
    is compared with the nearest of its pronunciations.
    """
    hidden = F.pmod(F.xxhash64(F.lit(seed), "word"), F.lit(10_000)) < round(10_000 * share)
    pronouncer = learn_pronunciations(lexicon.where(~hidden))
    spoken = pronounce_words(lexicon.where(hidden).groupBy("word").agg(F.collect_set("ipa").alias("listed")), pronouncer)
    compared = F.transform("listed", lambda i: F.struct(F.levenshtein("ipa", i).alias("edits"), F.length(i).alias("chars")))
    nearest = spoken.select(F.array_min(compared).alias("n"))
    return nearest.agg(F.count("*").alias("n_words"), F.sum("n.edits").alias("n_edits"), F.sum("n.chars").alias("n_chars"),
                       (F.sum("n.edits") / F.sum("n.chars")).alias("error_rate"))
