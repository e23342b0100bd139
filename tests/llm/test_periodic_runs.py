"""Periodic runs against brute force over all stretches of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from voxtable.llm import periodic_runs


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_hand(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "é " * 9, "x" * 3000, "a b " * 400, "a" + " b" * 2000 + " c", "a b\x1fb b\x1fb b\x1fb b\x1fb b\x1fb b\x1fb"]
    for size in (8, 30, 100, 400, 900):
        for letters in ("ab", "abc", "abcdefgh"):
            words = [rng.choice(letters) for _ in range(size)]
            part = words[:rng.randint(1, size // 4)]
            texts.append("\t".join(words + part * rng.randint(2, 9) + words[:3]))
    long = [f"w{rng.randint(0, 50)}" for _ in range(333)]
    return [*texts, " ".join(long * 6 + long[:100]), "  ".join(long * 4)]


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs.collapse_periodic_runs(docs).collect()
    assert len(rows) == len(texts) and any(r["runs"] for r in rows)
    for row in rows:
        words = [w for w in (texts[row["doc_id"]] or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        want = runs_by_hand(words)
        assert [tuple(r) for r in row["runs"]] == want
        assert row["collapsed"] == collapsed_by_hand(words, want)


def test_empty_table(spark):
    assert periodic_runs.collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("pairs", [1, 100])
def test_results_do_not_depend_on_how_many_pairs_are_compared_at_once(monkeypatch, pairs):
    words, offsets = np.array([0, 1] * 60 + [2] * 9), np.array([0, 120, 129])
    want = [[0, 0, 120, 2], [1, 0, 9, 1]]
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", pairs)
    assert periodic_runs.find_runs(words, offsets).tolist() == want


def test_any_two_places_meet_the_sample():
    a, b = np.meshgrid(np.arange(57), np.arange(57))
    steps = periodic_runs.STEPS[a, b]
    assert np.isin((a + steps) % 57, periodic_runs.COVER).all() and np.isin((b + steps) % 57, periodic_runs.COVER).all()
