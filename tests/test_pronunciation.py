"""Pronunciations learnt from a lexicon: accuracy on hidden words, and the words that are asked for."""

from __future__ import annotations

import unicodedata

import pytest

from voxtable.operators import pronunciation
from voxtable.sources.tables import Corpus


@pytest.fixture(scope="module")
def pronouncer(spark, sf001):
    return pronunciation.learn_pronunciations(Corpus(spark, sf001).lexicon)


def test_hidden_words_are_pronounced_well(spark, sf001):
    row = pronunciation.held_out_error(Corpus(spark, sf001).lexicon, seed=3).first()
    assert row["n_words"] > 200 and row["error_rate"] < 0.03


def test_digraphs_and_unknown_letters(pronouncer):
    assert pronouncer("shad") == "ʃæd" and pronouncer("thap") == "θæp"
    assert pronouncer("日本") == "日本" and pronouncer("sh-日") == pronouncer("sh") + "-日"


def test_all_ways_to_divide_a_pronunciation_add_up():
    counts = pronunciation.spoken_shares("shoo", "ʃuː", None)
    assert sum(counts.values()) == pytest.approx(4)
    assert sum(n * len(spoken) for (_, spoken), n in counts.items()) == pytest.approx(3)
    assert pronunciation.spoken_shares("a", "abcd", None) == {} and pronunciation.divide("a", "abcd", {}) is None


def test_nothing_is_learnt_from_an_empty_lexicon(spark):
    assert pronunciation.learn_pronunciations(spark.createDataFrame([], "word string, ipa string"))("word") == "word"
