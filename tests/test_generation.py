"""Resumable generation: keyed pending sets, chunked appends and endpoint retries."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from voxtable.operators.batches import map_batches
from voxtable.operators.specs import read_bin_spec
from voxtable.operators.tagging import tag_stored
from voxtable.plans import describe_jobs
from voxtable.sources.tables import Corpus

SETTINGS = "s1"


def queue(spark, n=40):
    rows = [(f"u{i}", f"prompt {i}") for i in range(n)] + [("u0", "prompt 0")]
    return spark.createDataFrame(rows, "utt_id string, prompt string")


class EchoModel:
    """A stand-in model that writes the prompt back with a marker."""

    def __call__(self, batch: pd.DataFrame):
        return [f"desc of {p}" for p in batch["prompt"]]


class FailsOnceModel:
    """A made-up model that gives no text the first time it sees an id (markers in a shared folder)."""

    folder = None

    def __call__(self, batch: pd.DataFrame):
        import os
        out = []
        for utt, prompt in zip(batch["utt_id"], batch["prompt"]):
            marker = os.path.join(self.folder, utt)
            if not os.path.exists(marker):
                open(marker, "w").close()
                out.append(None)
            else:
                out.append(f"desc of {prompt}")
        return out


@pytest.mark.parametrize("job", [describe_jobs.describe_utterances, describe_jobs.describe_per_speaker, describe_jobs.describe_until_complete,
                                 describe_jobs.describe_remote_endpoint])
def test_every_utterance_is_described(spark, job):
    described = job(spark, data_dir("sf0.001"))
    texts = [r["text_description"] for r in described.select("text_description").collect()]
    assert texts and all(texts) and not any("unspecified" in t for t in texts)


def test_a_batch_function_is_not_called_for_columns_that_go_unused(spark):
    def factory():
        def fails(pdf):
            raise ValueError("called")
        return fails

    rows = spark.range(20).withColumn("half", F.col("id") % 2)
    out = map_batches(rows, factory, [T.StructField("text", T.StringType())])
    assert out.groupBy("half").count().count() == 2


def test_chosen_rows_keep_the_pitch_labels_of_all_utterances(spark, sf001):
    corpus = Corpus(spark, sf001)
    u, spec = corpus.utterances, read_bin_spec(corpus.bin_specs, "preset_a")
    some = u.where("row_index % 5 = 0")
    every, chosen = tag_stored(u, spec), tag_stored(u, spec, rows=some)
    assert chosen.count() == some.count()
    assert chosen.select("utt_id", "shard", "row_index", "pitch").exceptAll(every.select("utt_id", "shard", "row_index", "pitch")).count() == 0


def test_other_columns_pass_a_batch_function_with_nan_as_missing(spark):
    def factory():
        return lambda pdf: pd.DataFrame({"double": pdf["id"] * 2})

    rows = spark.createDataFrame([(1, 0.5), (2, float("nan")), (3, None)], "id long, snr float")
    out = map_batches(rows, factory, [T.StructField("double", T.LongType())], input_columns=["id"])
    assert sorted(out.collect()) == [(1, 0.5, 2), (2, None, 4), (3, None, 6)]
