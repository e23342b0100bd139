"""Small cases with expected values written by hand."""

from __future__ import annotations

import datetime
import os
import statistics
import struct
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.operators.alignment import merge_audio_metadata
from voxtable.operators.audio import decode_mono, resample
from voxtable.operators.batches import map_batches
from voxtable.operators.distributions import quantile_edges
from voxtable.operators.prompts import read_prompt, render_prompt
from voxtable.operators.speakers import speaker_profile
from voxtable.plans import curation_jobs
from voxtable.plans.describe_jobs import with_any_prompt
from voxtable.sources import shards


def test_edges_equal_after_rounding_are_ties(spark):
    rows = [("s", v) for v in (0.0, 0.3, 0.1 + 0.2, 1.0)]
    edges = quantile_edges(spark.createDataFrame(rows, "shard string, v double"), "v", ["shard"], q=3).first()["edges"]
    assert edges == [0.0, 0.333333333, 0.666666667, 1.0]


def test_latest_annotation_wins_even_if_its_time_is_dropped(spark):
    day = lambda d: datetime.datetime(2026, 3, d)
    meta = spark.createDataFrame([("train", "u", day(1), "z", 9, 1.0), ("train", "u", day(2), "a", 1, 2.0)],
                                 "split string, utt_id string, annotated_at timestamp, shard string, row_index long, snr double")
    clips = spark.createDataFrame([("train", "u")], "split string, utt_id string")
    merged = merge_audio_metadata(clips, meta, columns_to_drop=["annotated_at"])
    assert "annotated_at" not in merged.columns and merged.first()["snr"] == 2.0


def test_transcripts_are_lowered_character_by_character(spark, tmp_path):
    spark.createDataFrame([("a", "ΟΔΟΣ É"), ("b", None)], "utt_id string, transcription string").write.parquet(f"{tmp_path}/recordings.parquet")
    got = {r[0]: r[2] for r in curation_jobs.normalize_transcript(spark, str(tmp_path)).collect()}
    assert got == {"a": "οδοσ é", "b": ""}


def test_shard_pattern_matches_shard_names(spark, sf001):
    names = {r[0] for r in curation_jobs.scan_parquet_shards(spark, sf001, "*_voice_*").select("shard").distinct().collect()}
    assert names and all("_voice_" in n for n in names)


def test_small_shards_are_written_as_one_file_each(spark, tmp_path):
    df = spark.range(0, 4000, numPartitions=16).select(F.concat(F.lit("s"), F.col("id") % 20).alias("shard"), "id")
    shards.write_parquet_shards(df, f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("shard_file=*/*.parquet"))) == 20


def test_lowering_the_rate_leaves_no_false_tone():
    t = np.arange(48000) / 48000
    kept = resample(np.sin(2 * np.pi * 1000 * t), 48000, 16000)
    folded = resample(np.sin(2 * np.pi * 11000 * t), 48000, 16000)
    assert abs(kept).max() > 0.9
    assert abs(folded).max() < 0.01


def test_prompt_values_are_read_back():
    templates = {"a": "Say [gender] twice.", "b": "Room: [reverberation]. Noise: [noise]. [[literal]] stays."}
    assert read_prompt("Room: very close. Noise: clean. [[literal]] stays.", templates) == {"reverberation": "very close", "noise": "clean"}
    assert read_prompt("Something else", templates) == {}


def test_every_utterance_gets_a_prompt(spark):
    rows = spark.createDataFrame([("u1", "quiet", "clean", None), ("u2", None, "clean", None), ("u3", None, None, None)],
                                 "utt_id string, sdr_noise string, noise string, speaker_name string")
    templates = {"anonymous_v2": "Noise: [sdr_noise]", "anonymous_v1": "Plain noise: [noise]"}
    first = rows.withColumn("template_id", F.lit("anonymous_v2"))
    found = with_any_prompt(first.withColumn("prompt", render_prompt(first, templates)), templates).collect()
    assert {r["utt_id"]: (r["template_id"], r["prompt"]) for r in found} == {
        "u1": ("anonymous_v2", "Noise: quiet"), "u2": ("anonymous_v1", "Plain noise: clean"), "u3": ("anonymous_v1", "Plain noise: unspecified")}


def test_a_worker_builds_one_model_for_all_its_tasks(spark, tmp_path):
    log = str(tmp_path / "built")

    def helper(n):
        return n + 1

    def factory():
        with open(log, "a") as f:
            f.write(f"{os.getpid()}\n")
        return lambda pdf: pd.DataFrame({"m": [helper(n) for n in pdf["id"]]})

    for tasks in (16, 24):
        out = map_batches(spark.range(200), factory, [T.StructField("m", T.LongType())], tasks=tasks)
        assert out.where("m = id + 1").count() == 200
    workers = open(log).read().split()
    assert len(workers) == len(set(workers))


@pytest.mark.parametrize(("bits", "pcm"), [
    (8, bytes([128, 192, 0])), (16, struct.pack("<3h", 0, 1 << 14, -(1 << 15))),
    (24, b"\0\0\0" b"\0\0\x40" b"\0\0\x80"), (32, struct.pack("<3i", 0, 1 << 30, -(1 << 31)))])
def test_clips_of_every_sample_width_are_decoded(bits, pcm):
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(pcm), b"WAVE", b"fmt ", 16, 1, 1, 16000, 16000 * bits // 8, bits // 8, bits,
                         b"data", len(pcm))
    assert decode_mono(header + pcm).tolist() == [0.0, 0.5, -1.0]


def test_speaker_profile_hashes_the_utterances_before_any_sort(spark, sf001):
    profile = speaker_profile(spark.read.parquet(f"{sf001}/utterances.parquet"))
    plan = profile._jdf.queryExecution().sparkPlan().toString()
    below_sorts = plan[plan.rindex("SortAggregate"):] if "SortAggregate" in plan else plan
    assert "HashAggregate" in below_sorts


def test_prompts_of_other_templates_are_told_apart_in_one_pass():
    templates = {"a": "[gender] [accent] [pitch] [noise] [reverberation] end.", "b": "[noise], [pitch]"}
    assert read_prompt("x " * 2000 + "end", templates) == {}
    assert read_prompt("clean, very high, but warm", templates) == {"noise": "clean", "pitch": "very high, but warm"}
