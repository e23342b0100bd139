"""Side-file readers on small files written here (all content is made up for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from voxtable.operators.curate import canonicalize_columns, exclusion_set
from voxtable.operators.specs import read_bin_spec
from voxtable.sources import shards, side_files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_pipe_separated_speaker_list_with_padded_headers(spark):
    base = tempfile.mkdtemp(prefix="spk-", dir="/tmp")
    write(f"{base}/SPEAKERS.TXT", " SPEAKER | GENDER | MINUTES\n 12 | M | 3.5\n 13 | F | 1\nbroken line\n x | F | 2\n")
    rows = sorted(tuple(r) for r in side_files.read_speaker_file(spark, f"{base}/SPEAKERS.TXT").collect())
    assert rows == [(12, "M"), (13, "F")]


def test_review_lists_feed_the_exclusion_set(spark):
    base = tempfile.mkdtemp(prefix="lists-", dir="/tmp")
    write(f"{base}/a/train_bad_samples.txt", "./train/1/2/1_2_000001.wav\n1_2_000002.normalized.txt\n\n")
    write(f"{base}/a/review_notes.txt", "./train/1/2/1_2_000003.wav\n")
    lines = side_files.read_review_lists(spark, base)
    got = sorted(r["sample_id"] for r in exclusion_set(lines).collect())
    assert got == ["1_2_000001", "1_2_000002"]


def test_spec_files_round_trip(spark):
    base = tempfile.mkdtemp(prefix="specfiles-", dir="/tmp")
    labels = {"snr_bins": ["noisy", "clean"], "reverberation_bins": ["far", "near"],
              "speaker_level_pitch_bins": ["low", "high"]}
    edges = {"noise": [10.0, 20.0, 30.0], "pitch_bins_male": [50.0, 100.0, 150.0]}
    write(f"{base}/labels.json", json.dumps(labels))
    write(f"{base}/edges.json", json.dumps(edges))
    spec_df = side_files.read_spec_files(spark, "files", f"{base}/labels.json", f"{base}/edges.json")
    spec = read_bin_spec(spec_df, "files")
    assert spec.get("noise").edges == [10.0, 20.0, 30.0]
    assert spec.get("reverberation").mode == "fit"
    assert spec.get("pitch", "male").labels == ["low", "high"] and spec.get("pitch", "female").edges is None
    side_files.write_spec_files(spec_df, f"{base}/saved")
    saved = [f for f in os.listdir(f"{base}/saved") if f.startswith("part-")]
    with open(f"{base}/saved/{saved[0]}", encoding="utf-8") as f:
        assert json.loads(f.read()) == edges


def test_split_folder_scan_prunes_and_checks_names(spark):
    out = tempfile.mkdtemp(prefix="splitscan-", dir="/tmp") + "/t"
    df = spark.createDataFrame([("a", "d", "train"), ("b", "d", "dev"), ("c", "e", "train")],
                               "utt_id string, dataset string, split string")
    shards.write_dataset_splits(df, out)
    got = side_files.scan_split_folder(spark, out, "d", splits="train+dev")
    assert sorted(r["utt_id"] for r in got.collect()) == ["a", "b"]
    with pytest.raises(ValueError):
        side_files.scan_split_folder(spark, out, "e", splits="dev")


def test_canonicalize_columns(spark):
    df = spark.createDataFrame([(b"x", "hi")], "clip binary, transcription string")
    assert canonicalize_columns(df, "clip", "transcription").columns == ["audio", "text"]
    with pytest.raises(ValueError):
        canonicalize_columns(df, "nope", "transcription")
    with pytest.raises(ValueError):
        canonicalize_columns(df.withColumn("text", df.transcription), "clip", "transcription")
