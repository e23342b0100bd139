"""Clips to descriptions, the training set, and tagging of pooled corpora, on small invented tables."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from tests.conftest import data_dir
from voxtable.functions.wav import encode_pcm16
from voxtable.operators.audio import FilterScorer
from voxtable.plans import audio_jobs, recording_jobs, tagging_jobs

CLIP = "utt_id string, split string, shard string, row_index long, speaker_id long, transcription string, audio struct<bytes:binary,path:string>"


def spoken(hz: float) -> bytes:
    """A made-up clip: a tone between two silences."""
    t = np.arange(12000) / 16000
    return encode_pcm16(np.concatenate([np.zeros(3000), 0.5 * np.sin(2 * np.pi * hz * t), np.zeros(3000)]), 16000)


def write(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/{name}.parquet")


def test_scores_follow_the_filter_and_its_curve():
    x = np.concatenate([np.ones(4), -np.ones(4)]).astype(np.float32)
    row = {"kernel": [1.0, 1.0], "gain": 1.0, "bias": 0.0, "low": 1.0, "high": 5.0}
    scorer = FilterScorer([row | {"score": s} for s in ("pesq", "si_sdr", "stoi")])
    scorer.hop = 2
    # Responses 2, 2, -2, -2: the mean of the positive parts is 1.
    assert scorer(x) == pytest.approx([1 + 4 / (1 + np.exp(-1))] * 3)
    assert scorer(x[:1]) == pytest.approx([1 + 4 / (1 + np.exp(-1))] * 3)


def test_every_clip_is_described_or_has_a_reason(spark, sf001, tmp_path):
    base, out = str(tmp_path / "corpus"), str(tmp_path / "out")
    for name in ("lexicon", "quality_models", "bin_specs", "prompt_templates"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    write(spark, base, "speakers", [(1, " m ", "Ana ", None, "d"), (2, "F", None, None, "d"), (3, "X", None, None, "d")],
          "speaker_id long, gender_code string, name string, accent string, dataset string")
    clips = [(f"u{i}", "train", f"s{i % 2}", i, i % 3 + 1, "some words here", (spoken(100 + 20 * i), None)) for i in range(6)]
    clips += [("none", "train", "s0", 6, 1, "words", (None, "a.wav")), ("bad", "train", "s1", 7, 1, "words", (b"RIFF", None)),
              ("silent", "train", "s1", 8, 2, "words", (encode_pcm16(np.zeros(8000), 16000), None))]
    write(spark, base, "recordings", clips, CLIP)
    first = {r["utt_id"]: r for r in recording_jobs.describe_recordings(spark, base, output=out).collect()}
    assert len(first) == len(clips)
    assert first["none"]["problem"] == first["bad"]["problem"] == "no_audio"
    assert first["silent"]["problem"] == "missing_keyword"
    # Speaker 3 has no known gender, which the anonymous template names.
    assert {u for u, r in first.items() if r["text_description"]} == {"u0", "u1", "u3", "u4"}
    assert all(bool(r["text_description"]) == (r["problem"] is None) == (r["prompt"] is not None) for r in first.values())
    assert first["u0"]["template_id"] == "named_v2" and first["u0"]["gender"] == "male"

    write(spark, base, "recordings", [("new", "train", "s0", 9, 1, "more words", (spoken(140), None))], CLIP)
    second = {r["utt_id"]: r for r in recording_jobs.describe_recordings(spark, base, output=out).collect()}
    assert second.pop("new")["problem"] is None
    assert second == first


def test_no_clips_give_no_descriptions(spark, sf001, tmp_path):
    base = str(tmp_path)
    for name in ("lexicon", "quality_models", "bin_specs", "prompt_templates", "speakers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    write(spark, base, "recordings", [], CLIP)
    assert recording_jobs.describe_recordings(spark, base).count() == 0


def test_training_set_names_the_first_obstacle(spark, tmp_path):
    base, settings = str(tmp_path), "s"
    ok = (spoken(120), None)
    names = ["ready", "excluded", "other_split", "no_snr", "blank", "unreadable"]
    write(spark, base, "recordings", [(u, "train", "s", i, 1, None if i else "Text", ok if u != "unreadable" else (b"", None))
                                      for i, u in enumerate(names)], CLIP)
    rows = [(u, "dev" if u == "other_split" else "train", float("nan") if u == "no_snr" else 1.0, 1.0) for u in names]
    write(spark, base, "utterances", rows + rows, "utt_id string, split string, snr float, c50 float")
    write(spark, base, "exclusion_lines", [("bad_samples.txt", 1, "./a/excluded.v2.wav"), ("bad_sample.txt", 1, "excluded.txt"),
                                           ("review_notes.txt", 1, "ready.wav")], "list_file string, line_no long, line string")
    day = lambda d: datetime(2026, 3, d)
    texts = [(u, settings, "m", " \t" if u == "blank" else "old", day(1)) for u in names]
    write(spark, base, "generations", texts + [("ready", settings, "m", "new ", day(2)), ("ready", "other", "m", "no", day(3))],
          "utt_id string, settings_hash string, model string, text_description string, finished_at timestamp_ntz")
    got = {r["utt_id"]: tuple(r)[2:] for r in recording_jobs.assemble_training_set(spark, base, settings).collect()}
    assert got == {"ready": ("ready", "Text", "new "), "excluded": ("excluded", "", None), "other_split": ("unannotated", "", None),
                   "no_snr": ("unannotated", "", None), "blank": ("undescribed", "", None), "unreadable": ("unreadable", "", None)}


def test_equal_speaker_ids_of_two_corpora_stay_apart(spark, sf001, tmp_path):
    base = str(tmp_path)
    spark.read.parquet(f"{sf001}/bin_specs.parquet").write.parquet(f"{base}/bin_specs.parquet")
    schema = ("dataset string, utt_id string, split string, shard string, row_index long, speaker_id long, gender string, {} string,"
              " utterance_pitch_mean float, utterance_pitch_std float, snr float, c50 float, speaking_rate float")
    row = lambda d, u, speaker, pitch, x: (d, u, "train", "s", 0, speaker, "male", "text", pitch, x, x, x, x)
    write(spark, base, "utterances", [row("own", "a", 1, 100.0, 0.0), row("own", "b", None, 100.0, 7.0)], schema.format("text"))
    write(spark, base, "partner_utterances", [row("partner", "a", 1, 170.0, 3.5)], schema.format("transcript"))
    got = {(r["dataset"], r["utt_id"]): (r["pitch"], r["speaking_rate"], r["speaking_rate_value"])
           for r in tagging_jobs.tag_keywords_pooled(spark, base).collect()}
    assert got == {("own", "a"): ("very low pitch", "very slow", 0.0), ("own", "b"): (None, "very fast", 7.0),
                   ("partner", "a"): ("very high pitch", "steady pace", 3.5)}


def test_clips_of_one_name_are_all_exported(spark, tmp_path):
    clips = [("a", "train", "s", 0, 1, None, (b"one", "x/a.wav")), ("b", "train", "s", 1, 1, None, (b"two", "y/a.wav"))]
    write(spark, str(tmp_path), "recordings", clips, CLIP)
    spark.conf.set("spark.voxtable.outputDir", str(tmp_path / "out"))
    try:
        rows = audio_jobs.export_audio_sample(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.voxtable.outputDir")
    assert [(r["out_name"], r["n_bytes"]) for r in rows] == [("a.wav", 3)] * 2
    assert sorted(p.read_bytes() for p in (tmp_path / "out").rglob("a.wav")) == [b"one", b"two"]


def test_tracks_have_one_value_for_each_whole_step(spark):
    base = data_dir("sf0.1")
    info = {r["utt_id"]: r for r in audio_jobs.clip_audio_info(spark, base).collect()}
    tracks = recording_jobs.track_recordings(spark, base).collect()
    assert len(tracks) == len(info) and any(r["error"] for r in tracks) and any(r["segments"] for r in tracks)
    for r in tracks:
        clip = info[r["utt_id"]]
        assert r["error"] == clip["error"]
        if r["error"]:
            assert (r["n_frames"], r["f0"], r["periodicity"], r["segments"]) == (None,) * 4
            continue
        assert r["n_frames"] == clip["n_samples"] * 100 // clip["sample_rate"] == len(r["f0"]) == len(r["periodicity"])
        assert all(30 <= f <= 1000 for f in r["f0"]) and all(0 <= p <= 1 for p in r["periodicity"])
        ends = [t for s in r["segments"] for t in (s["start"], s["end"])]
        assert ends == sorted(ends) and (not ends or 0 <= ends[0] and ends[-1] <= clip["duration_s"] + 1e-4)
