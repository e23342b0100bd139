"""Audio jobs on synthetic clips built here: tones between silences and broken files."""

from __future__ import annotations

import os
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxtable.functions.wav import canonical_wav, encode_pcm16, parse_wav
from voxtable.operators import audio
from voxtable.sources import audio_files

SCHEMA = "utt_id string, shard string, row_index long, audio struct<bytes:binary,path:string>"


def tone(rate=16000, seconds=0.5, hz=220.0, channels=1, silence=0.25):
    t = np.arange(int(rate * seconds)) / rate
    x = 0.5 * np.sin(2 * np.pi * hz * t)
    pad = np.zeros(int(rate * silence))
    x = np.concatenate([pad, x, pad])
    return encode_pcm16(np.repeat(x[:, None], channels, axis=1), rate)


def with_extra_chunk(wav: bytes) -> bytes:
    info = parse_wav(wav)
    extra = b"LIST" + struct.pack("<I", 4) + b"abcd"
    body = wav[12:info["data_offset"] - 8] + extra + wav[info["data_offset"] - 8:]
    return b"RIFF" + struct.pack("<I", 4 + len(body)) + b"WAVE" + body


@pytest.fixture(scope="module")
def clips(spark):
    good = tone()
    rows = [
        ("ok", "s.parquet", 0, {"bytes": good, "path": "a/ok.wav"}),
        ("stereo", "s.parquet", 1, {"bytes": tone(24000, channels=2), "path": "a/stereo.wav"}),
        ("extra", "s.parquet", 2, {"bytes": with_extra_chunk(good), "path": "a/extra.flac"}),
        ("silent", "s.parquet", 3, {"bytes": encode_pcm16(np.zeros(800), 8000), "path": None}),
        ("truncated", "s.parquet", 4, {"bytes": good[:30], "path": "a/t.wav"}),
        ("empty", "t.parquet", 0, {"bytes": b"", "path": "a/e.wav"}),
        ("path_only", "t.parquet", 1, {"bytes": None, "path": "a/p.wav"}),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_clip_info_flags_missing_and_invalid(clips):
    rows = {r["utt_id"]: r for r in audio.clip_audio_info(clips).collect()}
    assert rows["ok"]["sample_rate"] == 16000 and rows["ok"]["duration_s"] == pytest.approx(1.0)
    assert rows["stereo"]["channels"] == 2 and rows["stereo"]["n_samples"] == 24000
    assert rows["extra"]["error"] is None
    assert rows["silent"]["error"] is None
    assert rows["truncated"]["error"] == "invalid"
    assert rows["empty"]["error"] == "missing" and rows["path_only"]["error"] == "missing"


def test_encode_wav_is_canonical_and_idempotent(clips):
    rows = {r["utt_id"]: r for r in audio.encode_wav(clips).collect()}
    assert set(rows) == {"ok", "stereo", "extra", "silent"}
    wav = bytes(rows["extra"]["wav"])
    assert len(wav) == 44 + parse_wav(wav)["data_bytes"]
    assert canonical_wav(wav, parse_wav(wav)) == wav
    assert wav == bytes(rows["ok"]["wav"])


def test_resolve_audio_prefers_bytes_then_files(spark, clips):
    files = spark.createDataFrame([("a/p.wav", b"xyz")], "path string, content binary")
    rows = {r["utt_id"]: r for r in audio.resolve_audio(clips, files).collect()}
    assert rows["ok"]["source"] == "bytes"
    assert rows["path_only"]["source"] == "path" and rows["path_only"]["n_bytes"] == 3
    assert rows["empty"]["source"] == "none" and rows["empty"]["bytes"] is None


def test_export_writes_same_bytes_and_repeats_safely(spark, clips):
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    named = clips.withColumn("file_name", audio.export_names(clips))
    data = named.select("utt_id", "file_name", F.col("audio.bytes").alias("bytes"))
    for _ in range(2):
        manifest = {r["utt_id"]: r for r in audio.write_files(data, folder, "file_name", "bytes", ["utt_id"]).collect()}
    assert manifest["ok"]["file_name"] == "s_row0.wav"
    assert manifest["empty"]["file_name"] == "" and manifest["empty"]["n_bytes"] == 0
    with open(os.path.join(folder, "s_row0.wav"), "rb") as f:
        assert f.read() == tone()
    assert sorted(os.listdir(folder)) == ["s_row0.wav", "s_row1.wav", "s_row2.wav", "s_row3.wav", "s_row4.wav"]


def test_sample_names_force_wav_extension(spark):
    df = spark.createDataFrame([("x/a.flac", 1), ("x/b", 2), (None, 3)], "p string, i long")
    got = [r[0] for r in df.select(audio.sample_out_name(F.col("p"), F.col("i"))).collect()]
    assert got == ["a.wav", "b.wav", "audio_3.wav"]


def test_wav_tree_and_corpus_from_files(spark):
    folder = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    os.makedirs(os.path.join(folder, "spk", "ch"))
    for name, data in [("spk/ch/u1.wav", tone()), ("spk/ch/u2.wav", tone(hz=330)), ("spk/notes.txt", b"x")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    files = audio_files.list_wav_files(spark, folder)
    tree = audio_files.wav_tree(files)
    assert sorted(r["stem"] for r in tree.collect()) == ["u1", "u2"]
    transcripts = spark.createDataFrame([("u1", "Hello There")], "stem string, text string")
    built = {r["file_name"]: r for r in audio_files.build_corpus(tree.select("audio"), transcripts).collect()}
    assert built["u1.wav"]["transcription_normalised"] == "hello there"
    assert built["u2.wav"]["transcription"] == ""


def test_separated_stems_sum_to_the_input(clips):
    rows = {r["utt_id"]: r for r in audio.separate_vocals(clips, model_rate=16000).collect()}
    voc, oth = bytes(rows["ok"]["vocals"]), bytes(rows["ok"]["others"])
    iv, io = parse_wav(voc), parse_wav(oth)
    from voxtable.functions.wav import pcm_samples
    total = pcm_samples(voc, iv)[:, 0] + pcm_samples(oth, io)[:, 0]
    original = pcm_samples(tone(), parse_wav(tone()))[:, 0]
    assert np.abs(total - original).max() < 3 / 32768
    assert rows["truncated"]["vocals"] is None


def test_bare_bytes_and_paths_become_audio_structs(spark):
    raw = spark.createDataFrame([(b"abc",)], "audio binary")
    path = spark.createDataFrame([("x/a.wav",)], "audio string")
    assert audio.as_audio_struct(raw).collect()[0]["audio"]["bytes"] == bytearray(b"abc")
    assert audio.as_audio_struct(path).collect()[0]["audio"]["path"] == "x/a.wav"
    with pytest.raises(TypeError):
        audio.as_audio_struct(spark.createDataFrame([(1,)], "audio int"))


def test_tasks_without_accelerators_run_on_cpu(spark):
    from voxtable.operators.batches import task_device
    devices = spark.range(2).rdd.map(lambda _: task_device()).collect()
    assert set(devices) == {"cpu"}
