"""Jobs checked against plain-Python recomputations on the regular corpus.

Durations come from the standard library's ``wave`` module and quantiles from
NumPy, independently of the library's own parsers.
"""

from __future__ import annotations

import os
import io
import wave

import duckdb
import numpy as np
import pytest

from tests.conftest import data_dir


def python_durations(base: str) -> dict[str, float]:
    rows = duckdb.sql(f"SELECT utt_id, audio.path, audio.bytes FROM '{base}/recordings.parquet'").fetchall()
    best: dict[str, tuple[str, bytes]] = {}
    for utt, path, data in rows:
        if path is not None and (path not in best or utt < best[path][0]):
            best[path] = (utt, data)
    out = {}
    for path, (_, data) in best.items():
        try:
            with wave.open(io.BytesIO(data)) as w:
                out[path] = w.getnframes() / w.getframerate()
        except Exception:
            out[path] = 0.0
    return out


def utterance_rows(base: str):
    return duckdb.sql(f"SELECT utt_id, shard, row_index, text, file_name FROM '{base}/utterances.parquet'").fetchall()


def collapse(name):
    return None if name is None else name.replace("audio_outputs/audio_outputs/", "audio_outputs/")


def wave_facts(data):
    try:
        with wave.open(io.BytesIO(data)) as w:
            return w.getframerate(), w.getnchannels(), w.getnframes()
    except Exception:
        return None


def test_clip_audio_info_agrees_with_the_wave_module(spark):
    from voxtable.plans import audio_jobs
    base = data_dir("sf0.1")
    rows = duckdb.sql(f"SELECT utt_id, audio.bytes FROM '{base}/recordings.parquet'").fetchall()
    got = {r["utt_id"]: r for r in audio_jobs.clip_audio_info(spark, base).collect()}
    for utt, data in rows:
        r = got[utt]
        if data is None or len(data) == 0:
            assert r["error"] == "missing"
            continue
        facts = wave_facts(data)
        if facts is None:
            assert r["error"] == "invalid"
        else:
            assert (r["sample_rate"], r["channels"], r["n_samples"]) == facts
            assert r["duration_s"] == pytest.approx(facts[2] / facts[0])


def test_encode_wav_keeps_the_samples_and_is_idempotent(spark):
    from voxtable.operators import audio
    from voxtable.plans import audio_jobs
    base = data_dir("sf0.1")
    source = dict(duckdb.sql(f"SELECT utt_id, audio.bytes FROM '{base}/recordings.parquet'").fetchall())
    encoded = audio_jobs.encode_wav(spark, base)
    again = audio.encode_wav(encoded.select("utt_id", encoded["wav"].alias("b"))
                             .selectExpr("utt_id", "named_struct('bytes', b, 'path', cast(null as string)) AS audio"))
    first = {r["utt_id"]: bytes(r["wav"]) for r in encoded.collect()}
    second = {r["utt_id"]: bytes(r["wav"]) for r in again.collect()}
    assert first == second
    for utt, wav in first.items():
        with wave.open(io.BytesIO(wav)) as w, wave.open(io.BytesIO(source[utt])) as s:
            assert w.readframes(w.getnframes()) == s.readframes(s.getnframes())


def test_approximate_rate_edges_stay_within_the_rank_tolerance(spark):
    from voxtable.plans import tagging_jobs
    base = data_dir("sf0.01")
    values = np.array([v for (v,) in duckdb.sql(
        f"SELECT CAST(speaking_rate AS DOUBLE) FROM '{base}/utterances.parquet' WHERE isfinite(speaking_rate)").fetchall()])
    rows = sorted((r["idx"], r["edge"], r["n_rows"]) for r in tagging_jobs.approx_rate_quantile_edges(spark, base).collect())
    n = len(values)
    assert rows[0][1] == values.min() and rows[-1][1] == values.max()
    for idx, edge, _ in rows:
        assert abs((values <= edge).sum() - idx / 7 * n) <= 0.01 * n
    edges = [e for _, e, _ in rows]
    counts = [int(((values > edges[i - 1]) & (values <= edges[i])).sum()) + (int((values == edges[0]).sum()) if i == 1 else 0)
              for i in range(1, 8)]
    assert [c for _, _, c in rows] == [0] + counts


def test_tokens_decode_back_to_the_chat_text(spark):
    from tokenizers import Tokenizer

    from voxtable.plans import describe_jobs
    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = describe_jobs.tokenize_prompts(spark, data_dir("sf0.001")).where("prompt IS NOT NULL").limit(20).collect()
    assert rows
    for r in rows:
        assert tok.decode(r["input_ids"]) == r["chat_text"]


def test_transcripts_have_as_many_tokens_as_the_library_gives(spark):
    from tokenizers import Tokenizer

    from voxtable.plans import describe_jobs
    tok = Tokenizer.from_str(describe_jobs.read_tokenizer())
    rows = describe_jobs.count_text_tokens(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        assert r["n_tokens"] == (None if r["text"] is None else len(tok.encode(r["text"]).ids))


def test_resampled_clips_have_the_target_length(spark):
    from voxtable.plans import audio_jobs
    base = data_dir("sf0.01")
    source = dict(duckdb.sql(f"SELECT utt_id, audio.bytes FROM '{base}/recordings.parquet'").fetchall())
    for r in audio_jobs.resample_audio(spark, base).collect():
        facts = wave_facts(source[r["utt_id"]]) if source[r["utt_id"]] else None
        if facts is None or r["decoded"] is None:
            continue
        rate, _, frames = facts
        assert abs(len(r["decoded"]["array"]) - frames * 16000 / rate) <= 1
