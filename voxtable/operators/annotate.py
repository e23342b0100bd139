"""Stage 1: clips and transcripts to per-utterance measures.

Each clip is decoded once on an executor (Arrow batches, ``mapInPandas``) and
turned into frame tracks by an estimator backend, and scored for quality in the
same pass. The tracks are reduced to one row of measures where they are made;
transcripts are then phonemized and rates computed. Audio and tracks are never
shuffled after that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.functions.wav import parse_wav
from voxtable.operators import estimators, speech
from voxtable.operators.audio import QUALITY_TYPE, SCORED_SECONDS, decode_mono
from voxtable.operators.batches import cached_model, model_key
from voxtable.operators.layout import spread
from voxtable.session import materialize

TRACKS_TYPE = [
    T.StructField("f0", T.ArrayType(T.FloatType())),
    T.StructField("periodicity", T.ArrayType(T.FloatType())),
    T.StructField("snr_frames", T.ArrayType(T.FloatType())),
    T.StructField("c50_frames", T.ArrayType(T.FloatType())),
    T.StructField("segments", T.ArrayType(T.StructType([T.StructField("start", T.DoubleType()),
                                                        T.StructField("end", T.DoubleType())]))),
    T.StructField("clip_seconds", T.DoubleType()),
]


class BuiltinEstimator:
    """Frame tracks from the built-in autocorrelation and energy estimators."""

    name = estimators.NAME

    def __call__(self, x: np.ndarray) -> dict:
        f0, per = estimators.pitch_track(x)
        snr, c50, segments = estimators.energy_tracks(x)
        return {"f0": f0.tolist(), "periodicity": per.tolist(), "snr_frames": snr.tolist(),
                "c50_frames": c50.tolist(), "segments": segments}


def frame_tracks(clips: DataFrame, estimator_factory: Callable[[], Callable[[np.ndarray], dict]] = BuiltinEstimator,
                 keep: Sequence[str] = ("utt_id",), audio: str = "audio",
                 scorer_factory: Callable[[], Callable[[np.ndarray], tuple]] | None = None) -> DataFrame:
    """Decode every clip once (16 kHz mono) and run the estimator; unreadable clips get null tracks.

    With ``scorer_factory`` the same pass adds ``stoi``, ``pesq`` and ``si_sdr``
    of each clip's first seconds (null without it, and for unreadable or empty clips).
    """
    keep = list(keep)
    schema = T.StructType([clips.schema[c] for c in keep] + TRACKS_TYPE + QUALITY_TYPE.fields)
    added = [f.name for f in schema][len(keep):]
    model = model_key(estimator_factory)
    scorer_model = model_key(scorer_factory) if scorer_factory else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        est = cached_model(estimator_factory, model)
        score = cached_model(scorer_factory, scorer_model) if scorer_factory else None
        for pdf in batches:
            rows = []
            for data in pdf["__bytes"]:
                x = decode_mono(data, estimators.RATE)
                row = {} if x is None else est(x) | {"clip_seconds": len(x) / estimators.RATE}
                if score and x is not None and len(x):
                    row |= zip(QUALITY_TYPE.fieldNames(), score(x[:SCORED_SECONDS * estimators.RATE]))
                rows.append(row)
            frame = pdf[keep].reset_index(drop=True)
            for name in added:
                frame[name] = pd.Series([row.get(name) for row in rows], dtype=object)
            yield frame

    src = spread(clips.select(*keep, F.col(f"{audio}.bytes").alias("__bytes")))
    return src.mapInPandas(run, schema)


def recording_tracks(clips: DataFrame, audio: str = "audio", key: str = "utt_id") -> DataFrame:
    """Pitch, periodicity and speech segments of every clip, for storing: audio is decoded once, here.

    ``n_frames`` is the number of whole 10 ms steps in the clip; ``f0`` and
    ``periodicity`` have one value for each. Clips that cannot be read have an
    ``error`` (``missing`` or ``invalid``) and nulls.
    """
    floats = T.ArrayType(T.FloatType())
    schema = T.StructType([clips.schema[key], T.StructField("error", T.StringType()), T.StructField("n_frames", T.IntegerType()),
                           T.StructField("f0", floats), T.StructField("periodicity", floats),
                           T.StructField("segments", next(f.dataType for f in TRACKS_TYPE if f.name == "segments"))])

    def track(data: bytes | None) -> tuple:
        info = parse_wav(data)
        samples = decode_mono(data, estimators.RATE)
        if samples is None:
            return info["error"], None, None, None, None
        whole = info["data_bytes"] // (info["channels"] * info["bits_per_sample"] // 8) * 100 // info["sample_rate"]
        # Resampling may round a step away, or add one.
        fitted = [np.pad(track, (0, max(0, whole - len(track))), "edge" if len(track) else "constant")[:whole].tolist()
                  for track in estimators.pitch_track(samples)]
        return None, whole, *fitted, estimators.energy_tracks(samples)[2]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tracks = pd.DataFrame([track(data) for data in batch["bytes"]], columns=schema.fieldNames()[1:], dtype=object)
            yield pd.concat([batch[[key]].reset_index(drop=True), tracks.astype({"n_frames": "Int32"})], axis=1)

    return spread(clips.select(key, F.col(f"{audio}.bytes").alias("bytes"))).mapInPandas(run, schema)


def annotate(clips: DataFrame, lexicon: DataFrame, text_col: str = "transcription",
             keys: Sequence[str] = ("utt_id", "split", "shard", "row_index", "speaker_id"),
             estimator_factory=BuiltinEstimator, scorer_factory=None) -> DataFrame:
    """Measures per clip: pitch mean/std, SNR, C50, speech duration, phonemes, speaking rate and quality.

    The audio is dropped; ``estimator`` names the backend that made the tracks.
    ``stoi``, ``pesq`` and ``si_sdr`` come from ``scorer_factory`` and are null
    without one. An unreadable clip keeps its row, with null measures.
    """
    keys = [k for k in keys if k in clips.columns]
    tracks = frame_tracks(clips, estimator_factory, [*keys, text_col], scorer_factory=scorer_factory)
    readable = F.col("clip_seconds").isNotNull()
    # Frame tracks are reduced in the task that made them; only one short row per clip goes on.
    reduced = tracks.withColumns({"__f0": speech.interpolate_unvoiced("f0", "periodicity"), "__m": speech.masked_means()})
    measures = reduced.select(
        *keys, text_col,
        speech.array_mean(F.col("__f0")).alias("utterance_pitch_mean"),
        speech.array_sample_std(F.col("__f0")).alias("utterance_pitch_std"),
        F.when(readable, F.col("__m.snr")).cast("float").alias("snr"),
        F.when(readable, F.col("__m.c50")).cast("float").alias("c50"),
        F.when(readable, speech.speech_duration("segments")).alias("speech_duration"), *QUALITY_TYPE.fieldNames())
    measures = materialize(measures, "clip_measures")
    spoken = speech.phonemize(measures, lexicon, text_col, keys=measures.columns)
    return spoken.select(
        *keys, text_col, "utterance_pitch_mean", "utterance_pitch_std", "snr", "c50",
        speech.phoneme_rate("phonemes", "speech_duration").alias("speaking_rate"), "phonemes", "speech_duration",
        *QUALITY_TYPE.fieldNames(), F.lit(getattr(estimator_factory, "name", "custom")).alias("estimator"))
