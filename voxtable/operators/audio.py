"""Clip-level audio jobs: header facts, re-encoding, resolving bytes, export and decoding.

Audio cells can be megabytes, so these operators select only the columns
they need before any Python node, never shuffle audio, and do their per-clip
work in Arrow batches on executors. File writes go through ``pyarrow.fs``
(local, HDFS or object stores), write the same bytes to the same name on a
retry, and never delete anything.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.functions.text import basename, export_file_name
from voxtable.operators.layout import spread
from voxtable.session import open_filesystem
from voxtable.functions.wav import (canonical_wav, encode_pcm16, parse_wav, pcm_samples,
                                    wav_duration, wav_info)

# Clips in one Arrow batch; what Python makes of a batch is held in memory at once.
BATCH_BYTES = 4 << 20


def small_batches(df: DataFrame) -> DataFrame:
    """``df`` spread over tasks, in a session whose Arrow batches end at ``BATCH_BYTES``, since clips are long."""
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(df.sparkSession.conf.get(size).rstrip("b")) <= BATCH_BYTES:
        df.sparkSession.conf.set(size, BATCH_BYTES)
    return spread(df)


def as_audio_struct(df: DataFrame, audio: str = "audio") -> DataFrame:
    """Normalise an audio column to ``struct<bytes, path>``: bare bytes or a bare path become the struct."""
    kind = df.schema[audio].dataType
    if isinstance(kind, T.BinaryType):
        value = F.struct(F.col(audio).alias("bytes"), F.lit(None).cast("string").alias("path"))
    elif isinstance(kind, T.StringType):
        value = F.struct(F.lit(None).cast("binary").alias("bytes"), F.col(audio).alias("path"))
    elif isinstance(kind, T.StructType) and {"bytes", "path"} <= set(kind.fieldNames()):
        value = F.struct(F.col(f"{audio}.bytes").alias("bytes"), F.col(f"{audio}.path").alias("path"))
    else:
        raise TypeError(f"column {audio!r} of type {kind.simpleString()} is not audio")
    return df.withColumn(audio, value)


def has_bytes(audio: str = "audio") -> Column:
    b = F.col(f"{audio}.bytes")
    return b.isNotNull() & (F.length(b) > 0)


def clip_audio_info(df: DataFrame, audio: str = "audio", key: str = "utt_id") -> DataFrame:
    """Sample rate, channels, frames and duration of every clip, or ``missing``/``invalid``."""
    df = spread(df)
    info = wav_info(F.col(f"{audio}.bytes"))
    frame_bytes = F.col("i.channels") * F.floor(F.col("i.bits_per_sample") / 8)
    return (df.select(key, info.alias("i"))
            .select(key, F.col("i.sample_rate").alias("sample_rate"), F.col("i.channels").alias("channels"),
                    F.floor(F.col("i.data_bytes") / frame_bytes).cast("bigint").alias("n_samples"),
                    (F.col("i.data_bytes") / frame_bytes / F.col("i.sample_rate")).alias("duration_s"),
                    F.col("i.error").alias("error")))


@F.pandas_udf(T.BinaryType())
def _canonical(audio_bytes: pd.Series) -> pd.Series:
    out = []
    for v in audio_bytes:
        info = parse_wav(v)
        out.append(None if info["error"] else canonical_wav(v, info))
    return pd.Series(out, dtype=object)


def encode_wav(df: DataFrame, audio: str = "audio", key: str = "utt_id") -> DataFrame:
    """Every readable clip re-encoded as a canonical 16-bit PCM WAV; unreadable clips are left out."""
    df = spread(df)
    info = wav_info(F.col(f"{audio}.bytes"))
    return (df.select(key, F.col(f"{audio}.bytes").alias("__b"), info.alias("i"))
            .where(F.col("i.error").isNull())
            .select(key, _canonical("__b").alias("wav"), F.col("i.sample_rate").alias("sample_rate"),
                    F.col("i.channels").alias("channels")))


def resolve_audio(df: DataFrame, files: DataFrame | None = None, audio: str = "audio",
                  key: str = "utt_id") -> DataFrame:
    """Each clip's bytes: ``audio.bytes`` when non-empty, else the file at ``audio.path``.

    ``files`` is a listing ``(path, content)`` such as
    ``spark.read.format("binaryFile")``; it is joined by path only for rows
    that need it. Without it, path-only rows have no bytes.
    """
    base = df.select(key, F.col(f"{audio}.bytes").alias("__b"), F.col(f"{audio}.path").alias("__path"))
    own = F.col("__b").isNotNull() & (F.length("__b") > 0)
    with_bytes = base.where(own).select(key, F.col("__b").alias("bytes"), F.lit("bytes").alias("source"))
    # Only rows without bytes meet the file listing, so clip bytes never move.
    needing = base.where(~own).select(key, "__path")
    if files is not None:
        f = files.select(F.col("path").alias("__path"), F.col("content").alias("__c"))
        needing = needing.join(f.join(needing.select("__path").distinct(), "__path", "left_semi"),
                               on="__path", how="left")
    else:
        needing = needing.withColumn("__c", F.lit(None).cast("binary"))
    from_files = needing.select(key, F.col("__c").alias("bytes"),
                                F.when(F.col("__c").isNotNull(), F.lit("path")).otherwise(F.lit("none")).alias("source"))
    out = with_bytes.unionByName(from_files)
    return out.select(key, "bytes", "source", F.length("bytes").cast("bigint").alias("n_bytes"))


def write_files(df: DataFrame, folder: str, name_col: str, bytes_col: str,
                keep: Sequence[str] = ()) -> DataFrame:
    """Write each row's bytes to ``folder/name`` on executors; returns ``(keep..., name, n_bytes)``.

    A file is written to a temporary name and moved into place, so a reader
    never sees half a file. A file that already exists (from a retried task or
    an earlier run) is kept when its content matches and is an error otherwise;
    nothing is overwritten or deleted. Rows with an empty name or no bytes
    write nothing (``n_bytes`` 0).
    """
    keep = [c for c in keep if c != name_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        filesystem, root = open_filesystem(folder)
        for pdf in batches:
            sizes = []
            for name, data in zip(pdf[name_col], pdf[bytes_col]):
                if not name or data is None:
                    sizes.append(0)
                    continue
                target = f"{root}/{name}"
                existing = filesystem.get_file_info(target)
                if existing.type != fs.FileType.NotFound:
                    # Written by an earlier attempt or run: keep it if it is the same.
                    if existing.size != len(data) or filesystem.open_input_stream(target).read() != bytes(data):
                        raise FileExistsError(f"{target} exists with other content")
                    sizes.append(len(data))
                    continue
                parent = target.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                tmp = f"{target}.tmp-{os.getpid()}"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(bytes(data))
                filesystem.move(tmp, target)
                sizes.append(len(data))
            out = pdf[keep].copy()
            out[name_col] = pdf[name_col]
            out["n_bytes"] = sizes
            yield out

    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(name_col, T.StringType()),
                                                          T.StructField("n_bytes", T.LongType())])
    return spread(df.select(*keep, name_col, bytes_col)).mapInPandas(run, schema)


def export_names(df: DataFrame, audio: str = "audio") -> Column:
    """``{shard stem}_row{row_index}.wav`` for clips with bytes, ``''`` otherwise."""
    return F.when(has_bytes(audio), export_file_name("shard", "row_index")).otherwise(F.lit(""))


def sample_out_name(path: Column, row_index: Column) -> Column:
    """Basename of the path with its extension forced to ``.wav``; ``audio_{i}.wav`` without a path."""
    b = basename(path)
    stem = F.regexp_replace(b, r"(?<=.)\.[^.]*$", "")
    return F.when(path.isNull(), F.concat(F.lit("audio_"), row_index.cast("string"), F.lit(".wav"))) \
        .otherwise(F.concat(stem, F.lit(".wav")))


@F.pandas_udf(T.DoubleType())
def wav_seconds(audio_bytes: pd.Series) -> pd.Series:
    """Duration in seconds of each clip (data bytes / frame bytes / rate), null when unreadable."""
    return pd.Series([wav_duration(parse_wav(v)) for v in audio_bytes], dtype="float64")


def resample(x: np.ndarray, rate: int, target: int) -> np.ndarray:
    """Resample mono samples by linear interpolation between neighbouring samples.

    Before the rate is lowered, frequencies that the new rate cannot hold are
    removed; they would fold back as false tones.
    """
    if rate == target or len(x) == 0:
        return x.astype(np.float32)
    if target < rate:
        spectrum = np.fft.rfft(x)
        spectrum[np.fft.rfftfreq(len(x), 1.0 / rate) >= target / 2] = 0
        x = np.fft.irfft(spectrum, len(x))
    n_out = int(round(len(x) * target / rate))
    t = np.arange(n_out) * (rate / target)
    return np.interp(t, np.arange(len(x)), x).astype(np.float32)


def decode_mono(data: bytes | None, target_rate: int = 16000, max_seconds: float | None = None):
    """Decode a WAV clip to mono float32 at ``target_rate``, optionally cropped; ``None`` if unreadable."""
    info = parse_wav(data)
    if info["error"] or info["bits_per_sample"] not in (8, 16, 24, 32):
        return None
    x = pcm_samples(data, info).mean(axis=1)
    x = resample(x, info["sample_rate"], target_rate)
    if max_seconds is not None:
        x = x[:int(max_seconds * target_rate)]
    return x


DECODED_TYPE = T.StructType([T.StructField("array", T.ArrayType(T.FloatType())),
                             T.StructField("sampling_rate", T.IntegerType())])


def resample_audio(df: DataFrame, target_rate: int = 16000, max_seconds: float | None = None,
                   audio: str = "audio", key: str = "utt_id") -> DataFrame:
    """Decode clips to mono samples at ``target_rate`` (optionally cropped); unreadable clips give null."""
    @F.pandas_udf(DECODED_TYPE)
    def decode(audio_bytes: pd.Series) -> pd.DataFrame:
        arrays = [decode_mono(v, target_rate, max_seconds) for v in audio_bytes]
        return pd.DataFrame({"array": arrays,
                             "sampling_rate": [None if a is None else target_rate for a in arrays]})

    d = decode(F.col(f"{audio}.bytes"))
    return small_batches(df).select(key, F.when(d["array"].isNotNull(), d).alias("decoded"))


def spectrogram(x: np.ndarray, size: int) -> np.ndarray:
    """Spectra of overlapping Hann windows, a quarter of ``size`` apart (windows, frequencies)."""
    padded = np.pad(x, (size, 2 * size))
    windows = np.lib.stride_tricks.sliding_window_view(padded, size)[::size // 4]
    return np.fft.rfft(windows * np.hanning(size + 1)[:-1], axis=1)


def from_spectrogram(spectra: np.ndarray, size: int, length: int) -> np.ndarray:
    """The samples whose :func:`spectrogram` is nearest to ``spectra``."""
    window, hop = np.hanning(size + 1)[:-1], size // 4
    parts = np.fft.irfft(spectra, size, axis=1) * window
    out = np.zeros(hop * (len(parts) - 1) + size)
    for i in range(4):  # every fourth window lies beside the last one
        own = parts[i::4].ravel()
        out[i * hop:i * hop + len(own)] += own
    return (out / 1.5)[size:size + length]  # squared Hann windows add up to 1.5


def factorise(power: np.ndarray, parts: int, known: np.ndarray | None = None, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative factors whose product is near ``power``: when each part sounds, and its spectrum.

    The spectra in ``known`` come first and stay as they are.
    """
    rng = np.random.default_rng(0)
    fixed = 0 if known is None else len(known)
    when, what = rng.uniform(0.5, 1, (len(power), fixed + parts)), rng.uniform(0.5, 1, (fixed + parts, power.shape[1]))
    what[:fixed] = known if fixed else 0
    for _ in range(rounds):
        when *= (power / (when @ what + 1e-9)) @ what.T / (what.sum(axis=1) + 1e-9)
        change = when.T @ (power / (when @ what + 1e-9)) / (when.sum(axis=0)[:, None] + 1e-9)
        what[fixed:] *= change[fixed:]
    return when, what


def separate_by_factors(x: np.ndarray, rate: int, background: int = 8, voices: int = 16, pauses: float = 0.3,
                        low_hz: float = 80.0, high_hz: float = 5000.0, block_seconds: float = 12.0):
    """Split mono samples into vocals and the rest; the two stems sum to the input.

    Voices pause, while hum, noise and held notes go on. The quietest share of the windows
    (``pauses``) therefore shows what the background sounds like. The whole clip is then explained by those
    sounds and by new ones, and the new ones are the voice. Long clips are split block by block.
    """
    size = 1 << int(np.log2(rate * 0.064))
    freqs = np.fft.rfftfreq(size, 1.0 / rate)
    band = (freqs >= low_hz) & (freqs <= high_hz)
    vocals, step = np.zeros(len(x), np.float32), int(block_seconds * rate)
    for start in range(0, len(x), step):
        block = x[start:start + step]
        spectra = spectrogram(block, size)
        power = np.abs(spectra)
        whole = np.arange(len(power))[4:max(5, len(block) * 4 // size)]  # windows without padding
        quiet = whole[np.argsort(power[whole].sum(axis=1), kind="stable")[:max(1, int(pauses * len(whole)))]]
        _, around = factorise(power[quiet], background)
        when, what = factorise(power, voices, around)
        mask = band * (when[:, background:] @ what[background:]) / (when @ what + 1e-9)
        vocals[start:start + step] = from_spectrogram(spectra * mask, size, len(block))
    return vocals, (x - vocals).astype(np.float32)


def separate_vocals(df: DataFrame, separator: Callable[[np.ndarray, int], tuple] | None = None,
                    model_rate: int = 44100, audio: str = "audio", key: str = "utt_id") -> DataFrame:
    """Split each clip into ``vocals`` and ``others`` (sum of the other stems), as mono WAV at the model rate.

    ``separator(samples, rate)`` returns stems whose last one is the vocals;
    the default, :func:`separate_by_factors`, gives two stems that sum to the input.
    Stems are cut to the unpadded input length. Unreadable clips give nulls.
    """
    sep = separator or (lambda x, r: separate_by_factors(x, r)[::-1])

    out_type = T.StructType([T.StructField("vocals", T.BinaryType()), T.StructField("others", T.BinaryType())])

    @F.pandas_udf(out_type)
    def split(audio_bytes: pd.Series) -> pd.DataFrame:
        voc, oth = [], []
        for v in audio_bytes:
            x = decode_mono(v, model_rate)
            if x is None:
                voc.append(None)
                oth.append(None)
                continue
            stems = sep(x, model_rate)
            vocals = np.asarray(stems[-1])[:len(x)]
            others = np.sum([np.asarray(s)[:len(x)] for s in stems[:-1]], axis=0)
            voc.append(encode_pcm16(vocals, model_rate))
            oth.append(encode_pcm16(others, model_rate))
        return pd.DataFrame({"vocals": voc, "others": oth})

    s = split(F.col(f"{audio}.bytes"))
    return small_batches(df).select(key, s["vocals"].alias("vocals"), s["others"].alias("others"))


QUALITY_TYPE = T.StructType([T.StructField("stoi", T.FloatType()), T.StructField("pesq", T.FloatType()),
                             T.StructField("si_sdr", T.FloatType())])


# A quality model hears at most this much of a clip.
SCORED_SECONDS = 15


class FilterScorer:
    """A small quality model: one filter for each score, moved over 16 kHz samples.

    ``models`` holds a row (``score``, ``kernel``, ``gain``, ``bias``, ``low``,
    ``high``) for each of stoi, pesq and si_sdr. The mean of a filter's positive responses, every
    10 ms, sets a point on a logistic curve from ``low`` to ``high``. A clip
    shorter than the filter is filled up with silence.
    """

    hop = 160

    def __init__(self, models: Sequence[dict]):
        by_score = {m["score"]: m for m in models}
        self.models = [by_score[name] for name in QUALITY_TYPE.fieldNames()]
        self.kernels = [np.asarray(m["kernel"], np.float64) for m in self.models]

    def __call__(self, x: np.ndarray) -> tuple:
        scores = []
        for m, kernel in zip(self.models, self.kernels):
            padded = np.pad(x, (0, max(0, len(kernel) - len(x))))
            windows = np.lib.stride_tricks.sliding_window_view(padded, len(kernel))[::self.hop]
            level = np.maximum(windows @ kernel, 0).mean()
            scores.append(float(m["low"] + (m["high"] - m["low"]) / (1 + np.exp(-(m["gain"] * level + m["bias"])))))
        return tuple(scores)


def filter_scorer(quality_models: DataFrame) -> Callable[[], FilterScorer]:
    """A factory of the :class:`FilterScorer` that a table of one row per score describes."""
    wanted = quality_models.where(F.col("score").isin(QUALITY_TYPE.fieldNames()))
    models = [r.asDict() for r in wanted.orderBy("score").collect()]
    return lambda: FilterScorer(models)


def onnx_quality_scorer(model_path: str) -> Callable[[np.ndarray], tuple]:
    """A scorer from an ONNX model taking ``(1, samples)`` float32 at 16 kHz and returning three scores."""
    import onnxruntime

    session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
    name = session.get_inputs()[0].name

    def score(x: np.ndarray) -> tuple:
        outputs = session.run(None, {name: x[None, :].astype(np.float32)})
        return tuple(float(np.asarray(o).reshape(-1)[0]) for o in outputs[:3])
    return score


def quality_scores(df: DataFrame, scorer_factory: Callable[[], Callable[[np.ndarray], tuple]],
                   max_seconds: float = SCORED_SECONDS, rate: int = 16000, audio: str = "audio",
                   key: str = "utt_id") -> DataFrame:
    """STOI, PESQ and SI-SDR per clip from a no-reference scorer, on the first ``max_seconds`` at ``rate``.

    ``scorer_factory()`` builds the model once per worker; it maps mono
    samples to ``(stoi, pesq, si_sdr)``. Unreadable clips get nulls.
    """
    from voxtable.operators.batches import cached_model, model_key

    model = model_key(scorer_factory)

    @F.pandas_udf(QUALITY_TYPE)
    def score(audio_bytes: pd.Series) -> pd.DataFrame:
        scorer = cached_model(scorer_factory, model)
        out = []
        for v in audio_bytes:
            x = decode_mono(v, rate, max_seconds)
            out.append((None, None, None) if x is None or len(x) == 0 else scorer(x))
        return pd.DataFrame(out, columns=["stoi", "pesq", "si_sdr"])

    s = score(F.col(f"{audio}.bytes"))
    return small_batches(df).select(key, s["stoi"].alias("stoi"), s["pesq"].alias("pesq"), s["si_sdr"].alias("si_sdr"))
