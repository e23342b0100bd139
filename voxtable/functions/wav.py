"""WAV container parsing and writing, as small per-clip helpers for Arrow UDFs.

A readable WAV has a ``RIFF``/``WAVE`` header, a PCM ``fmt `` chunk and a
``data`` chunk; other chunks may sit between them. Parsing walks the chunk
list without decoding samples, so it costs microseconds per clip.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAV_INFO_TYPE = T.StructType([
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("bits_per_sample", T.IntegerType()),
    T.StructField("data_offset", T.LongType()),
    T.StructField("data_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])

PCM_FORMAT = 1
EXTENSIBLE_FORMAT = 0xFFFE


def parse_wav(data: bytes | None) -> dict:
    """Header facts of one clip, or an ``error`` of ``missing`` (no bytes) or ``invalid``."""
    empty = {"sample_rate": None, "channels": None, "bits_per_sample": None,
             "data_offset": None, "data_bytes": None}
    if data is None or len(data) == 0:
        return {**empty, "error": "missing"}
    b = bytes(data)
    if len(b) < 12 or b[0:4] != b"RIFF" or b[8:12] != b"WAVE":
        return {**empty, "error": "invalid"}
    pos, fmt = 12, None
    while pos + 8 <= len(b):
        cid = b[pos:pos + 4]
        size = struct.unpack_from("<I", b, pos + 4)[0]
        body = pos + 8
        if cid == b"fmt ":
            if size < 16 or body + 16 > len(b):
                return {**empty, "error": "invalid"}
            tag, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", b, body)
            fmt = (tag, channels, rate, bits)
        elif cid == b"data":
            if fmt is None or fmt[0] not in (PCM_FORMAT, EXTENSIBLE_FORMAT) or fmt[1] == 0 \
                    or fmt[2] == 0 or fmt[3] == 0 or body + size > len(b):
                return {**empty, "error": "invalid"}
            return {"sample_rate": fmt[2], "channels": fmt[1], "bits_per_sample": fmt[3],
                    "data_offset": body, "data_bytes": size, "error": None}
        pos = body + size + (size & 1)
    return {**empty, "error": "invalid"}


def wav_duration(info: dict) -> float | None:
    """Seconds of audio: data bytes / (channels * bytes per sample) / sample rate."""
    if info.get("error"):
        return None
    frame = info["channels"] * (info["bits_per_sample"] // 8)
    return info["data_bytes"] / frame / info["sample_rate"] if frame else None


@F.pandas_udf(WAV_INFO_TYPE)
def wav_info(audio_bytes: pd.Series) -> pd.DataFrame:
    """Arrow UDF: the header facts of every clip in the batch (see :func:`parse_wav`)."""
    return pd.DataFrame([parse_wav(v) for v in audio_bytes])


def canonical_wav(data: bytes, info: dict) -> bytes:
    """A 44-byte canonical 16-bit PCM header followed by exactly the input's sample data."""
    pcm = bytes(data)[info["data_offset"]:info["data_offset"] + info["data_bytes"]]
    rate, channels = info["sample_rate"], info["channels"]
    block = channels * 2
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(pcm), b"WAVE", b"fmt ", 16,
                         PCM_FORMAT, channels, rate, rate * block, block, 16, b"data", len(pcm))
    return header + pcm


def pcm_samples(data: bytes, info: dict) -> np.ndarray:
    """Samples as float32 in [-1, 1), shape (frames, channels), from PCM of 8, 16, 24 or 32 bits."""
    width = info["bits_per_sample"] // 8
    raw = np.frombuffer(bytes(data), np.uint8, info["data_bytes"], info["data_offset"])
    raw = raw[:len(raw) - len(raw) % (width * info["channels"])].reshape(-1, width)
    if width == 1:
        raw = raw ^ 128  # 8-bit samples are unsigned
    wide = np.zeros((len(raw), 4), np.uint8)
    wide[:, 4 - width:] = raw
    return (wide.view("<i4")[:, 0] / 2.0 ** 31).astype(np.float32).reshape(-1, info["channels"])


def encode_pcm16(samples: np.ndarray, rate: int) -> bytes:
    """Float samples (frames, channels) or (frames,) as a canonical 16-bit PCM WAV."""
    x = np.asarray(samples, dtype=np.float32)
    if x.ndim == 1:
        x = x[:, None]
    pcm = (np.clip(x, -1.0, 32767 / 32768) * 32768.0).round().astype("<i2").tobytes()
    info = {"data_offset": 0, "data_bytes": len(pcm), "sample_rate": int(rate), "channels": x.shape[1]}
    return canonical_wav(pcm, info)
