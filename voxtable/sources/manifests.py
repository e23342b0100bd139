"""CSV manifests of audio paths and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_csv_manifest(spark: SparkSession, path: str, audio_col: str = "audio",
                      text_col: str = "transcription") -> DataFrame:
    """Read a CSV manifest (header row) and type its path column as audio ``struct<bytes, path>``.

    The bytes stay null until :func:`voxtable.operators.audio.resolve_audio`
    joins the files by path; every column is read as text.
    """
    df = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
    for c in (audio_col, text_col):
        if c not in df.columns:
            raise ValueError(f"manifest has no column {c!r}; columns are {df.columns}")
    audio = F.struct(F.lit(None).cast("binary").alias("bytes"), F.col(audio_col).alias("path"))
    return df.withColumn(audio_col, audio)
