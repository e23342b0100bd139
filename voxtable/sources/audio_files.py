"""Audio files on disk: listing WAV trees and building a corpus from clips and transcripts.

``binaryFile`` lists files with their bytes; ``recursiveFileLookup`` walks the
tree and ``pathGlobFilter`` keeps ``*.wav``, so the walk is distributed like
any other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtable.functions.text import basename
from voxtable.functions.wav import wav_info
from voxtable.operators.lookup import derived_lookup
from voxtable.session import ship_package


def list_wav_files(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """``(path, content)`` for every ``.wav`` file under ``folder`` (content null when not wanted)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.wav").load(folder))
    content = F.col("content") if with_content else F.lit(None).cast("binary")
    return files.select("path", content.alias("content"))


def wav_tree(files: DataFrame) -> DataFrame:
    """``(path, file_name, stem, audio)`` for listed files whose name ends in ``.wav``."""
    b = basename("path")
    wav = files.where(F.col("path").endswith(".wav"))
    return wav.select("path", b.alias("file_name"), F.regexp_replace(b, r"\.wav$", "").alias("stem"),
                      F.struct(F.col("content").alias("bytes"), F.col("path").alias("path")).alias("audio"))


def build_corpus(clips: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Pair readable WAV clips with transcripts by file stem.

    ``clips`` has ``audio struct<bytes, path>``; ``transcripts`` is
    ``(stem, text)``. Clips whose path does not end in ``.wav`` or whose bytes
    are not a readable WAV are left out. A clip without a transcript gets
    ``''``; ``transcription_normalised`` is its lower case.
    """
    ship_package(clips.sparkSession)
    path = F.col("audio.path")
    clips = clips.drop("file_name", "transcription", "transcription_normalised")
    readable = clips.where(path.endswith(".wav")).withColumn("__i", wav_info(F.col("audio.bytes")))
    readable = readable.where(F.col("__i.error").isNull()).drop("__i")
    named = readable.withColumns({"file_name": basename(path),
                                  "__stem": F.regexp_replace(basename(path), r"\.wav$", "")})
    t = transcripts.select(F.col("stem").alias("__stem"), F.col("text").alias("__text"))
    # The transcript side is broadcast when small, so clip bytes are never shuffled.
    joined = named.join(derived_lookup(t, "transcripts"), on="__stem", how="left")
    text = F.coalesce(F.col("__text"), F.lit(""))
    return joined.select("*", text.alias("transcription"), F.lower(text).alias("transcription_normalised")) \
        .drop("__stem", "__text")
