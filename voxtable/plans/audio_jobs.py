"""Audio jobs over the clips of a corpus folder: inspection, re-encoding, export, corpus building.

Every function takes ``(spark, base_dir)`` and returns a DataFrame. Jobs that
write files write them under a new folder of the output root and return the
manifest of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxtable.functions.text import shard_stem
from voxtable.operators import audio, transcripts
from voxtable.operators.lookup import derived_lookup
from voxtable.plans.common import job_output_dir
from voxtable.sources import audio_files
from voxtable.sources.shards import write_parquet_shards
from voxtable.sources.tables import Corpus


def clip_audio_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample rate, channels, frames and duration of every clip, unreadable ones flagged."""
    return audio.clip_audio_info(Corpus(spark, base_dir).recordings)


def encode_wav(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every readable clip re-encoded as canonical 16-bit PCM WAV."""
    return audio.encode_wav(Corpus(spark, base_dir).recordings)


def resolve_audio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clip's bytes from the audio struct: bytes first, else the file at its path."""
    return audio.resolve_audio(Corpus(spark, base_dir).recordings)


def export_audio_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every clip's bytes to ``{shard stem}_row{row_index}.wav`` and return the manifest.

    The shard table is written too, with ``file_name`` as its first column and
    the audio kept. Equal file names from different rows fail the job.
    """
    rec = Corpus(spark, base_dir).recordings
    named = rec.withColumn("file_name", audio.export_names(rec))
    clashes = (named.where(F.col("file_name") != "").groupBy("file_name").count()
               .where(F.col("count") > 1).limit(5).collect())
    if clashes:
        raise ValueError(f"several clips export to the same file: {[r['file_name'] for r in clashes]}")
    out = job_output_dir(spark, "export_audio_files")
    written = audio.write_files(named.select("utt_id", "shard", "row_index", "file_name",
                                             F.col("audio.bytes").alias("bytes")),
                                f"{out}/audio", "file_name", "bytes", keep=["utt_id", "shard", "row_index"])
    written.write.parquet(f"{out}/manifest")
    table = named.select("file_name", *rec.columns)
    write_parquet_shards(table, f"{out}/shards")
    return (spark.read.schema(written.schema).parquet(f"{out}/manifest")
            .select("file_name", "utt_id", "shard", "row_index", "n_bytes"))


def export_audio_sample(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` clips with bytes of each shard, written as WAV files for listening."""
    rec = Corpus(spark, base_dir).recordings
    w = Window.partitionBy("shard").orderBy("row_index")
    # The first n positions per shard are ranked on keys only, then joined back,
    # so clip bytes are never shuffled.
    keys = (rec.where(audio.has_bytes())
            .select("shard", "row_index", "utt_id", audio.sample_out_name(F.col("audio.path"), F.col("row_index")).alias("out_name"))
            .withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn"))
    # Of several clips with one name in a shard, the later ones get a folder named after their row.
    again = F.row_number().over(Window.partitionBy("shard", "out_name").orderBy("row_index", "utt_id")) > 1
    folder = F.when(again, F.concat(F.lit("/row"), F.col("row_index"))).otherwise(F.lit(""))
    keys = keys.withColumn("__target", F.concat(shard_stem("shard"), folder, F.lit("/"), F.col("out_name")))
    named = (rec.select("shard", "row_index", "utt_id", F.col("audio.bytes").alias("bytes"))
             .join(derived_lookup(keys, "sample_keys"), on=["shard", "row_index", "utt_id"]))
    out = job_output_dir(spark, "export_audio_sample")
    written = audio.write_files(named, out, "__target", "bytes", keep=["shard", "row_index", "utt_id", "out_name"])
    written.write.parquet(f"{out}/_manifest")
    return (spark.read.schema(written.schema).parquet(f"{out}/_manifest")
            .select("shard", "row_index", "utt_id", "out_name", "n_bytes"))


def clip_files(recordings: DataFrame) -> DataFrame:
    """Clips as a file listing ``(path, content)``: one file per path, the smallest utt_id's bytes.

    The winning id per path is found on (path, id) pairs alone and joined
    back, so clip bytes are never shuffled.
    """
    clips = recordings.where(F.col("audio.path").isNotNull() & F.col("audio.bytes").isNotNull()) \
        .select(F.col("audio.path").alias("path"), "utt_id", F.col("audio.bytes").alias("content"))
    winners = derived_lookup(clips.groupBy("path").agg(F.min("utt_id").alias("utt_id")), "clip_file_ids")
    return clips.join(winners, on=["path", "utt_id"], how="left_semi").select("path", "content")


def scan_wav_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The WAV files of the clip tree with name, stem and bytes."""
    return audio_files.wav_tree(clip_files(Corpus(spark, base_dir).recordings))


def parse_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``prompts.txt`` lines parsed into (stem, text), the last repeat winning."""
    return transcripts.parse_transcripts(Corpus(spark, base_dir).transcript_lines)


def build_speaker_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable WAV clips paired with their transcript lines; one corpus shard written per speaker."""
    corpus = Corpus(spark, base_dir)
    t = transcripts.parse_transcripts(corpus.transcript_lines)
    built = audio_files.build_corpus(corpus.recordings, t)
    out = built.select("file_name", "transcription", "transcription_normalised", "audio", "speaker_id")
    path = job_output_dir(spark, "build_speaker_corpus")
    out.withColumn("speaker", F.col("speaker_id")).write.partitionBy("speaker").parquet(path)
    return (spark.read.schema(out.schema).parquet(path)
            .select("file_name", "transcription", "transcription_normalised", "audio"))


def resample_audio(spark: SparkSession, base_dir: str, target_rate: int = 16000,
                   max_seconds: float | None = None) -> DataFrame:
    """Every clip decoded to 16 kHz mono samples (optionally cropped)."""
    return audio.resample_audio(Corpus(spark, base_dir).recordings, target_rate, max_seconds)


def separate_vocals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clip split into a vocals stem and the sum of the others, both as mono WAV."""
    return audio.separate_vocals(Corpus(spark, base_dir).recordings)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted STOI, PESQ and SI-SDR of every clip's first 15 seconds, without a clean reference."""
    corpus = Corpus(spark, base_dir)
    return audio.quality_scores(corpus.recordings, audio.filter_scorer(corpus.quality_models))


# DuckDB statements of what these jobs return, over the corpus tables
# registered as views under their names.

HAS_BYTES_SQL = "(audio.bytes IS NOT NULL AND octet_length(audio.bytes) > 0)"

RESOLVE_AUDIO_SQL = f"""
SELECT utt_id, CASE WHEN {HAS_BYTES_SQL} THEN audio.bytes END AS bytes,
       CASE WHEN {HAS_BYTES_SQL} THEN 'bytes' ELSE 'none' END AS source,
       CASE WHEN {HAS_BYTES_SQL} THEN octet_length(audio.bytes) END AS n_bytes
FROM recordings
"""

EXPORT_AUDIO_FILES_SQL = f"""
SELECT CASE WHEN {HAS_BYTES_SQL}
            THEN regexp_replace(shard, '\\.parquet$', '') || '_row' || CAST(row_index AS VARCHAR) || '.wav'
            ELSE '' END AS file_name,
       utt_id, shard, row_index,
       CASE WHEN {HAS_BYTES_SQL} THEN octet_length(audio.bytes) ELSE 0 END AS n_bytes
FROM recordings
"""

EXPORT_AUDIO_SAMPLE_SQL = """
WITH c AS (SELECT shard, row_index, utt_id, audio.path AS p, octet_length(audio.bytes) AS nb FROM recordings),
k AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY row_index) AS rn FROM c WHERE nb > 0)
SELECT shard, row_index, utt_id,
       CASE WHEN p IS NULL THEN 'audio_' || CAST(row_index AS VARCHAR) || '.wav'
            ELSE regexp_replace(regexp_replace(p, '^.*/', ''), '(.)\\.[^.]*$', '\\1') || '.wav'
       END AS out_name,
       nb AS n_bytes
FROM k WHERE rn <= 10
"""

SCAN_WAV_TREE_SQL = """
WITH f AS (SELECT audio.path AS path, arg_min(audio.bytes, utt_id) AS content FROM recordings
           WHERE audio.path IS NOT NULL AND audio.bytes IS NOT NULL GROUP BY 1)
SELECT path, regexp_replace(path, '^.*/', '') AS file_name,
       regexp_replace(regexp_replace(path, '^.*/', ''), '\\.wav$', '') AS stem,
       {'bytes': content, 'path': path} AS audio
FROM f WHERE suffix(path, '.wav')
"""

PARSE_TRANSCRIPTS_SQL = """
WITH s AS (SELECT source_file, line_no,
             regexp_replace(line, '^[\\s\\x{a0}\\x{1c}-\\x{1f}]+|[\\s\\x{a0}\\x{1c}-\\x{1f}]+$', '', 'g') AS t
           FROM transcript_lines),
p AS (SELECT substr(t, 1, strpos(t, ' ') - 1) AS stem, substr(t, strpos(t, ' ') + 1) AS text, source_file, line_no
      FROM s WHERE strpos(t, ' ') > 0)
SELECT stem, arg_max(text, (source_file, line_no)) AS text, arg_max(source_file, (source_file, line_no)) AS source_file,
       arg_max(line_no, (source_file, line_no)) AS line_no
FROM p GROUP BY stem
"""
