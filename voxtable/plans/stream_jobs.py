"""Streaming jobs over a corpus folder, run to completion on what is available.

Each function takes ``(spark, base_dir)``, streams the table's files through
the job and returns the job's final result table. Progress is kept beside the
results: a later call with the same ``output`` folder reads new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxtable.operators.specs import read_bin_spec
from voxtable.plans.common import job_output_dir
from voxtable.sources.tables import Corpus
from voxtable.streaming import jobs


def _files(base_dir: str, table: str) -> str:
    """A pattern for a table that is one file or a folder of files; streams take no plain path of a file."""
    return f"{base_dir}/{{{table}}}.parquet"


def _progress(output: str) -> str:
    return f"{output}/_progress"


def stream_tag_arriving_annotations(spark: SparkSession, base_dir: str, spec_name: str = "preset_a",
                                    output: str | None = None) -> DataFrame:
    """Tag annotated rows as they arrive with stored edges, appending them to a tagged table."""
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    out = output or job_output_dir(spark, "stream_tag_arriving_annotations")
    jobs.run_tagging(spark, _files(base_dir, "utterances"), corpus.utterances.schema, spec, out, _progress(out))
    return spark.read.parquet(out)


def stream_daily_annotation_counts(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Annotated rows and distinct speakers per day and dataset, late rows counted in their day."""
    schema = Corpus(spark, base_dir).utterances.schema
    out = output or job_output_dir(spark, "stream_daily_annotation_counts")
    jobs.run_daily_counts(spark, _files(base_dir, "utterances"), schema, out, _progress(out))
    return jobs.daily_counts(spark, out)


def stream_collect_generations(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The current description per utterance and setting from a stream of finished generations."""
    schema = Corpus(spark, base_dir).generations.schema
    out = output or job_output_dir(spark, "stream_collect_generations")
    jobs.run_collect_generations(spark, _files(base_dir, "generations"), schema, out, _progress(out))
    return jobs.current_generations(spark, out)


# DuckDB statements of what these jobs return, over the corpus tables
# registered as views under their names.

STREAM_DAILY_ANNOTATION_COUNTS_SQL = """
SELECT CAST(annotated_at AS DATE) AS day, dataset, count(*) AS n_rows, count(DISTINCT speaker_id) AS n_speakers
FROM utterances GROUP BY ALL
"""

STREAM_COLLECT_GENERATIONS_SQL = """
SELECT utt_id, settings_hash,
       arg_max(model, (finished_at, text_description)) AS model,
       arg_max(text_description, (finished_at, text_description)) AS text_description,
       max(finished_at) AS finished_at
FROM generations
WHERE text_description IS NOT NULL AND regexp_replace(text_description, '^\\s+|\\s+$', '', 'g') <> ''
GROUP BY utt_id, settings_hash
"""

STREAM_TAG_ARRIVING_ANNOTATIONS_SQL = """
WITH s AS (SELECT measure, edges, labels FROM bin_specs WHERE spec_name = 'preset_a' AND group_value IS NULL)
SELECT u.utt_id, u.dataset, u.split, u.shard, u.row_index, u.speaker_id, u.gender, u.accent, u.text,
  u.file_name, u.utterance_pitch_mean, u.utterance_pitch_std, u.snr, u.c50,
  CASE WHEN isfinite(u.speaking_rate) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.speaking_rate AS DOUBLE))) + 1] FROM s WHERE measure = 'speaking_rate') END AS speaking_rate,
  u.phonemes, u.speech_duration, u.stoi, u.si_sdr, u.pesq, u.annotated_at,
  u.speaking_rate AS speaking_rate_value,
  CASE WHEN isfinite(u.snr) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.snr AS DOUBLE))) + 1] FROM s WHERE measure = 'noise') END AS noise,
  CASE WHEN isfinite(u.c50) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.c50 AS DOUBLE))) + 1] FROM s WHERE measure = 'reverberation') END AS reverberation,
  CASE WHEN isfinite(u.utterance_pitch_std) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.utterance_pitch_std AS DOUBLE))) + 1] FROM s WHERE measure = 'speech_monotony') END AS speech_monotony
FROM utterances u
"""
