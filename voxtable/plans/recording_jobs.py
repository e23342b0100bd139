"""Jobs that take raw clips all the way: to descriptions, and to a training set.

Every function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.functions.wav import wav_info
from voxtable.operators import annotate, curate, generation, prompts, tagging
from voxtable.operators.audio import filter_scorer
from voxtable.operators.batches import map_batches
from voxtable.operators.layout import spread
from voxtable.operators.lookup import derived_lookup
from voxtable.operators.specs import read_bin_spec, save_bin_spec, spec_to_frame
from voxtable.plans.common import job_output_dir
from voxtable.plans.describe_jobs import DEFAULT_SETTINGS
from voxtable.session import materialize, path_exists, unique_name
from voxtable.sources.shards import read_parquet_shards, write_parquet_shards
from voxtable.sources.tables import Corpus

PROMPT_KEYWORDS = ("speaking_rate", "reverberation", "speech_monotony", "pitch", "sdr_noise")
RECORDING_MEASURES = ("utterance_pitch_mean", "utterance_pitch_std", "snr", "c50", "speaking_rate_value", "si_sdr")
DESCRIBED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("utt_id", "shard", "speaker_name", "gender")]
    + [T.StructField(c, T.DoubleType()) for c in RECORDING_MEASURES]
    + [T.StructField(c, T.StringType()) for c in (*PROMPT_KEYWORDS, "template_id", "prompt", "text_description", "problem")])


def canonicalize_columns(spark: SparkSession, base_dir: str, audio_col: str = "audio",
                         text_col: str = "transcription") -> DataFrame:
    """The clips with their audio and transcript columns named ``audio`` and ``text``, ready for pooling."""
    return curate.canonicalize_columns(Corpus(spark, base_dir).recordings, audio_col, text_col)


def track_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frame tracks of every clip, stored so that measures can be recomputed without decoding audio again."""
    tracks = annotate.recording_tracks(Corpus(spark, base_dir).recordings)
    path = job_output_dir(spark, "track_recordings")
    tracks.write.parquet(path)
    return spark.read.schema(tracks.schema).parquet(path)


def describe_recordings(spark: SparkSession, base_dir: str, spec_name: str = "preset_a", settings: str = DEFAULT_SETTINGS,
                        output: str | None = None) -> DataFrame:
    """From raw clips to descriptions in one run: measure, score, tag and describe every recording.

    The spec gives the keywords' labels; edges are fitted to the clips' own
    measures and saved. A clip that cannot be described keeps its row, with the
    ``problem``: ``no_audio`` or ``missing_keyword``.

    A later call with the same ``output`` folder leaves finished clips alone and
    describes new ones by the saved edges; a speaker's pitch is then the mean
    over the new clips.
    """
    corpus = Corpus(spark, base_dir)
    out_dir = output or job_output_dir(spark, "describe_recordings")
    shards, edges = f"{out_dir}/shards", f"{out_dir}/bin_spec"
    clips = corpus.recordings
    if path_exists(spark, shards):
        done = read_parquet_shards(spark, shards, DESCRIBED_SCHEMA)
        clips = clips.join(derived_lookup(done.select("utt_id"), "finished_clips"), "utt_id", "left_anti")
    measured = annotate.annotate(clips, corpus.lexicon, scorer_factory=filter_scorer(corpus.quality_models))
    people = (curate.speaker_list(corpus.speakers).select("speaker_id", "gender", F.col("name").alias("speaker_name")))
    # Tagging reads the measures several times; clips are decoded once.
    measured = materialize(measured.join(derived_lookup(people, "speaker_facts"), "speaker_id", "left"), "measured_clips")
    if not path_exists(spark, edges):
        # Only labels are taken from the stored spec, so its edges need not be valid. Clips without
        # speech have no meaningful rate or pitch to fit edges on.
        labels = read_bin_spec(corpus.bin_specs, spec_name, validate=False)
        _, fitted = tagging.tag_fitted(measured.where("speech_duration > 0"), labels, PROMPT_KEYWORDS)
        save_bin_spec(spec_to_frame(spark, spec_name, fitted), edges)
    spec = read_bin_spec(spark.read.parquet(edges), spec_name, validate=False)
    tagged = tagging.tag_stored(measured, spec, PROMPT_KEYWORDS)
    # Without any speaker of known gender there are no edges for pitch.
    tagged = tagged.withColumns({k: F.lit(None).cast("string") for k in PROMPT_KEYWORDS if k not in tagged.columns})
    template = F.when(F.col("speaker_name").isNotNull(), F.lit("named_v2")).otherwise(F.lit("anonymous_v2"))
    asked = tagged.withColumn("template_id", template)
    asked = asked.withColumn("prompt", prompts.render_prompt(asked, prompts.read_templates(corpus.prompt_templates)))
    noise, rooms = spec.labels("sdr_noise"), spec.labels("reverberation")
    described = map_batches(
        asked, generation.description_column(lambda: generation.KeywordSentenceBuilder(noise, rooms, settings)),
        [T.StructField("text_description", T.StringType())],
        input_columns=["utt_id", "prompt", "speaker_name", "gender", *PROMPT_KEYWORDS])
    problem = (F.when(F.col("speech_duration").isNull(), F.lit("no_audio"))
               .when(F.col("prompt").isNull(), F.lit("missing_keyword")))
    result = described.withColumns({"text_description": generation.strip_prompt("text_description", "prompt"), "problem": problem})
    # Each run adds a folder of its own, which readers see once it is complete.
    write_parquet_shards(result.select(*[F.col(f.name).cast(f.dataType) for f in DESCRIBED_SCHEMA]), f"{shards}/{unique_name('run')}")
    return read_parquet_shards(spark, shards, DESCRIBED_SCHEMA)


def assemble_training_set(spark: SparkSession, base_dir: str, settings: str = DEFAULT_SETTINGS) -> DataFrame:
    """Assemble the text-to-speech training set, and say why other clips are left out.

    ``status`` is ``ready`` or the first obstacle: ``unreadable`` audio,
    ``excluded`` by a review list, ``unannotated`` (no annotation of the same
    split has SNR and C50) or ``undescribed`` under the settings. Ready clips
    are written with audio, transcript and description, one folder per split.
    """
    corpus = Corpus(spark, base_dir)
    clips = corpus.recordings
    ids = materialize(spread(clips.select("utt_id", "split", "transcription", "audio"))
                      .select("utt_id", "split", F.coalesce("transcription", F.lit("")).alias("transcription"),
                              wav_info(F.col("audio.bytes"))["error"].isNull().alias("readable")), "clip_ids")
    known = ids.select("utt_id").distinct()
    excluded = curate.exclusion_set(corpus.exclusion_lines).select(F.col("sample_id").alias("utt_id"), F.lit(True).alias("excluded"))
    annotated = (curate.drop_missing(corpus.utterances).select("split", "utt_id").join(known, "utt_id", "left_semi")
                 .distinct().withColumn("annotated", F.lit(True)))
    described = (generation.latest_descriptions(corpus.generations.join(known, "utt_id", "left_semi"), settings)
                 .select("utt_id", "text_description"))
    facts = (ids.join(excluded, "utt_id", "left").join(annotated, ["split", "utt_id"], "left").join(described, "utt_id", "left"))
    status = (F.when(~F.col("readable"), "unreadable").when(F.col("excluded"), "excluded")
              .when(F.col("annotated").isNull(), "unannotated").when(F.col("text_description").isNull(), "undescribed")
              .otherwise("ready"))
    report = materialize(facts.withColumn("status", status).select(
        "utt_id", "split", "status", "transcription",
        F.when(F.col("status") == "ready", F.col("text_description")).alias("text_description")), "clip_status")
    # Audio meets only the ready clips' ids and texts.
    ready = derived_lookup(report.where("status = 'ready'").drop("status"), "ready_clips")
    training = clips.select("utt_id", "audio").join(ready, "utt_id").select("utt_id", "split", "audio", "transcription", "text_description")
    write_parquet_shards(training, f"{job_output_dir(spark, 'assemble_training_set')}/splits", shard_col="split")
    return report


# DuckDB statements of what these jobs return, over the corpus tables
# registered as views under their names.

CANONICALIZE_COLUMNS_SQL = """
SELECT utt_id, split, shard, row_index, speaker_id, transcription AS text, audio FROM recordings
"""
