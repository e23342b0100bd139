"""Curation, reporting and merging jobs over a corpus folder.

Every function takes ``(spark, base_dir)`` and returns a DataFrame. Jobs whose
purpose is to produce files (cleaned shards, curated subsets, split folders)
write them to a new folder under the output root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxtable.functions.binning import bin_index_literal, label_at
from voxtable.functions.measures import is_present
from voxtable.functions.text import basename, collapse_audio_prefix, drop_extension, shard_stem
from voxtable.operators import alignment, curate, reports
from voxtable.operators.specs import read_bin_spec
from voxtable.plans.common import job_output_dir, write_shards_and_read_back
from voxtable.sources import intake, shards as shard_io
from voxtable.sources.keyed_table import KeyedTable
from voxtable.sources.tables import Corpus, table_path

MEASURE_COLUMNS = ("snr", "c50", "utterance_pitch_mean", "speech_duration")


def missing_report(spark: SparkSession, base_dir: str, columns=MEASURE_COLUMNS) -> DataFrame:
    """Missing (null or NaN) values per shard and measure column, with the affected files."""
    return curate.missing_report(Corpus(spark, base_dir).utterances, list(columns))


def clean_missing_measures(spark: SparkSession, base_dir: str, columns=("snr", "c50")) -> DataFrame:
    """Drop rows missing a listed measure; write kept shards, the missing report and the orphan list.

    Files named only by removed rows are listed in ``orphans`` and never
    deleted; the input is never overwritten.
    """
    corpus = Corpus(spark, base_dir)
    u = corpus.utterances
    kept = curate.drop_missing(u, list(columns))
    out = job_output_dir(spark, "clean_missing_measures")
    curate.missing_report(u, list(columns)).write.parquet(f"{out}/missing_report")
    removed = u.where(~_all_present(columns))
    removed_files = (removed.select(F.col("file_name").alias("path")).where(F.col("path").isNotNull())
                     .distinct())
    curate.files_not_named(removed_files, kept).write.parquet(f"{out}/orphans")
    shard_io.write_parquet_shards(kept, f"{out}/shards")
    return shard_io.read_parquet_shards(spark, f"{out}/shards", u.schema)


def _all_present(columns):
    cond = None
    for c in columns:
        cond = is_present(c) if cond is None else cond & is_present(c)
    return cond


def shard_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per shard of the annotated corpus."""
    return reports.shard_row_counts(Corpus(spark, base_dir).utterances)


def shard_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shard: rows, speakers, missing SNR and C50, zero durations, lower median SNR."""
    return reports.shard_quality_summary(Corpus(spark, base_dir).utterances)


def corpus_value_counts(spark: SparkSession, base_dir: str, column: str = "accent") -> DataFrame:
    """Distinct values of a column with their frequencies, most frequent first."""
    return reports.value_counts(Corpus(spark, base_dir).utterances, column)


def upsert_annotations(spark: SparkSession, base_dir: str, existing: str | None = None) -> DataFrame:
    """Merge annotation batches into one table keyed by utterance id, the latest annotation winning.

    ``existing`` is the folder of an earlier merged table, to which the annotations are added;
    only the buckets that they fall into are rewritten. A stopped run leaves the table
    as it was and can simply be repeated.
    """
    u = Corpus(spark, base_dir).utterances
    table = KeyedTable(spark, existing or job_output_dir(spark, "upsert_annotations"))
    table.merge(u)
    return table.read().select(*u.columns)


def _preset_labels(df: DataFrame, spec, keywords=("noise", "reverberation")) -> dict:
    out = {}
    for kw in keywords:
        e = spec.get(kw)
        out[kw] = label_at(bin_index_literal(e.source_column, e.edges), e.labels)
    return out


def curate_clean_subset(spark: SparkSession, base_dir: str, spec_name: str = "preset_a",
                        n_clearest: int = 2, n_closest: int = 2) -> DataFrame:
    """The training subset: latest annotation per id, measures present, not excluded, clean and close.

    Written partitioned by dataset and split.
    """
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    latest = curate.latest_per_key(corpus.utterances)
    present = curate.drop_missing(latest, ["snr", "c50"])
    kept = curate.exclude_samples(present, curate.exclusion_set(corpus.exclusion_lines))
    labels = _preset_labels(kept, spec)
    tagged = kept.withColumns(labels)
    noise_ok = spec.get("noise").labels[-n_clearest:]
    reverb_ok = spec.get("reverberation").labels[-n_closest:]
    subset = tagged.where(F.col("noise").isin(noise_ok) & F.col("reverberation").isin(reverb_ok))
    path = job_output_dir(spark, "curate_clean_subset")
    shard_io.write_dataset_splits(subset, path)
    return shard_io.read_dataset_splits(spark, path, subset.schema).drop("config")


def filter_by_annotation(spark: SparkSession, base_dir: str, spec_name: str = "preset_a",
                         noise_labels=None, reverberation_labels=None,
                         rate_range=(5.0, 20.0)) -> DataFrame:
    """Clips by keyword labels and a speaking-rate range (default: clean, close, moderate pace)."""
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    noise_labels = noise_labels or spec.get("noise").labels[-2:]
    reverberation_labels = reverberation_labels or spec.get("reverberation").labels[-2:]
    u = corpus.utterances
    tagged = u.withColumns(_preset_labels(u, spec))
    rate = F.col("speaking_rate")
    lo, hi = rate_range
    return tagged.where(F.col("noise").isin(list(noise_labels))
                        & F.col("reverberation").isin(list(reverberation_labels))
                        & is_present(rate) & (rate >= lo) & (rate <= hi))


def parse_exclusion_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set of utterance ids named by bad-sample review lists, with how many lines name each."""
    return curate.exclusion_set(Corpus(spark, base_dir).exclusion_lines)


def clean_excluded_samples(spark: SparkSession, base_dir: str, speakers_to_remove=()) -> DataFrame:
    """Remove deny-listed speakers and excluded samples; write cleaned shards under their names."""
    corpus = Corpus(spark, base_dir)
    u = curate.exclude_speakers(corpus.utterances, list(speakers_to_remove))
    cleaned = curate.exclude_samples(u, curate.exclusion_set(corpus.exclusion_lines))
    return write_shards_and_read_back(cleaned.select(*corpus.utterances.columns), "clean_excluded_samples")


def attach_gender_from_speaker_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace each utterance's gender with the speaker list's, by integer speaker id."""
    corpus = Corpus(spark, base_dir)
    return curate.attach_gender(corpus.utterances, corpus.speakers)


def parse_speaker_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean speaker rows: id, gender from the code, name, accent, dataset and a conflict flag."""
    return curate.speaker_list(Corpus(spark, base_dir).speakers)


def attach_speaker_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each utterance with its speaker's mapped name (null when anonymous)."""
    corpus = Corpus(spark, base_dir)
    return curate.attach_speaker_names(corpus.utterances, corpus.speakers)


def head_per_split(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of every split by file order, before costly generation.

    ``row_number() <= n`` lets the optimizer keep only ``n`` rows per split in
    each task before the shuffle (a window group limit), so a large split costs
    no more than a small one.
    """
    u = Corpus(spark, base_dir).utterances
    w = Window.partitionBy("split").orderBy("shard", "row_index", "annotated_at", "utt_id")
    return u.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def preview_rows(spark: SparkSession, base_dir: str, n: int = 10,
                 columns=("utt_id", "text")) -> DataFrame:
    """The first ``n`` rows of chosen columns in file order (a top-n, not a full sort)."""
    u = Corpus(spark, base_dir).utterances
    ordered = u.select("shard", "row_index", *columns, F.col("_metadata.file_path").alias("__f"),
                       F.col("_metadata.row_index").alias("__p"))
    return ordered.orderBy("shard", "row_index", "__f", "__p").limit(n).select(
        "shard", "row_index", *columns)


def project_columns(spark: SparkSession, base_dir: str, drop: str = "audio",
                    front: str = "utt_id") -> DataFrame:
    """Recordings without the dropped columns ('+'-separated), with one column moved to the front."""
    rec = Corpus(spark, base_dir).recordings
    dropped = [c for c in drop.split("+") if c] if drop else []
    for c in dropped + ([front] if front else []):
        if c not in rec.columns:
            raise ValueError(f"no column named {c!r}")
    kept = [c for c in rec.columns if c not in dropped]
    if front:
        kept = [front] + [c for c in kept if c != front]
    return rec.select(*kept)


def required_keyword_columns(version: str = "v2", single_speaker: bool = False,
                             name_map: bool = False) -> list[str]:
    """Keyword columns a prompt mode needs."""
    need = ["sdr_noise" if version == "v2" else "noise", "reverberation", "speech_monotony",
            "speaking_rate"]
    if not single_speaker:
        need += ["gender", "pitch"]
    if name_map:
        need.append("speaker_id")
    return need


def require_columns(spark: SparkSession, base_dir: str, version: str = "v2",
                    single_speaker: bool = False, name_map: bool = False) -> DataFrame:
    """Needed keyword columns of a prompt mode and whether the table has each."""
    u = Corpus(spark, base_dir).utterances
    conflict = bool(name_map and single_speaker)
    rows = [(c, c in u.columns, conflict) for c in required_keyword_columns(version, single_speaker, name_map)]
    return spark.createDataFrame(rows, "column_name string, present boolean, conflict boolean")


def normalize_audio_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fix doubled folder prefixes in audio file names; derive basename and stem."""
    u = Corpus(spark, base_dir).utterances
    path = collapse_audio_prefix("file_name")
    return u.select("utt_id", "file_name", path.alias("path"), basename(path).alias("basename"),
                    drop_extension(basename(path)).alias("stem"))


def normalize_transcript(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing transcripts become ``''``; add a copy with each character in lower case on its own."""
    rec = Corpus(spark, base_dir).recordings
    t = F.coalesce(F.col("transcription"), F.lit(""))
    return rec.select("utt_id", t.alias("transcription"), F.array_join(F.transform(F.split(t, ""), F.lower), "").alias("transcription_normalised"))


def speaker_from_shard_name(shard: F.Column) -> dict:
    """``{name}_voice_{id}.parquet`` to ``{id}_{name}.parquet`` plus the parsed id and name."""
    parts = F.split(shard, "_")
    renamed = F.concat(shard_stem(F.element_at(parts, -1)), F.lit("_"), F.element_at(parts, 1),
                       F.lit(".parquet"))
    new_shard = F.when(F.size(parts) >= 3, renamed).otherwise(shard)
    head = F.substring_index(new_shard, "_", 1)
    has_sep = F.instr(new_shard, "_") > 0
    rest = shard_stem(F.substring(new_shard, F.instr(new_shard, "_") + 1, 1 << 30))
    return {"new_shard": new_shard,
            "voice_id": F.when(has_sep & head.rlike("^[0-9]+$"), head),
            "voice_name": F.when(has_sep, rest)}


def rename_speaker_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-speaker shard names turned to ``{id}_{name}.parquet`` with parsed speaker id and name."""
    shards = Corpus(spark, base_dir).utterances.select("shard").distinct()
    cols = speaker_from_shard_name(F.col("shard"))
    return shards.select("shard", cols["new_shard"].alias("new_shard"),
                         cols["voice_id"].alias("voice_id"), cols["voice_name"].alias("voice_name"))


def pool_tables(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Pool several tables by column name, keeping duplicates and a ``source`` column."""
    pooled = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("source"), *[c for c in columns if c in df.columns])
        pooled = part if pooled is None else pooled.unionByName(part, allowMissingColumns=True)
    return pooled.select("source", *columns)


def pool_datasets(spark: SparkSession, base_dir: str, names=("utterances", "recordings"),
                  configs=("default", "default"), outputs=("pooled", "pooled")) -> DataFrame:
    """Utterances and recordings pooled into one table with provenance, duplicates kept."""
    if not (len(names) == len(configs) == len(outputs)):
        raise ValueError("dataset names, configurations and outputs must have equal lengths")
    corpus = Corpus(spark, base_dir)
    tables = {n: corpus.table(n) for n in names}
    cols = ["utt_id", "split", "shard", "row_index", "speaker_id", "text", "transcription", "snr"]
    pooled = pool_tables(tables, cols)
    return pooled.select("source", "utt_id", "split", "shard", "row_index", "speaker_id", "text",
                         "transcription", F.col("snr").cast("float"))


def scan_parquet_shards(spark: SparkSession, base_dir: str, pattern: str | None = None, skip_unreadable: bool = False) -> DataFrame:
    """Every row of the corpus shard files with its shard name and position; ``pattern`` is a glob on shard names.

    A pattern that no shard matches is an error. With ``skip_unreadable``, files that
    cannot be read are left out and reported in the job's output folder.
    """
    path = table_path(base_dir, "utterances")
    if skip_unreadable:
        files = intake.inspect_files(spark, path)
        files.write.parquet(report := f"{job_output_dir(spark, 'scan_parquet_shards')}/files")
        readable = spark.read.schema(files.schema).parquet(report).where(F.col("status") == intake.ACCEPTED)
        rows = shard_io.read_shard_files(spark.read, [r["path"] for r in readable.select("path").collect()])
    else:
        rows = shard_io.scan_parquet_shards(spark, path)
    found = shard_io.filter_shards(rows, pattern)
    if pattern and found.isEmpty():
        raise FileNotFoundError(f"no shard in {path!r} matches {pattern!r}")
    return found


def intake_shards(spark: SparkSession, folder: str, required=("utt_id", "text", "speaker_id", "gender")) -> DataFrame:
    """Take a delivered folder of shard files into the corpus; one row for each file, with the reason if it is set aside."""
    report = intake.accept_shards(spark, folder, job_output_dir(spark, "intake_shards"), required)
    return report.select("shard", "status", "missing_columns", "n_rows")


def scan_dataset_splits(spark: SparkSession, base_dir: str, dataset: str = "oakread",
                        splits: str = "all") -> DataFrame:
    """Rows of chosen splits of one dataset ('all' or 'a+b'); an unknown split is an error."""
    return shard_io.select_splits(Corpus(spark, base_dir).utterances, dataset, splits)


def write_parquet_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus back as one output per shard and return the read-back."""
    return write_shards_and_read_back(Corpus(spark, base_dir).utterances, "write_parquet_shards")


def write_dataset_splits(spark: SparkSession, base_dir: str, config: str = "default") -> DataFrame:
    """Save all splits of every dataset under one configuration and return the read-back."""
    u = Corpus(spark, base_dir).utterances
    path = job_output_dir(spark, "write_dataset_splits")
    shard_io.write_dataset_splits(u, path, config=config)
    return shard_io.read_dataset_splits(spark, path, u.schema)


def speaker_split_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speakers whose utterances sit in more than one split of a dataset (train/test leakage).

    One row per (dataset, speaker_id) with the sorted splits and the rows in
    each; the distinct (dataset, speaker, split) triples are aggregated
    first, so a speaker with a third of the corpus costs one small group.
    """
    u = Corpus(spark, base_dir).utterances.where(F.col("speaker_id").isNotNull())
    per_split = u.groupBy("dataset", "speaker_id", "split").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_split.groupBy("dataset", "speaker_id").agg(
        F.array_sort(F.collect_list(F.struct("split", "n"))).alias("__s"))
    return (grouped.where(F.size("__s") > 1)
            .select("dataset", "speaker_id", F.size("__s").cast("int").alias("n_splits"),
                    F.transform("__s", lambda x: x["split"]).alias("splits"),
                    F.transform("__s", lambda x: x["n"]).alias("rows_per_split")))


def check_id_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings whose (split, utt_id) has no metadata row or several recordings."""
    corpus = Corpus(spark, base_dir)
    return alignment.check_id_alignment(corpus.recordings, corpus.utterances)


def merge_audio_metadata(spark: SparkSession, base_dir: str, columns_to_drop=()) -> DataFrame:
    """Clips side by side with their latest metadata row, joined on split and utterance id."""
    corpus = Corpus(spark, base_dir)
    return alignment.merge_audio_metadata(corpus.recordings, corpus.utterances, columns_to_drop)


def restore_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annotated rows with their exported clip file name restored; written per shard."""
    corpus = Corpus(spark, base_dir)
    restored = alignment.restore_file_names(corpus.utterances, corpus.recordings)
    return write_shards_and_read_back(restored, "restore_file_names")


def find_orphan_audio(spark: SparkSession, base_dir: str) -> DataFrame:
    """WAV files that no surviving annotated row names; listed, never deleted."""
    corpus = Corpus(spark, base_dir)
    files = (corpus.recordings.where(F.col("audio.path").endswith(".wav") & F.col("audio.bytes").isNotNull())
             .select(F.col("audio.path").alias("path")).distinct())
    surviving = curate.drop_missing(corpus.utterances, ["snr", "c50"])
    return curate.files_not_named(files, surviving)


# DuckDB statements of what these jobs return, over the corpus tables
# registered as views under their names. A value is present when isfinite().

MISSING_REPORT_SQL = """
WITH m AS (
  SELECT shard, 'snr' AS column_name, file_name FROM utterances WHERE NOT coalesce(isfinite(snr), false)
  UNION ALL SELECT shard, 'c50', file_name FROM utterances WHERE NOT coalesce(isfinite(c50), false)
  UNION ALL SELECT shard, 'utterance_pitch_mean', file_name FROM utterances
            WHERE NOT coalesce(isfinite(utterance_pitch_mean), false)
  UNION ALL SELECT shard, 'speech_duration', file_name FROM utterances
            WHERE NOT coalesce(isfinite(speech_duration), false))
SELECT shard, column_name, count(*) AS n_missing,
       coalesce(list_sort(list_distinct(list(file_name))), []) AS files
FROM m GROUP BY shard, column_name
"""

CLEAN_MISSING_MEASURES_SQL = "SELECT * FROM utterances WHERE isfinite(snr) AND isfinite(c50)"

SHARD_ROW_COUNTS_SQL = "SELECT shard, count(*) AS n_rows FROM utterances GROUP BY shard"

SHARD_QUALITY_SUMMARY_SQL = """
SELECT shard, count(*) AS n_rows, count(DISTINCT speaker_id) AS n_speakers,
       count(*) FILTER (WHERE NOT coalesce(isfinite(snr), false)) AS n_missing_snr,
       count(*) FILTER (WHERE NOT coalesce(isfinite(c50), false)) AS n_missing_c50,
       count(*) FILTER (WHERE speech_duration = 0) AS n_zero_duration,
       CAST(quantile_disc(CASE WHEN isfinite(snr) THEN snr END, 0.5) AS FLOAT) AS median_snr
FROM utterances GROUP BY shard
"""

CORPUS_VALUE_COUNTS_SQL = """
SELECT accent AS value, count(*) AS n_rows,
       (SELECT count(DISTINCT accent) + max(CASE WHEN accent IS NULL THEN 1 ELSE 0 END) FROM utterances) AS n_distinct
FROM utterances WHERE accent IS NOT NULL GROUP BY accent ORDER BY n_rows DESC, value
"""

UPSERT_ANNOTATIONS_SQL = """
SELECT u.* FROM (SELECT utt_id, max((annotated_at, shard, row_index)) AS k FROM utterances GROUP BY utt_id) m
JOIN (SELECT DISTINCT * FROM utterances) u
  ON u.utt_id = m.utt_id AND (u.annotated_at, u.shard, u.row_index) = m.k
"""

EXCLUSION_SET_SQL = """
SELECT split_part(regexp_replace(line, '^.*/', ''), '.', 1) AS sample_id, count(*) AS n_lines
FROM exclusion_lines
WHERE contains(list_file, 'bad_sample') AND split_part(regexp_replace(line, '^.*/', ''), '.', 1) <> ''
GROUP BY 1
"""

PRESET_NOISE_REVERB_SQL = """
SELECT u.*,
  CASE WHEN isfinite(u.snr) THEN n.labels[len(list_filter(n.edges[2:len(n.edges) - 1], lambda v: v < CAST(u.snr AS DOUBLE))) + 1] END AS noise,
  CASE WHEN isfinite(u.c50) THEN r.labels[len(list_filter(r.edges[2:len(r.edges) - 1], lambda v: v < CAST(u.c50 AS DOUBLE))) + 1] END AS reverberation
FROM {source} u,
  (SELECT edges, labels FROM bin_specs WHERE spec_name = 'preset_a' AND measure = 'noise') n,
  (SELECT edges, labels FROM bin_specs WHERE spec_name = 'preset_a' AND measure = 'reverberation') r
"""

CURATE_CLEAN_SUBSET_SQL = """
WITH latest AS (""" + UPSERT_ANNOTATIONS_SQL + """),
ex AS (""" + EXCLUSION_SET_SQL + """),
kept AS (SELECT * FROM latest WHERE isfinite(snr) AND isfinite(c50)
         AND utt_id NOT IN (SELECT sample_id FROM ex)),
t AS (""" + PRESET_NOISE_REVERB_SQL.format(source="kept") + """)
SELECT * FROM t WHERE noise IN ('clear', 'very clear') AND reverberation IN ('close', 'very close')
"""

FILTER_BY_ANNOTATION_SQL = """
WITH t AS (""" + PRESET_NOISE_REVERB_SQL.format(source="utterances") + """)
SELECT * FROM t WHERE noise IN ('clear', 'very clear') AND reverberation IN ('close', 'very close')
  AND isfinite(speaking_rate) AND speaking_rate >= 5 AND speaking_rate <= 20
"""

CLEAN_EXCLUDED_SAMPLES_SQL = """
SELECT * FROM utterances WHERE utt_id NOT IN (SELECT sample_id FROM (""" + EXCLUSION_SET_SQL + """))
"""

SPEAKER_LIST_SQL = """
WITH s AS (
  SELECT speaker_id,
         CASE upper(trim(gender_code)) WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END AS g,
         CASE WHEN trim(name) <> '' THEN trim(name) END AS n, accent, dataset
  FROM speakers),
a AS (SELECT speaker_id, min(g) AS g_min, max(g) AS g_max, min(n) AS name, min(accent) AS accent,
             min(dataset) AS dataset FROM s GROUP BY speaker_id)
SELECT speaker_id, CASE WHEN g_min = g_max THEN g_min END AS gender, name, accent, dataset,
       coalesce(g_min <> g_max, false) AS conflict
FROM a
"""

ATTACH_GENDER_FROM_SPEAKER_LIST_SQL = """
WITH sl AS (""" + SPEAKER_LIST_SQL + """)
SELECT u.* REPLACE (sl.gender AS gender) FROM utterances u LEFT JOIN sl ON u.speaker_id = sl.speaker_id
"""

ATTACH_SPEAKER_NAMES_SQL = """
WITH n AS (SELECT CAST(speaker_id AS VARCHAR) AS k, min(trim(name)) AS speaker_name
           FROM speakers WHERE trim(name) <> '' GROUP BY 1)
SELECT u.*, n.speaker_name FROM utterances u LEFT JOIN n ON CAST(u.speaker_id AS VARCHAR) = n.k
"""

HEAD_PER_SPLIT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY shard, row_index, annotated_at, utt_id) AS rn
  FROM utterances) WHERE rn <= 100
"""

PREVIEW_ROWS_SQL = """
SELECT shard, row_index, utt_id, text FROM (
  SELECT *, row_number() OVER () AS pos FROM utterances) ORDER BY shard, row_index, pos LIMIT 10
"""

PROJECT_COLUMNS_SQL = "SELECT utt_id, split, shard, row_index, speaker_id, transcription FROM recordings"

NORMALIZE_AUDIO_PATH_SQL = """
WITH p AS (SELECT utt_id, file_name,
                  replace(file_name, 'audio_outputs/audio_outputs/', 'audio_outputs/') AS path FROM utterances),
b AS (SELECT *, regexp_replace(path, '^.*/', '') AS basename FROM p)
SELECT utt_id, file_name, path, basename,
       CASE WHEN regexp_matches(basename, '^.+\\.[^.]*$')
            THEN regexp_replace(basename, '\\.[^.]*$', '') ELSE basename END AS stem
FROM b
"""

NORMALIZE_TRANSCRIPT_SQL = """
SELECT utt_id, coalesce(transcription, '') AS transcription,
       lower(coalesce(transcription, '')) AS transcription_normalised FROM recordings
"""

RENAME_SPEAKER_SHARDS_SQL = """
WITH s AS (SELECT DISTINCT shard, string_split(shard, '_') AS parts FROM utterances),
n AS (SELECT shard,
        CASE WHEN len(parts) >= 3
             THEN regexp_replace(parts[len(parts)], '\\.parquet$', '') || '_' || parts[1] || '.parquet'
             ELSE shard END AS new_shard FROM s)
SELECT shard, new_shard,
  CASE WHEN strpos(new_shard, '_') > 0 AND regexp_matches(split_part(new_shard, '_', 1), '^[0-9]+$')
       THEN split_part(new_shard, '_', 1) END AS voice_id,
  CASE WHEN strpos(new_shard, '_') > 0
       THEN regexp_replace(substr(new_shard, strpos(new_shard, '_') + 1), '\\.parquet$', '') END AS voice_name
FROM n
"""

POOL_DATASETS_SQL = """
SELECT 'utterances' AS source, utt_id, split, shard, row_index, speaker_id, text,
       CAST(NULL AS VARCHAR) AS transcription, snr FROM utterances
UNION ALL
SELECT 'recordings', utt_id, split, shard, row_index, speaker_id, NULL, transcription, CAST(NULL AS FLOAT)
FROM recordings
"""

SCAN_PARQUET_SHARDS_SQL = "SELECT * FROM utterances"

SCAN_DATASET_SPLITS_SQL = "SELECT * FROM utterances WHERE dataset = 'oakread'"

WRITE_DATASET_SPLITS_SQL = "SELECT *, 'default' AS config FROM utterances"

CHECK_ID_ALIGNMENT_SQL = """
WITH r AS (SELECT split, utt_id, count(*) AS n FROM recordings GROUP BY ALL),
m AS (SELECT DISTINCT split, utt_id FROM utterances)
SELECT r.split, r.utt_id, CASE WHEN n > 1 THEN 'duplicate_audio' ELSE 'no_metadata' END AS problem
FROM r LEFT JOIN m ON r.split = m.split AND r.utt_id = m.utt_id
WHERE n > 1 OR m.utt_id IS NULL
"""

MERGE_AUDIO_METADATA_SQL = """
WITH k AS (SELECT split, utt_id, max((annotated_at, shard, row_index)) AS k FROM utterances GROUP BY ALL),
latest AS (SELECT DISTINCT u.* FROM utterances u JOIN k
           ON u.split = k.split AND u.utt_id = k.utt_id AND (u.annotated_at, u.shard, u.row_index) = k.k)
SELECT r.*, l.utt_id AS metadata_utt_id, l.split AS metadata_split, l.shard AS metadata_shard,
       l.row_index AS metadata_row_index, l.speaker_id AS metadata_speaker_id,
       l.dataset, l.gender, l.accent, l.text, l.file_name, l.utterance_pitch_mean, l.utterance_pitch_std,
       l.snr, l.c50, l.speaking_rate, l.phonemes, l.speech_duration, l.stoi, l.si_sdr, l.pesq, l.annotated_at
FROM recordings r LEFT JOIN latest l ON r.split = l.split AND r.utt_id = l.utt_id
"""

RESTORE_FILE_NAMES_SQL = """
WITH n AS (SELECT shard, row_index,
             CASE WHEN audio.bytes IS NOT NULL AND octet_length(audio.bytes) > 0
                  THEN regexp_replace(shard, '\\.parquet$', '') || '_row' || CAST(row_index AS VARCHAR) || '.wav'
                  ELSE '' END AS restored_file_name FROM recordings)
SELECT n.restored_file_name, u.* FROM utterances u LEFT JOIN n ON u.shard = n.shard AND u.row_index = n.row_index
WHERE u.shard IN (SELECT shard FROM recordings)
"""

FIND_ORPHAN_AUDIO_SQL = """
WITH f AS (SELECT DISTINCT audio.path AS path FROM recordings
           WHERE suffix(audio.path, '.wav') AND audio.bytes IS NOT NULL),
named AS (SELECT DISTINCT regexp_replace(replace(file_name, 'audio_outputs/audio_outputs/', 'audio_outputs/'), '^.*/', '') AS b
          FROM utterances WHERE isfinite(snr) AND isfinite(c50) AND file_name IS NOT NULL)
SELECT path, regexp_replace(path, '^.*/', '') AS basename FROM f
WHERE regexp_replace(path, '^.*/', '') NOT IN (SELECT b FROM named)
"""

REQUIRE_COLUMNS_SQL = """
SELECT c AS column_name,
       EXISTS (SELECT 1 FROM information_schema.columns WHERE table_name = 'utterances' AND column_name = c) AS present,
       false AS conflict
FROM (VALUES ('sdr_noise'), ('reverberation'), ('speech_monotony'), ('speaking_rate'), ('gender'), ('pitch')) AS t(c)
"""

SPEAKER_SPLIT_LEAKAGE_SQL = """
WITH s AS (SELECT dataset, speaker_id, split, count(*) AS n FROM utterances
           WHERE speaker_id IS NOT NULL GROUP BY ALL)
SELECT dataset, speaker_id, CAST(count(*) AS INTEGER) AS n_splits,
       list(split ORDER BY split) AS splits, list(n ORDER BY split) AS rows_per_split
FROM s GROUP BY dataset, speaker_id HAVING count(*) > 1
"""
