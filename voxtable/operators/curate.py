"""Curation: keeping the latest annotation, dropping incomplete or excluded rows.

Deduplication first finds the keys that occur more than once, from the keys
alone. All other rows pass through where they are read; only the repeated ones
are compared. Exclusion sets and speaker lists are small derived tables
joined by key (broadcast when their measured size allows).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.functions.measures import is_missing, is_present
from voxtable.functions.text import (basename, collapse_audio_prefix, sample_id_from_line,
                                     strip_ws)
from voxtable.operators.lookup import DEFAULT_MAX_BROADCAST_BYTES, derived_lookup
from voxtable.session import materialize_sized

LATEST_ORDER = ("annotated_at", "shard", "row_index")


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("utt_id",),
                   order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per key: the row greatest by ``order`` (latest annotation, then shard, then position).

    Exact repeats collapse to one row; applying a batch twice or in another
    order gives the same table.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    repeated, size = materialize_sized(counts.select(*[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)]), "repeated_keys")
    # A long list of keys is hashed within its partitions, so whole rows are never sorted.
    repeated = F.broadcast(repeated) if size <= DEFAULT_MAX_BROADCAST_BYTES else repeated.hint("shuffle_hash")
    same_key = reduce(and_, (df[k].eqNullSafe(repeated[f"__k_{i}"]) for i, k in enumerate(keys)))
    # Rows tied on ``order`` but not equal are broken by their remaining values,
    # so the pick never depends on task order. The greatest row is the result
    # itself: every column travels once.
    values = [*order, *[c for c in df.columns if c not in order and c not in keys]]
    greatest = df.join(repeated, same_key, "left_semi").groupBy(*keys).agg(F.max(F.struct(*values)).alias("__row"))
    picked = greatest.select(*[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in df.columns])
    return df.join(repeated, same_key, "left_anti").union(picked)


def canonicalize_columns(df: DataFrame, audio_col: str = "audio", text_col: str = "text") -> DataFrame:
    """Rename the chosen audio and transcript columns to ``audio`` and ``text`` so corpora can be pooled.

    Names match exactly. A chosen column that does not exist is an error, and
    so is a new name that another column bears already.
    """
    renames = {audio_col: "audio", text_col: "text"}
    missing = [c for c in (audio_col, text_col) if c not in df.columns]
    taken = [n for c, n in renames.items() if c != n and n in df.columns]
    if missing or taken or audio_col == text_col:
        raise ValueError(f"cannot rename {renames}: missing columns {missing}, names in use {taken}")
    return df.toDF(*[renames.get(c, c) for c in df.columns])


def drop_missing(df: DataFrame, columns: Sequence[str] = ("snr", "c50")) -> DataFrame:
    """Rows where none of ``columns`` is null or NaN."""
    cond = None
    for c in columns:
        cond = is_present(c) if cond is None else cond & is_present(c)
    return df.where(cond)


def missing_report(df: DataFrame, columns: Sequence[str] = ("snr", "c50", "utterance_pitch_mean",
                                                            "speech_duration"),
                   shard_col: str = "shard", file_col: str = "file_name") -> DataFrame:
    """Per shard and column with missing values: the count and the sorted affected files.

    Only the missing (row, column) pairs are exploded, so complete rows cost a
    single predicate.
    """
    flags = F.array(*[F.struct(F.lit(c).alias("column_name"), is_missing(c).alias("missing"))
                      for c in columns])
    missing = F.filter(flags, lambda s: s["missing"])
    exploded = (df.where(F.size(missing) > 0)
                .select(shard_col, file_col, F.explode(missing).alias("__m")))
    return (exploded.groupBy(shard_col, F.col("__m.column_name").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("n_missing"),
                 F.array_sort(F.collect_set(file_col)).alias("files")))


def exclusion_set(exclusion_lines: DataFrame, list_pattern: str = "bad_sample",
                  list_col: str = "list_file", line_col: str = "line") -> DataFrame:
    """``(sample_id, n_lines)``: ids named by review lists whose file name contains the pattern.

    Each line becomes its text after the last ``/`` up to its first ``.``;
    empty results are dropped; trailing spaces stay part of the id.
    """
    ids = (exclusion_lines.where(F.col(list_col).contains(list_pattern))
           .select(sample_id_from_line(line_col).alias("sample_id"))
           .where(F.col("sample_id") != ""))
    return ids.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_lines"))


def exclude_samples(df: DataFrame, excluded: DataFrame, id_col: str = "utt_id") -> DataFrame:
    """Rows whose id is not in the exclusion set (an anti-join; the set is broadcast when small)."""
    ex = derived_lookup(excluded.select(F.col("sample_id").alias(id_col)).distinct(), "exclusion_set")
    return df.join(ex, on=id_col, how="left_anti")


def exclude_speakers(df: DataFrame, speakers_to_remove: Sequence[int] = (),
                     speaker_col: str = "speaker_id") -> DataFrame:
    """Rows whose speaker is not deny-listed; a null speaker id is kept."""
    if not speakers_to_remove:
        return df
    c = F.col(speaker_col)
    return df.where(c.isNull() | ~c.isin(list(speakers_to_remove)))


def speaker_list(speakers: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Clean speaker rows ``(speaker_id, gender, name, accent, dataset, conflict)``, one per id.

    Gender codes are trimmed and upper-cased (``M`` male, ``F`` female, others
    unknown). An id listed several times takes its known gender; known genders
    that disagree give a null gender and ``conflict``. The name is the smallest
    trimmed non-empty name.
    """
    codes = codes or {"M": "male", "F": "female"}
    code = F.upper(strip_ws("gender_code"))
    gender = None
    for k, v in codes.items():
        gender = F.when(code == k, F.lit(v)) if gender is None else gender.when(code == k, F.lit(v))
    name = strip_ws("name")
    rows = speakers.select("speaker_id", gender.alias("g"), F.when(name != "", name).alias("n"),
                           "accent", "dataset")
    agg = rows.groupBy("speaker_id").agg(
        F.min("g").alias("g_min"), F.max("g").alias("g_max"), F.min("n").alias("name"),
        F.min("accent").alias("accent"), F.min("dataset").alias("dataset"))
    conflict = F.coalesce(F.col("g_min") != F.col("g_max"), F.lit(False))
    return agg.select("speaker_id", F.when(~conflict, F.col("g_min")).alias("gender"),
                      "name", "accent", "dataset", conflict.alias("conflict"))


def attach_gender(utterances: DataFrame, speakers: DataFrame) -> DataFrame:
    """Replace each row's gender with the speaker list's (null when unknown or unlisted)."""
    lookup = derived_lookup(speaker_list(speakers).select("speaker_id", F.col("gender").alias("__g")),
                            "speaker_genders")
    joined = utterances.join(lookup, on="speaker_id", how="left")
    return joined.select(*[F.col("__g").alias(c) if c == "gender" else F.col(c)
                           for c in utterances.columns])


def speaker_names(speakers: DataFrame) -> DataFrame:
    """``(speaker_key, speaker_name)``: the smallest trimmed non-empty name per id, ids as text."""
    name = strip_ws("name")
    return (speakers.where(name != "")
            .groupBy(F.col("speaker_id").cast("string").alias("speaker_key"))
            .agg(F.min(name).alias("speaker_name")))


def attach_speaker_names(df: DataFrame, speakers: DataFrame, single_speaker: bool = False,
                         speaker_col: str = "speaker_id") -> DataFrame:
    """Add ``speaker_name`` from the speaker list (null when anonymous or the id is null)."""
    if single_speaker:
        raise ValueError("a speaker name map cannot be combined with single-speaker mode")
    names = derived_lookup(speaker_names(speakers), "speaker_names")
    key = F.col(speaker_col).cast("string")
    joined = df.join(names, on=key == names["speaker_key"], how="left")
    return joined.select(*df.columns, "speaker_name")


def files_not_named(files: DataFrame, rows: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Files (``path``) whose basename no row's ``file_col`` basename names."""
    named = rows.select(basename(collapse_audio_prefix(file_col)).alias("basename")).where(
        F.col("basename").isNotNull()).distinct()
    return (files.select("path", basename("path").alias("basename"))
            .join(named, on="basename", how="left_anti").select("path", "basename"))
