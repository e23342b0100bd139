"""Putting clips and metadata side by side by key, never by row position.

Tables that were once zipped by position are joined on ``(split, utt_id)`` or
``(shard, row_index)``. Ids that fail to pair are reported, not guessed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.functions.text import export_file_name
from voxtable.operators.curate import latest_per_key
from voxtable.operators.lookup import derived_lookup

def check_id_alignment(recordings: DataFrame, metadata: DataFrame,
                       keys: Sequence[str] = ("split", "utt_id")) -> DataFrame:
    """Recording ids that do not pair one to one with metadata within a split.

    ``problem`` is ``duplicate_audio`` (several recordings rows) or
    ``no_metadata`` (no metadata row). Ids only in the metadata are not
    reported; a merge succeeds only when this is empty.
    """
    keys = list(keys)
    rec = recordings.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    meta = metadata.select(*keys).distinct().withColumn("__m", F.lit(True))
    joined = rec.join(meta, on=keys, how="left")
    problem = (F.when(F.col("__n") > 1, F.lit("duplicate_audio"))
               .when(F.col("__m").isNull(), F.lit("no_metadata")))
    return joined.select(*keys, problem.alias("problem")).where(F.col("problem").isNotNull())


def merge_audio_metadata(recordings: DataFrame, metadata: DataFrame,
                         columns_to_drop: Sequence[str] = (), keys: Sequence[str] = ("split", "utt_id"),
                         order: Sequence[str] = ("annotated_at", "shard", "row_index")) -> DataFrame:
    """Clips with their metadata row joined on split and id (latest annotation per id).

    Metadata columns whose names clash with clip columns get the prefix
    ``metadata_``. Unmatched clips keep null metadata (see
    :func:`check_id_alignment`); a clip split absent from the metadata is an
    error. The metadata side is broadcast when its measured size allows, so
    the audio bytes are never shuffled.
    """
    keys = list(keys)
    meta = metadata
    rec_splits = {r[0] for r in recordings.select("split").distinct().collect()}
    meta_splits = {r[0] for r in meta.select("split").where(F.col("split").isin(list(rec_splits)))
                   .distinct().collect()}
    missing = sorted(s for s in rec_splits if s not in meta_splits)
    if missing:
        raise ValueError(f"splits missing on the metadata side: {missing}")
    latest = latest_per_key(meta.join(recordings.select(*keys).distinct(), on=keys, how="left_semi"),
                            keys, [c for c in order if c in meta.columns])
    # Dropped only now: the columns may decide which annotation is the latest.
    latest = latest.drop(*[c for c in columns_to_drop if c not in keys])
    renamed = latest.select(*[F.col(c).alias(f"__k_{c}") for c in keys],
                            *[F.col(c).alias(f"metadata_{c}" if c in recordings.columns else c)
                              for c in latest.columns])
    lookup = derived_lookup(renamed, "merge_metadata")
    cond = None
    for k in keys:
        c = recordings[k] == lookup[f"__k_{k}"]
        cond = c if cond is None else cond & c
    joined = recordings.join(lookup, on=cond, how="left")
    clashing = [f"metadata_{c}" for c in meta.columns if c in latest.columns and c in recordings.columns]
    others = [c for c in meta.columns if c in latest.columns and c not in recordings.columns]
    return joined.select(*recordings.columns, *clashing, *others)


def restore_file_names(annotated: DataFrame, recordings: DataFrame) -> DataFrame:
    """Put each exported clip's file name back onto annotated rows of the same shard and position.

    Only rows of shards present in ``recordings`` are kept. The name is
    ``{shard stem}_row{row_index}.wav``, ``''`` when that clip had no bytes,
    and null when no clip sits at that position.
    """
    has_bytes = F.col("audio.bytes").isNotNull() & (F.length(F.col("audio.bytes")) > 0)
    names = recordings.select("shard", "row_index",
                              F.when(has_bytes, export_file_name("shard", "row_index"))
                              .otherwise(F.lit("")).alias("restored_file_name"))
    names = derived_lookup(names, "export_names")
    shards = names.select("shard").distinct()
    rows = annotated.join(shards, on="shard", how="left_semi")
    joined = rows.join(names, on=["shard", "row_index"], how="left")
    return joined.select("restored_file_name", *annotated.columns)
