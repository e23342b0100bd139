"""Per-speaker tables: mean pitch, first known gender, and pitch labels.

A speaker's pitch keyword is relative to the speakers of the same gender: the
speaker's mean utterance pitch is binned with that gender's edges, and every
row of the speaker gets the label. The speaker table is an aggregation
(partial-aggregated, so a speaker holding a third of the corpus costs no more
than any other) joined back by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtable.functions.binning import bin_index_array, bin_index_literal, label_at
from voxtable.functions.measures import present_double
from voxtable.operators.lookup import derived_lookup
from voxtable.operators.specs import BinSpec


def first_known(value: str, order: Sequence[str]) -> Column:
    """Aggregate: ``value`` of the first row, by ``order``, where it is not null."""
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.struct(*[F.col(c) for c in order])))


def speaker_profile(utterances: DataFrame, keys: Sequence[str] = ("speaker_id",),
                    pitch_col: str = "utterance_pitch_mean", gender_col: str = "gender",
                    order: Sequence[str] = ("shard", "row_index")) -> DataFrame:
    """Per speaker over all splits: mean pitch (NaN and null left out), first known gender, rows.

    ``keys`` may be composite, e.g. ``("shard", "speaker_id")`` for per-shard
    profiles or ``("dataset", "speaker_id")`` when ids repeat across corpora.
    Rows with a null speaker id are left out.
    """
    keys, (*outer, last) = list(keys), order
    rows = utterances.where(F.col(keys[-1]).isNotNull())
    # Numbers first: the many rows are hash-aggregated, and only the few groups left are ordered by text.
    pitch = present_double(pitch_col)
    groups = rows.groupBy(*dict.fromkeys([*keys, *outer, gender_col])).agg(
        F.sum(pitch).alias("__pitch"), F.count(pitch).alias("__pitched"), F.count(F.lit(1)).alias("__rows"), F.min(last).alias("__first"))
    return groups.groupBy(*keys).agg(
        F.try_divide(F.sum("__pitch"), F.sum("__pitched")).alias("pitch_mean"),
        first_known(gender_col, [*outer, "__first", gender_col]).alias("gender"),
        F.sum("__rows").alias("n_rows"),
    )


def label_speakers_stored(profile: DataFrame, spec: BinSpec, measure: str = "pitch",
                          label_col: str = "pitch", index_col: str | None = "bin") -> DataFrame:
    """Bin each speaker's mean with the stored edges of the speaker's gender.

    A gender without edges, a null gender or a null mean gives a null label.
    """
    groups = {g: e for g, e in spec.groups(measure).items() if g is not None and e.edges is not None}
    idx = None
    for g, e in groups.items():
        branch = bin_index_literal("pitch_mean", e.edges)
        cond = F.col("gender") == F.lit(g)
        idx = F.when(cond, branch) if idx is None else idx.when(cond, branch)
    idx = F.lit(None).cast("int") if idx is None else idx
    labels_by_group = {g: e.labels for g, e in groups.items()}
    label = None
    for g, labels in labels_by_group.items():
        branch = label_at(idx, labels)
        cond = F.col("gender") == F.lit(g)
        label = F.when(cond, branch) if label is None else label.when(cond, branch)
    label = F.lit(None).cast("string") if label is None else label
    cols = {label_col: label}
    if index_col:
        cols = {index_col: idx.cast("int"), **cols}
    return profile.withColumns(cols)


def label_speakers_fitted(profile: DataFrame, edges_by_gender: DataFrame, labels: Sequence[str],
                          keys: Sequence[str] = ("gender",), label_col: str = "pitch",
                          index_col: str | None = None, edges_materialized: bool = False) -> DataFrame:
    """Bin each speaker's mean with fitted edges looked up by ``keys`` (gender, or shard and gender).

    The edges are written and size-checked before the join unless the caller
    already passes a materialised lookup.
    """
    e = edges_by_gender.select(*keys, F.col("edges").alias("__edges"))
    if not edges_materialized:
        e = derived_lookup(e, "group_edges")
    joined = profile.join(e, on=list(keys), how="left")
    idx = bin_index_array("pitch_mean", "__edges")
    cols = {label_col: label_at(idx, list(labels))}
    if index_col:
        cols = {index_col: idx, **cols}
    return joined.withColumns(cols).drop("__edges")
