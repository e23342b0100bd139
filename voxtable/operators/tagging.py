"""Stage 2: turn measures into keywords.

Each keyword is read from a source column through bins; the speaking-rate
label replaces the numeric ``speaking_rate`` (kept as ``speaking_rate_value``).
Pitch is relative to gender and per speaker. Three scopes:

* stored edges: one projection with literal edges, plus the speaker join;
* fitted on the whole corpus: two shared aggregations, then as stored;
* fitted per shard: every fit, speaker mean and gender within one shard.

Tagging keeps every row: nothing is filtered, and labels of outliers come from
the clamped first and last bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.functions.binning import bin_index_array, bin_index_literal, label_at
from voxtable.operators.binning import (Fit, MeasureFit, fit_group_edges, fit_many,
                                        fit_many_by_group)
from voxtable.operators.lookup import derived_lookup
from voxtable.operators.speakers import (label_speakers_fitted, label_speakers_stored,
                                         speaker_profile)
from voxtable.operators.specs import BinEntry, BinSpec

# Keyword column -> default source column.
KEYWORD_SOURCES = {
    "speaking_rate": "speaking_rate",
    "noise": "snr",
    "reverberation": "c50",
    "speech_monotony": "utterance_pitch_std",
    "sdr_noise": "si_sdr",
    "pesq_speech_quality": "pesq",
    "pitch": "utterance_pitch_mean",
}

# Clipping tolerance (population stds) used when fitting each keyword's bins.
FIT_TOLERANCES = {
    "speaking_rate": 4.0,
    "noise": 3.5,
    "reverberation": 4.0,
    "speech_monotony": 4.0,
    "pitch": 2.0,
}

RATE_VALUE_COL = "speaking_rate_value"


def _keyword_frame(df: DataFrame, keyword_exprs: dict, order: Sequence[str],
                   passthrough: Sequence[str]) -> DataFrame:
    """Input columns in order (speaking_rate becomes its label), then the rate value and keywords."""
    cols = []
    for c in passthrough:
        if c == "speaking_rate" and "speaking_rate" in keyword_exprs:
            cols.append(keyword_exprs["speaking_rate"].alias("speaking_rate"))
        else:
            cols.append(F.col(c))
    if "speaking_rate" in keyword_exprs:
        cols.append(F.col("speaking_rate").alias(RATE_VALUE_COL))
    for k in order:
        if k != "speaking_rate" and k in keyword_exprs:
            cols.append(keyword_exprs[k].alias(k))
    return df.select(*cols)


def _attach_speaker_labels(df: DataFrame, speaker_labels: DataFrame, keys: Sequence[str],
                           name: str) -> DataFrame:
    lookup = derived_lookup(speaker_labels.select(*keys, F.col("pitch").alias("__pitch")), name)
    return df.join(lookup, on=list(keys), how="left")


def tag_stored(utterances: DataFrame, spec: BinSpec,
               keywords: Sequence[str] = ("speaking_rate", "noise", "reverberation",
                                          "speech_monotony", "pitch", "sdr_noise",
                                          "pesq_speech_quality"),
               speaker_keys: Sequence[str] = ("speaker_id",), rows: DataFrame | None = None) -> DataFrame:
    """Tag every row with stored edges from ``spec``; keywords missing from the spec are skipped.

    With ``rows``, some of the utterances, only those are tagged; speakers' pitch still comes from all.
    """
    exprs = {}
    df = utterances if rows is None else rows
    for kw in keywords:
        if kw == "pitch":
            continue
        entry = spec.get(kw)
        if entry is None:
            continue
        src = entry.source_column or KEYWORD_SOURCES[kw]
        # Edges are null where a fit found no value.
        idx = bin_index_literal(src, entry.edges) if entry.edges is not None else F.lit(None).cast("int")
        exprs[kw] = label_at(idx, entry.labels)
    if "pitch" in keywords and spec.groups("pitch"):
        profile = speaker_profile(utterances, keys=speaker_keys)
        labelled = label_speakers_stored(profile, spec, index_col=None)
        df = _attach_speaker_labels(df, labelled, speaker_keys, "speaker_pitch_labels")
        exprs["pitch"] = F.col("__pitch")
    return _keyword_frame(df, exprs, keywords, utterances.columns)


def fitted_entries(fits: dict[str, Fit], labels: dict[str, list[str]],
                   sources: dict[str, str]) -> list[BinEntry]:
    return [BinEntry(kw, None, sources[kw], fits[sources[kw]].edges, labels[kw]) for kw in labels
            if sources[kw] in fits]


def tag_fitted(utterances: DataFrame, label_spec: BinSpec,
               keywords: Sequence[str] = ("speaking_rate", "noise", "reverberation",
                                          "speech_monotony", "pitch"),
               tolerances: dict[str, float | None] | None = None,
               speaker_keys: Sequence[str] = ("speaker_id",)) -> tuple[DataFrame, list[BinEntry]]:
    """Fit equal-width edges on the whole table and tag every row.

    Returns the tagged rows and the fitted spec entries (pitch per gender), to
    be saved next to the output.
    """
    tol = {**FIT_TOLERANCES, **(tolerances or {})}
    plain = [kw for kw in keywords if kw != "pitch" and label_spec.groups(kw)]
    sources = {kw: (label_spec.groups(kw)[None].source_column if None in label_spec.groups(kw)
                    else KEYWORD_SOURCES[kw]) for kw in plain}
    labels = {kw: label_spec.labels(kw) for kw in plain}
    fits = fit_many(utterances, [MeasureFit(sources[kw], len(labels[kw]), tol.get(kw)) for kw in plain])
    entries = fitted_entries(fits, labels, sources)
    exprs = {}
    for kw in plain:
        edges = fits[sources[kw]].edges
        idx = bin_index_literal(sources[kw], edges) if edges is not None else F.lit(None).cast("int")
        exprs[kw] = label_at(idx, labels[kw])
    df = utterances
    if "pitch" in keywords and label_spec.groups("pitch"):
        pitch_labels = label_spec.labels("pitch")
        profile = derived_lookup(speaker_profile(utterances, keys=speaker_keys), "speaker_profile")
        known = profile.where(F.col("gender").isNotNull() & F.col("pitch_mean").isNotNull())
        edges = fit_group_edges(known, "pitch_mean", "gender", k=len(pitch_labels), t=tol.get("pitch"))
        edge_rows = edges.select("gender", "edges").collect()  # one row for each gender
        entries += [BinEntry("pitch", r["gender"], KEYWORD_SOURCES["pitch"],
                             list(r["edges"]) if r["edges"] is not None else None, pitch_labels)
                    for r in edge_rows]
        labelled = label_speakers_fitted(profile, edges, pitch_labels)
        df = _attach_speaker_labels(df, labelled, speaker_keys, "speaker_pitch_labels")
        exprs["pitch"] = F.col("__pitch")
    return _keyword_frame(df, exprs, keywords, utterances.columns), entries


def tag_per_shard(utterances: DataFrame, label_spec: BinSpec,
                  keywords: Sequence[str] = ("speaking_rate", "noise", "reverberation",
                                             "speech_monotony", "pitch"),
                  tolerances: dict[str, float | None] | None = None,
                  shard_col: str = "shard") -> tuple[DataFrame, DataFrame]:
    """Fit and tag within each shard: a row's labels depend only on its own shard.

    Returns the tagged rows and the per-shard fitted spec
    ``(shard, measure, group_value, source_column, edges, labels)``. All
    measures share two grouped aggregations; the per-shard edges are a small
    table joined back by shard.
    """
    tol = {**FIT_TOLERANCES, **(tolerances or {})}
    plain = [kw for kw in keywords if kw != "pitch" and label_spec.groups(kw)]
    sources = {kw: KEYWORD_SOURCES[kw] for kw in plain}
    for kw in plain:
        if None in label_spec.groups(kw):
            sources[kw] = label_spec.groups(kw)[None].source_column
    labels = {kw: label_spec.labels(kw) for kw in plain}
    measures = [MeasureFit(sources[kw], len(labels[kw]), tol.get(kw)) for kw in plain]
    shard_edges = derived_lookup(fit_many_by_group(utterances, [shard_col], measures), "shard_edges")
    df = utterances.join(shard_edges, on=shard_col, how="left")
    exprs = {kw: label_at(bin_index_array(sources[kw], f"edges_{sources[kw]}"), labels[kw]) for kw in plain}
    spec_parts = [shard_edges.select(shard_col, F.lit(kw).alias("measure"),
                                     F.lit(None).cast("string").alias("group_value"),
                                     F.lit(sources[kw]).alias("source_column"),
                                     F.col(f"edges_{sources[kw]}").alias("edges"),
                                     F.array(*[F.lit(s) for s in labels[kw]]).alias("labels"))
                  for kw in plain]
    if "pitch" in keywords and label_spec.groups("pitch"):
        pitch_labels = label_spec.labels("pitch")
        keys = [shard_col, "speaker_id"]
        profile = derived_lookup(speaker_profile(utterances, keys=keys), "shard_speaker_profile")
        known = profile.where(F.col("gender").isNotNull() & F.col("pitch_mean").isNotNull())
        edges = derived_lookup(fit_group_edges(known, "pitch_mean", [shard_col, "gender"],
                                               k=len(pitch_labels), t=tol.get("pitch")),
                               "shard_gender_edges")
        labelled = label_speakers_fitted(profile, edges, pitch_labels, keys=[shard_col, "gender"],
                                         edges_materialized=True)
        df = _attach_speaker_labels(df, labelled, keys, "shard_speaker_pitch_labels")
        exprs["pitch"] = F.col("__pitch")
        spec_parts.append(edges.select(shard_col, F.lit("pitch").alias("measure"),
                                       F.col("gender").alias("group_value"),
                                       F.lit(KEYWORD_SOURCES["pitch"]).alias("source_column"),
                                       "edges", F.array(*[F.lit(s) for s in pitch_labels]).alias("labels")))
    out = _keyword_frame(df, exprs, keywords, utterances.columns)
    spec = spec_parts[0]
    for p in spec_parts[1:]:
        spec = spec.unionByName(p)
    return out, spec
