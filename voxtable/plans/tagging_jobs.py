"""Stage 2 jobs over a corpus folder: fitting bins, labelling, and tagging.

Every function takes ``(spark, base_dir)`` and returns a DataFrame; the
tagging jobs also write their tagged shards (and fitted specs) to a new folder
under the output root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxtable.functions.binning import bin_index_literal, label_at
from voxtable.operators import distributions, specs, tagging
from voxtable.operators.binning import fit_bin_edges as fit_edges
from voxtable.operators.binning import fit_group_edges as fit_edges_by_group
from voxtable.operators.binning import sigma_clip as clip
from voxtable.operators.speakers import label_speakers_stored, speaker_profile as profile_speakers
from voxtable.operators.specs import read_bin_spec, save_bin_spec, spec_to_frame
from voxtable.plans.common import job_output_dir, write_shards_and_read_back
from voxtable.sources.shards import read_parquet_shards, write_parquet_shards
from voxtable.sources.tables import Corpus


def apply_bins(spark: SparkSession, base_dir: str, spec_name: str = "preset_b",
               measure: str = "reverberation", on_nan: str | None = None) -> DataFrame:
    """Label one measure of every utterance with a stored spec's edges (default: C50 reverberation)."""
    corpus = Corpus(spark, base_dir)
    entry = read_bin_spec(corpus.bin_specs, spec_name).get(measure)
    src = entry.source_column
    idx = bin_index_literal(src, entry.edges, on_nan=on_nan)
    return corpus.utterances.select("utt_id", "shard", "row_index", src,
                                    idx.alias("bin"), label_at(idx, entry.labels).alias("label"))


def fit_bin_edges(spark: SparkSession, base_dir: str, column: str = "speaking_rate", k: int = 7,
                  t: float | None = 4.0, leading_split: str | list[str] = "",
                  lower_bound: float | None = None) -> DataFrame:
    """Equal-width edges for one measure fitted on sigma-clipped values of the leading splits."""
    corpus = Corpus(spark, base_dir)
    fit = fit_edges(corpus.utterances, column, k=k, t=t, leading_split=leading_split,
                    lower_bound=lower_bound)
    edges = fit.edges if fit.edges is not None else [None] * (k + 1)
    return spark.createDataFrame([(i, e) for i, e in enumerate(edges)], "idx int, edge double")


def speaker_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per speaker: mean utterance pitch, first known gender and utterance count."""
    p = profile_speakers(Corpus(spark, base_dir).utterances)
    return p.select("speaker_id", "pitch_mean", "gender", F.col("n_rows").cast("bigint"))


def fit_group_edges(spark: SparkSession, base_dir: str, k: int = 7, t: float = 2.0) -> DataFrame:
    """Pitch edges per gender fitted on clipped speaker means, each speaker counted once."""
    p = profile_speakers(Corpus(spark, base_dir).utterances)
    known = p.where(F.col("gender").isNotNull() & F.col("pitch_mean").isNotNull())
    edges = fit_edges_by_group(known, "pitch_mean", "gender", k=k, t=t)
    return edges.select("gender", F.posexplode("edges").alias("idx", "edge")).select(
        "gender", F.col("idx").cast("int"), "edge")


def label_speakers_by_group(spark: SparkSession, base_dir: str, spec_name: str = "preset_a") -> DataFrame:
    """Each speaker's pitch keyword from the stored edges of the speaker's gender."""
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    p = profile_speakers(corpus.utterances)
    labelled = label_speakers_stored(p, spec, label_col="label", index_col="bin")
    return labelled.select("speaker_id", "gender", "pitch_mean", "bin", "label")


def sigma_clip(spark: SparkSession, base_dir: str, column: str = "snr", t: float | None = 3.5,
               group: str | None = None) -> DataFrame:
    """Utterances whose measure lies strictly within t population stds of the mean."""
    return clip(Corpus(spark, base_dir).utterances, column, t=t, group=group)


def load_bin_spec(spark: SparkSession, base_dir: str, spec_name: str = "preset_a") -> DataFrame:
    """The checked rows of one bin spec with label counts and stored/fit mode."""
    return specs.load_bin_spec(Corpus(spark, base_dir).bin_specs, spec_name)


def quantile_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven equal-frequency speaking-rate labels within each shard."""
    u = Corpus(spark, base_dir).utterances
    return distributions.quantile_labels(u, "speaking_rate", ["shard"]).select(
        "utt_id", "shard", "row_index", "speaking_rate", "bin", "label")


def histogram_table(spark: SparkSession, base_dir: str, column: str = "snr", t: float = 3.5,
                    buckets: int = 100) -> DataFrame:
    """100-bucket histograms of a measure before and after clipping (per gender for pitch)."""
    u = Corpus(spark, base_dir).utterances
    group = "gender" if column == "utterance_pitch_mean" else None
    return distributions.histogram_table(u, column, t=t, buckets=buckets, group_col=group)


def approx_rate_quantile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus-wide approximate seven-way equal-frequency speaking-rate edges with bin counts."""
    u = Corpus(spark, base_dir).utterances
    return distributions.approx_quantile_table(u, "speaking_rate", 7)


def tag_keywords_stored_edges(spark: SparkSession, base_dir: str, spec_name: str = "preset_a") -> DataFrame:
    """Stage 2 with stored edges: label every utterance and write tagged shards."""
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    tagged = tagging.tag_stored(corpus.utterances, spec)
    return write_shards_and_read_back(tagged, "tag_keywords_stored_edges")


def tag_keywords_fitted(spark: SparkSession, base_dir: str, spec_name: str = "fit_default") -> DataFrame:
    """Stage 2 with edges fitted on the whole corpus; saves the fitted spec beside the shards."""
    corpus = Corpus(spark, base_dir)
    label_spec = read_bin_spec(corpus.bin_specs, spec_name)
    tagged, entries = tagging.tag_fitted(corpus.utterances, label_spec)
    out_dir = job_output_dir(spark, "tag_keywords_fitted")
    save_bin_spec(spec_to_frame(spark, f"{spec_name}_fitted", entries), f"{out_dir}/bin_spec")
    write_parquet_shards(tagged, f"{out_dir}/shards")
    return read_parquet_shards(spark, f"{out_dir}/shards", tagged.schema)


def tag_keywords_per_shard(spark: SparkSession, base_dir: str, spec_name: str = "fit_default") -> DataFrame:
    """Stage 2 per shard: each shard fits its own edges; saves one fitted spec per shard."""
    corpus = Corpus(spark, base_dir)
    label_spec = read_bin_spec(corpus.bin_specs, spec_name)
    tagged, shard_spec = tagging.tag_per_shard(corpus.utterances, label_spec)
    out_dir = job_output_dir(spark, "tag_keywords_per_shard")
    # Each shard's spec bears the shard's name, so read_bin_spec finds it.
    shard_spec.withColumnRenamed("shard", "spec_name").write.parquet(f"{out_dir}/bin_specs")
    write_parquet_shards(tagged, f"{out_dir}/shards")
    return read_parquet_shards(spark, f"{out_dir}/shards", tagged.schema)


def tag_keywords_pooled(spark: SparkSession, base_dir: str, spec_name: str = "fit_default") -> DataFrame:
    """Stage 2 over two corpora pooled: bins fitted on both together, one tagged output for each dataset.

    Providers number their speakers on their own, so a speaker is a
    (dataset, speaker_id) pair. The fitted edges are saved beside the outputs.
    """
    corpus = Corpus(spark, base_dir)
    columns = ["dataset", "utt_id", "split", "shard", "row_index", "speaker_id", "gender", "text"]
    measures = ["utterance_pitch_mean", "utterance_pitch_std", "snr", "c50", "speaking_rate"]
    partner = corpus.partner_utterances.withColumnRenamed("transcript", "text")
    pool = corpus.utterances.select(columns + measures).unionByName(partner.select(columns + measures))
    tagged, entries = tagging.tag_fitted(pool, read_bin_spec(corpus.bin_specs, spec_name),
                                         speaker_keys=("dataset", "speaker_id"))
    tagged = tagged.select(*columns, tagging.RATE_VALUE_COL, "speaking_rate", "noise", "reverberation", "speech_monotony", "pitch")
    out_dir = job_output_dir(spark, "tag_keywords_pooled")
    save_bin_spec(spec_to_frame(spark, f"{spec_name}_pooled", entries), f"{out_dir}/bin_spec")
    write_parquet_shards(tagged, f"{out_dir}/datasets", shard_col="dataset")
    return read_parquet_shards(spark, f"{out_dir}/datasets", tagged.schema)


def keyword_profile_by_split(spark: SparkSession, base_dir: str, spec_name: str = "preset_a") -> DataFrame:
    """Share of each (noise, reverberation) keyword pair within every dataset and split."""
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    exprs = {}
    for kw in ("noise", "reverberation"):
        e = spec.get(kw)
        exprs[kw] = label_at(bin_index_literal(e.source_column, e.edges), e.labels)
    counts = (corpus.utterances.select("dataset", "split", exprs["noise"].alias("noise"),
                                       exprs["reverberation"].alias("reverberation"))
              .groupBy("dataset", "split", "noise", "reverberation").agg(F.count(F.lit(1)).alias("n_rows")))
    total = F.sum("n_rows").over(Window.partitionBy("dataset", "split"))
    return counts.select("dataset", "split", "noise", "reverberation", "n_rows",
                         (F.col("n_rows") / total).alias("share"))


# DuckDB statements of what some of these jobs return, over the corpus tables
# registered as views under their names. A value is present when isfinite().

APPLY_BINS_SQL = """
WITH s AS (SELECT edges, labels FROM bin_specs WHERE spec_name = 'preset_b' AND measure = 'reverberation'),
b AS (SELECT utt_id, shard, row_index, c50,
             CASE WHEN isfinite(c50) THEN
               CAST(len(list_filter(edges[2:len(edges) - 1], lambda e: e < CAST(c50 AS DOUBLE))) AS INTEGER)
             END AS bin, labels
      FROM utterances, s)
SELECT utt_id, shard, row_index, c50, bin, labels[bin + 1] AS label FROM b
"""

SPEAKER_PROFILE_SQL = """
SELECT speaker_id,
       avg(CASE WHEN isfinite(utterance_pitch_mean) THEN CAST(utterance_pitch_mean AS DOUBLE) END) AS pitch_mean,
       arg_min(gender, (shard, row_index)) FILTER (WHERE gender IS NOT NULL) AS gender,
       count(*) AS n_rows
FROM utterances WHERE speaker_id IS NOT NULL GROUP BY speaker_id
"""

LABEL_SPEAKERS_BY_GROUP_SQL = """
WITH p AS (""" + SPEAKER_PROFILE_SQL + """),
e AS (SELECT group_value, edges, labels FROM bin_specs WHERE spec_name = 'preset_a' AND measure = 'pitch'),
b AS (SELECT p.speaker_id, p.gender, p.pitch_mean, e.labels,
             CASE WHEN p.pitch_mean IS NOT NULL AND e.edges IS NOT NULL THEN
               CAST(len(list_filter(e.edges[2:len(e.edges) - 1], lambda v: v < p.pitch_mean)) AS INTEGER)
             END AS bin
      FROM p LEFT JOIN e ON p.gender = e.group_value)
SELECT speaker_id, gender, pitch_mean, bin, labels[bin + 1] AS label FROM b
"""

SIGMA_CLIP_SQL = """
WITH st AS (SELECT avg(CAST(snr AS DOUBLE)) AS m, stddev_pop(CAST(snr AS DOUBLE)) AS sd
            FROM utterances WHERE isfinite(snr))
SELECT utterances.* FROM utterances, st
WHERE isfinite(snr) AND (sd = 0 OR abs(CAST(snr AS DOUBLE) - m) < 3.5 * sd)
"""

FIT_BIN_EDGES_SQL = """
WITH v AS (SELECT CAST(speaking_rate AS DOUBLE) AS x FROM utterances WHERE isfinite(speaking_rate)),
st AS (SELECT avg(x) AS m, stddev_pop(x) AS sd FROM v),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v, st WHERE sd = 0 OR abs(x - m) < 4 * sd)
SELECT CAST(i AS INTEGER) AS idx, CASE WHEN i = 7 THEN hi ELSE i * ((hi - lo) / 7) + lo END AS edge
FROM r, range(0, 8) AS t(i)
"""

FIT_GROUP_EDGES_SQL = """
WITH p AS (""" + SPEAKER_PROFILE_SQL + """),
k AS (SELECT gender, pitch_mean AS x FROM p WHERE gender IS NOT NULL AND pitch_mean IS NOT NULL),
st AS (SELECT gender, avg(x) AS m, stddev_pop(x) AS sd, min(x) AS mn FROM k GROUP BY gender),
r AS (SELECT k.gender, min(x) AS lo, max(x) AS hi FROM k JOIN st USING (gender)
      WHERE sd = 0 OR abs(x - m) < 2 * sd GROUP BY k.gender),
lh AS (SELECT st.gender, CASE WHEN sd = 0 THEN mn - 0.5 ELSE lo END AS lo,
              CASE WHEN sd = 0 THEN mn + 0.5 ELSE hi END AS hi
       FROM st LEFT JOIN r USING (gender))
SELECT gender, CAST(i AS INTEGER) AS idx, CASE WHEN i = 7 THEN hi ELSE i * ((hi - lo) / 7) + lo END AS edge
FROM lh, range(0, 8) AS t(i) WHERE lo IS NOT NULL
"""

QUANTILE_LABELS_SQL = """
WITH q AS (SELECT shard,
             quantile_cont(CAST(speaking_rate AS DOUBLE), [0/7, 1/7, 2/7, 3/7, 4/7, 5/7, 6/7, 7/7]) AS qs,
             min(CAST(speaking_rate AS DOUBLE)) AS mn, max(CAST(speaking_rate AS DOUBLE)) AS mx
           FROM utterances WHERE isfinite(speaking_rate) GROUP BY shard),
e AS (SELECT shard,
        CASE WHEN len(list_distinct(qs)) < 8
             THEN [round(CASE WHEN i = 7 THEN mx ELSE i * ((mx - mn) / 7) + mn END, 9) FOR i IN range(0, 8)]
             ELSE [round(v, 9) FOR v IN qs] END AS edges
      FROM q),
b AS (SELECT u.utt_id, u.shard, u.row_index, u.speaking_rate,
        CASE WHEN isfinite(u.speaking_rate) THEN CAST(len(list_filter(e.edges[2:7],
             lambda v: v < round(CAST(u.speaking_rate AS DOUBLE), 9))) AS INTEGER) END AS bin
      FROM utterances u LEFT JOIN e USING (shard))
SELECT utt_id, shard, row_index, speaking_rate, bin,
       ['very slowly', 'slowly', 'slightly slowly', 'moderate speed', 'slightly fast', 'fast', 'very fast'][bin + 1] AS label
FROM b
"""

KEYWORD_PROFILE_BY_SPLIT_SQL = """
WITH n AS (SELECT edges, labels FROM bin_specs WHERE spec_name = 'preset_a' AND measure = 'noise'),
r AS (SELECT edges, labels FROM bin_specs WHERE spec_name = 'preset_a' AND measure = 'reverberation'),
t AS (SELECT dataset, split,
        CASE WHEN isfinite(snr) THEN n.labels[len(list_filter(n.edges[2:len(n.edges) - 1], lambda v: v < CAST(snr AS DOUBLE))) + 1] END AS noise,
        CASE WHEN isfinite(c50) THEN r.labels[len(list_filter(r.edges[2:len(r.edges) - 1], lambda v: v < CAST(c50 AS DOUBLE))) + 1] END AS reverberation
      FROM utterances, n, r),
c AS (SELECT dataset, split, noise, reverberation, count(*) AS n_rows FROM t GROUP BY ALL)
SELECT dataset, split, noise, reverberation, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY dataset, split) AS share FROM c
"""

LOAD_BIN_SPEC_SQL = """
SELECT measure, group_value, source_column, edges, labels, CAST(len(labels) AS INTEGER) AS n_labels,
       CASE WHEN edges IS NOT NULL THEN 'stored' ELSE 'fit' END AS mode
FROM bin_specs WHERE spec_name = 'preset_a'
"""

HISTOGRAM_TABLE_SQL = """
WITH v AS (SELECT CAST(snr AS DOUBLE) AS x FROM utterances WHERE isfinite(snr)),
st AS (SELECT min(x) AS mn, max(x) AS mx, avg(x) AS m, stddev_pop(x) AS sd, (max(x) - min(x)) / 100 AS w FROM v),
b AS (SELECT CAST(CASE WHEN w > 0 THEN least(floor((x - mn) / w), 99) ELSE 0 END AS INTEGER) AS bucket,
             (sd = 0 OR abs(x - m) < 3.5 * sd) AS kept FROM v, st),
g AS (SELECT CAST(i AS INTEGER) AS bucket, mn + i * w AS lower, mn + (i + 1) * w AS upper FROM st, range(0, 100) AS t(i))
SELECT 'raw' AS stage, CAST(NULL AS VARCHAR) AS "group", g.bucket, lower, upper,
       (SELECT count(*) FROM b WHERE b.bucket = g.bucket) AS n FROM g
UNION ALL
SELECT 'clipped', NULL, g.bucket, lower, upper,
       (SELECT count(*) FROM b WHERE b.bucket = g.bucket AND kept) FROM g
"""

TAG_KEYWORDS_STORED_EDGES_SQL = """
WITH s AS (SELECT measure, group_value, edges, labels FROM bin_specs WHERE spec_name = 'preset_a'),
p AS (""" + SPEAKER_PROFILE_SQL + """),
pl AS (SELECT p.speaker_id,
         CASE WHEN p.pitch_mean IS NOT NULL AND s.edges IS NOT NULL THEN
           s.labels[len(list_filter(s.edges[2:len(s.edges) - 1], lambda v: v < p.pitch_mean)) + 1] END AS pitch
       FROM p LEFT JOIN s ON s.measure = 'pitch' AND s.group_value = p.gender)
SELECT u.utt_id, u.dataset, u.split, u.shard, u.row_index, u.speaker_id, u.gender, u.accent, u.text,
  u.file_name, u.utterance_pitch_mean, u.utterance_pitch_std, u.snr, u.c50,
  CASE WHEN isfinite(u.speaking_rate) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.speaking_rate AS DOUBLE))) + 1] FROM s WHERE measure = 'speaking_rate') END AS speaking_rate,
  u.phonemes, u.speech_duration, u.stoi, u.si_sdr, u.pesq, u.annotated_at,
  u.speaking_rate AS speaking_rate_value,
  CASE WHEN isfinite(u.snr) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.snr AS DOUBLE))) + 1] FROM s WHERE measure = 'noise') END AS noise,
  CASE WHEN isfinite(u.c50) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.c50 AS DOUBLE))) + 1] FROM s WHERE measure = 'reverberation') END AS reverberation,
  CASE WHEN isfinite(u.utterance_pitch_std) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.utterance_pitch_std AS DOUBLE))) + 1] FROM s WHERE measure = 'speech_monotony') END AS speech_monotony,
  pl.pitch,
  CASE WHEN isfinite(u.si_sdr) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.si_sdr AS DOUBLE))) + 1] FROM s WHERE measure = 'sdr_noise') END AS sdr_noise,
  CASE WHEN isfinite(u.pesq) THEN (SELECT labels[len(list_filter(edges[2:len(edges) - 1], lambda v: v < CAST(u.pesq AS DOUBLE))) + 1] FROM s WHERE measure = 'pesq_speech_quality') END AS pesq_speech_quality
FROM utterances u LEFT JOIN pl ON u.speaker_id = pl.speaker_id
"""


def _fitted_tagging_sql(per_shard: bool) -> str:
    """SQL for fitted tagging, over the whole corpus or within each shard."""
    g = "shard" if per_shard else None
    gsel = "shard, " if g else ""
    gby = "GROUP BY shard" if g else ""
    on = "USING (shard)" if g else "ON true"
    measures = [("speaking_rate", "speaking_rate", 4), ("noise", "snr", 3.5),
                ("reverberation", "c50", 4), ("speech_monotony", "utterance_pitch_std", 4)]
    ctes, cols, joins = [], [], []
    for kw, src, t in measures:
        ctes.append(f"""
st_{kw} AS (SELECT {gsel}avg(CAST({src} AS DOUBLE)) AS m, stddev_pop(CAST({src} AS DOUBLE)) AS sd,
                 min(CAST({src} AS DOUBLE)) AS mn FROM utterances WHERE isfinite({src}) {gby}),
r_{kw} AS (SELECT {gsel.replace('shard', 'u.shard')}min(CAST(u.{src} AS DOUBLE)) AS lo, max(CAST(u.{src} AS DOUBLE)) AS hi
           FROM utterances u JOIN st_{kw} {on.replace('USING (shard)', 'ON u.shard = st_' + kw + '.shard')}
           WHERE isfinite(u.{src}) AND (sd = 0 OR abs(CAST(u.{src} AS DOUBLE) - m) < {t} * sd)
           {gby.replace('shard', 'u.shard')}),
e_{kw} AS (SELECT {('st_' + kw + '.shard, ') if g else ''}
             [i * ((hi2 - lo2) / 7) + lo2 FOR i IN range(1, 7)] AS inner_edges,
             (SELECT labels FROM bin_specs WHERE spec_name = 'fit_default' AND measure = '{kw}') AS labels
           FROM (SELECT {('st_' + kw + '.shard, ') if g else ''}CASE WHEN sd = 0 THEN mn - 0.5 ELSE lo END AS lo2,
                        CASE WHEN sd = 0 THEN mn + 0.5 ELSE hi END AS hi2
                 FROM st_{kw} LEFT JOIN r_{kw} {on if g else 'ON true'}) AS st_{kw})""")
        cols.append(f"""CASE WHEN isfinite(u.{src}) AND e_{kw}.inner_edges[1] IS NOT NULL THEN e_{kw}.labels[
            len(list_filter(e_{kw}.inner_edges, lambda v: v < CAST(u.{src} AS DOUBLE))) + 1] END AS {kw}""")
        joins.append(f"LEFT JOIN e_{kw} " + ("ON u.shard = e_" + kw + ".shard" if g else "ON true"))
    pkey = "shard, speaker_id" if g else "speaker_id"
    ctes.append(f"""
prof AS (SELECT {pkey},
           avg(CASE WHEN isfinite(utterance_pitch_mean) THEN CAST(utterance_pitch_mean AS DOUBLE) END) AS pm,
           arg_min(gender, (shard, row_index)) FILTER (WHERE gender IS NOT NULL) AS pg
         FROM utterances WHERE speaker_id IS NOT NULL GROUP BY {pkey}),
known AS (SELECT * FROM prof WHERE pg IS NOT NULL AND pm IS NOT NULL),
pst AS (SELECT {gsel}pg, avg(pm) AS m, stddev_pop(pm) AS sd, min(pm) AS mn FROM known GROUP BY {gsel}pg),
pr AS (SELECT {('k.shard, ') if g else ''}k.pg, min(pm) AS lo, max(pm) AS hi FROM known k JOIN pst
         ON k.pg = pst.pg {('AND k.shard = pst.shard') if g else ''}
       WHERE sd = 0 OR abs(pm - m) < 2 * sd GROUP BY {('k.shard, ') if g else ''}k.pg),
pe AS (SELECT {('pst.shard, ') if g else ''}pst.pg,
         CASE WHEN sd = 0 THEN mn - 0.5 ELSE lo END AS lo2, CASE WHEN sd = 0 THEN mn + 0.5 ELSE hi END AS hi2
       FROM pst LEFT JOIN pr ON pst.pg = pr.pg {('AND pst.shard = pr.shard') if g else ''}),
plab AS (SELECT prof.{pkey.replace(', ', ', prof.')},
           CASE WHEN prof.pm IS NOT NULL AND pe.lo2 IS NOT NULL THEN
             (SELECT labels FROM bin_specs WHERE spec_name = 'fit_default' AND measure = 'pitch')[
               len(list_filter([i * ((pe.hi2 - pe.lo2) / 7) + pe.lo2 FOR i IN range(1, 7)],
                               lambda v: v < prof.pm)) + 1] END AS pitch
         FROM prof LEFT JOIN pe ON prof.pg = pe.pg {('AND prof.shard = pe.shard') if g else ''})""")
    pjoin = ("LEFT JOIN plab ON u.speaker_id = plab.speaker_id"
             + (" AND u.shard = plab.shard" if g else ""))
    rate_label = cols[0].replace(" AS speaking_rate", "")
    return ("WITH " + ",".join(c.strip() for c in ctes) + f"""
SELECT u.utt_id, u.dataset, u.split, u.shard, u.row_index, u.speaker_id, u.gender, u.accent, u.text,
  u.file_name, u.utterance_pitch_mean, u.utterance_pitch_std, u.snr, u.c50,
  {rate_label} AS speaking_rate,
  u.phonemes, u.speech_duration, u.stoi, u.si_sdr, u.pesq, u.annotated_at,
  u.speaking_rate AS speaking_rate_value, {cols[1]}, {cols[2]}, {cols[3]}, plab.pitch
FROM utterances u {' '.join(joins)} {pjoin}
""")


TAG_KEYWORDS_FITTED_SQL = _fitted_tagging_sql(per_shard=False)
TAG_KEYWORDS_PER_SHARD_SQL = _fitted_tagging_sql(per_shard=True)
