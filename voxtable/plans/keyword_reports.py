"""Reports on keyword distributions: how the corpus spreads over the tags.

Each job reads a corpus folder and returns a small DataFrame. The per-bin
counts are one conditional aggregation (partial-aggregated on every task) and
an ``explode`` of its single row, so every bin appears, empty ones included,
without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxtable.functions.binning import bin_index_literal
from voxtable.functions.measures import is_present, present_double
from voxtable.operators.binning import fit_bin_edges
from voxtable.operators.specs import read_bin_spec
from voxtable.sources.tables import Corpus


def cleaned_corpus(utterances: DataFrame, columns=("snr", "c50")) -> DataFrame:
    """Utterances whose listed measures are all present (neither null nor NaN)."""
    cond = None
    for c in columns:
        cond = is_present(c) if cond is None else cond & is_present(c)
    return utterances.where(cond)


def bin_counts(df: DataFrame, index: F.Column, labels: list[str]) -> DataFrame:
    """``(bin, label, n_rows)`` for every bin, zero counts included, in one pass."""
    agg = df.agg(*[F.count_if(index == i).alias(f"b{i}") for i in range(len(labels))])
    rows = F.array(*[F.struct(F.lit(i).alias("bin"), F.lit(lab).alias("label"),
                              F.col(f"b{i}").cast("bigint").alias("n_rows"))
                     for i, lab in enumerate(labels)])
    return agg.select(F.inline(rows))


def speaking_rate_keyword_counts(spark: SparkSession, base_dir: str, k: int = 7,
                                 tolerance: float = 4.0, spec_name: str = "fit_default") -> DataFrame:
    """How many cleaned utterances fall under each speaking-rate keyword.

    The cleaned corpus keeps rows with present ``snr`` and ``c50``. Edges are
    fitted on the whole cleaned corpus (clipped at ``tolerance`` population
    stds); every present rate is labelled, outliers included.
    """
    corpus = Corpus(spark, base_dir)
    cleaned = cleaned_corpus(corpus.utterances)
    labels = read_bin_spec(corpus.bin_specs, spec_name).labels("speaking_rate")
    fit = fit_bin_edges(cleaned, "speaking_rate", k=len(labels), t=tolerance)
    if fit.edges is None:
        index = F.lit(None).cast("int")
    else:
        index = bin_index_literal("speaking_rate", fit.edges)
    counts = bin_counts(cleaned, index, labels)
    return counts.select("bin", "label", "n_rows",
                         F.lit(fit.lo).cast("double").alias("lo"),
                         F.lit(fit.hi).cast("double").alias("hi"))


def annotation_drift_by_day(spark: SparkSession, base_dir: str, measures=("snr", "c50", "speaking_rate")) -> DataFrame:
    """Each day's mean measures beside the mean over the whole dataset, to spot a change of estimator or pipeline.

    Days are of ``annotated_at``; late rows count on their own day. Missing
    values are left out of a mean.
    """
    x = {m: present_double(m) for m in measures}
    days = (Corpus(spark, base_dir).utterances.groupBy("dataset", F.to_date("annotated_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.sum(x[m]).alias(f"{m}_sum") for m in measures], *[F.count(x[m]).alias(f"{m}_n") for m in measures]))
    # The corpus means come from the days' sums, so the utterances are read once.
    dataset = Window.partitionBy("dataset")
    means = []
    for m in measures:
        total, n = F.col(f"{m}_sum"), F.col(f"{m}_n")
        means += [F.try_divide(total, n).alias(f"{m}_mean"),
                  F.try_divide(F.sum(total).over(dataset), F.sum(n).over(dataset)).alias(f"{m}_corpus_mean")]
    return days.select("dataset", "day", "n_rows", *means)


SPEAKING_RATE_KEYWORD_COUNTS_SQL = """
WITH cleaned AS (
  SELECT CAST(speaking_rate AS DOUBLE) AS x FROM utterances
  WHERE isfinite(snr) AND isfinite(c50) AND isfinite(speaking_rate)),
st AS (SELECT avg(x) AS m, stddev_pop(x) AS sd FROM cleaned),
rng AS (SELECT min(x) AS lo, max(x) AS hi FROM cleaned, st WHERE abs(x - m) < 4 * sd),
inner_edges AS (SELECT lo, hi, [i * ((hi - lo) / 7) + lo FOR i IN range(1, 7)] AS e FROM rng),
labelled AS (SELECT len(list_filter(e, lambda v: v < x)) AS bin FROM cleaned, inner_edges),
labels AS (SELECT labels FROM bin_specs WHERE spec_name = 'fit_default' AND measure = 'speaking_rate')
SELECT CAST(b.i AS INTEGER) AS bin, labels.labels[b.i + 1] AS label,
       CAST((SELECT count(*) FROM labelled WHERE labelled.bin = b.i) AS BIGINT) AS n_rows,
       inner_edges.lo AS lo, inner_edges.hi AS hi
FROM range(0, 7) AS b(i), labels, inner_edges
ORDER BY bin
"""

ANNOTATION_DRIFT_BY_DAY_SQL = """
WITH u AS (SELECT dataset, CAST(annotated_at AS DATE) AS day,
             CASE WHEN isfinite(snr) THEN CAST(snr AS DOUBLE) END AS snr,
             CASE WHEN isfinite(c50) THEN CAST(c50 AS DOUBLE) END AS c50,
             CASE WHEN isfinite(speaking_rate) THEN CAST(speaking_rate AS DOUBLE) END AS rate FROM utterances),
a AS (SELECT dataset, avg(snr) AS snr, avg(c50) AS c50, avg(rate) AS rate FROM u GROUP BY dataset)
SELECT u.dataset, u.day, count(*) AS n_rows,
       avg(u.snr) AS snr_mean, any_value(a.snr) AS snr_corpus_mean,
       avg(u.c50) AS c50_mean, any_value(a.c50) AS c50_corpus_mean,
       avg(u.rate) AS speaking_rate_mean, any_value(a.rate) AS speaking_rate_corpus_mean
FROM u JOIN a ON u.dataset = a.dataset GROUP BY u.dataset, u.day
"""
