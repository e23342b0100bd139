"""Corpus reports: row counts, per-shard quality and value frequencies.

Reports are grouped aggregations (partial-aggregated per task) and, for
medians, rank selection over range-partitioned values, so a shard or value
holding a third of the corpus adds no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.functions.measures import is_missing
from voxtable.operators.ranks import lower_median


def shard_row_counts(df: DataFrame, shard_col: str = "shard",
                     shard_list: DataFrame | None = None) -> DataFrame:
    """Rows per shard; shards of ``shard_list`` (column ``shard``) without rows show 0."""
    counts = df.groupBy(shard_col).agg(F.count(F.lit(1)).alias("n_rows"))
    if shard_list is None:
        return counts
    return (shard_list.select(F.col("shard").alias(shard_col)).distinct()
            .join(counts, on=shard_col, how="left")
            .select(shard_col, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def shard_quality_summary(df: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Per shard: rows, distinct speakers, missing SNR and C50, zero durations and the lower median SNR."""
    counts = (df.select(shard_col, "speaker_id", is_missing("snr").alias("ms"),
                        is_missing("c50").alias("mc"), (F.col("speech_duration") == 0).alias("z"))
              .groupBy(shard_col).agg(
                  F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct("speaker_id").alias("n_speakers"),
                  F.count_if("ms").alias("n_missing_snr"),
                  F.count_if("mc").alias("n_missing_c50"),
                  F.count_if(F.coalesce("z", F.lit(False))).alias("n_zero_duration")))
    # The median is found by rank, so a large shard is not held in one task.
    median = lower_median(df, "snr", [shard_col])
    return (counts.join(median, on=shard_col, how="left")
            .select(shard_col, "n_rows", "n_speakers", "n_missing_snr", "n_missing_c50", "n_zero_duration",
                    F.col("median").cast("float").alias("median_snr")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(value, n_rows, n_distinct)`` for non-null values, most frequent first.

    ``n_distinct`` counts distinct values with null as one value. Values are
    compared exactly (case, spaces and Unicode form matter).
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    n_distinct = counts.count()
    return (counts.where(F.col("value").isNotNull())
            .select(F.col("value").cast("string").alias("value"), "n_rows",
                    F.lit(n_distinct).cast("bigint").alias("n_distinct"))
            .orderBy(F.desc("n_rows"), F.asc("value")))
