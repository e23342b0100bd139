"""Report operators on small frames built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from voxtable.operators.distributions import histogram_table
from voxtable.operators.reports import shard_quality_summary, value_counts


def test_value_counts_order_and_null_as_one_distinct_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("A",), ("a",)], "accent string")
    rows = [tuple(r) for r in value_counts(df, "accent").collect()]
    assert rows == [("a", 2, 4), ("b", 2, 4), ("A", 1, 4)]


def test_pitch_histograms_are_per_gender_with_a_null_group(spark):
    df = spark.createDataFrame([("male", 100.0), ("male", 120.0), ("female", 200.0), (None, 150.0)],
                               "gender string, utterance_pitch_mean double")
    h = histogram_table(df, "utterance_pitch_mean", t=None, buckets=4, group_col="gender")
    totals = {r["group"]: r["n"] for r in h.where(F.col("stage") == "raw").groupBy("group")
              .agg(F.sum("n").alias("n")).collect()}
    assert totals == {"male": 2, "female": 1, None: 1}
    assert h.count() == 3 * 2 * 4


def test_shard_summary_counts_missing_and_zero_durations(spark):
    rows = [("s", 1, 10.0, 5.0, 1.0), ("s", 1, float("nan"), None, 0.0), ("s", 2, 30.0, 5.0, 2.0),
            ("t", None, None, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "shard string, speaker_id long, snr float, c50 float, speech_duration float")
    got = {r["shard"]: tuple(r)[1:] for r in shard_quality_summary(df).collect()}
    assert got["s"] == (3, 2, 1, 1, 1, 10.0)
    assert got["t"] == (1, 0, 1, 0, 1, None)
