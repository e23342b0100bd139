"""Edge cases of fitting and applying bins, on small frames built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from voxtable.functions.binning import bin_index_literal
from voxtable.operators.binning import fit_bin_edges, fit_group_edges, fit_many, MeasureFit, sigma_clip
from voxtable.operators.distributions import histogram_table, quantile_labels
from voxtable.operators.speakers import speaker_profile
from voxtable.operators.specs import read_bin_spec

EDGES = [10, 35, 45, 55, 59, 60]


def values(spark, xs, col="x"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in xs], f"{col} double")


def test_value_on_edge_takes_lower_bin_and_out_of_range_clamps(spark):
    df = values(spark, [5, 10, 35, 35.01, 59, 60, 99])
    got = [r[0] for r in df.select(bin_index_literal("x", EDGES)).collect()]
    assert got == [0, 0, 0, 1, 3, 4, 4]


def test_nan_and_null_give_no_bin_unless_nan_goes_last(spark):
    df = values(spark, [float("nan"), None])
    assert [r[0] for r in df.select(bin_index_literal("x", EDGES)).collect()] == [None, None]
    assert [r[0] for r in df.select(bin_index_literal("x", EDGES, on_nan="last")).collect()] == [4, None]


def test_sigma_clip_bound_is_strict(spark):
    assert sigma_clip(values(spark, [-1, 1]), "x", t=1).count() == 0
    assert sigma_clip(values(spark, [-1, 1]), "x", t=None).count() == 2


def test_sigma_clip_per_group_treats_null_as_a_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, 5.0), (None, 5.0)], "g string, x double")
    assert sigma_clip(df, "x", t=1, group="g").count() == 4


def test_constant_values_fit_edges_around_the_value(spark):
    fit = fit_bin_edges(values(spark, [3, 3]), "x", k=2, t=4)
    assert fit.edges == [2.5, 3.0, 3.5]


def test_no_values_give_null_edges(spark):
    fit = fit_bin_edges(values(spark, [None, float("nan")]), "x", k=7)
    assert fit.edges is None


def test_lower_bound_zero_is_honoured_and_above_max_fails(spark):
    df = values(spark, [1, 2, 3, 4])
    assert fit_bin_edges(df, "x", k=2, t=None, lower_bound=0).edges[0] == 0.0
    with pytest.raises(ValueError):
        fit_bin_edges(df, "x", k=2, t=None, lower_bound=10)


def test_fit_matches_numpy_brute_force(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    xs = list(rng.lognormal(2.0, 0.8, 500)) + [float("nan"), None, 400.0]
    fit = fit_bin_edges(values(spark, xs), "x", k=7, t=4)
    arr = np.array([v for v in xs if v is not None and not math.isnan(v)])
    kept = arr[np.abs(arr - arr.mean()) < 4 * arr.std()]
    lo, hi = kept.min(), kept.max()
    expected = [i * ((hi - lo) / 7) + lo for i in range(7)] + [hi]
    assert fit.edges == pytest.approx(expected, rel=1e-12)
    many = fit_many(values(spark, xs), [MeasureFit("x", 7, 4)])
    assert many["x"].edges == pytest.approx(expected, rel=1e-12)


def test_group_fit_drops_nothing_for_a_single_value_group(spark):
    df = spark.createDataFrame([("m", 100.0), ("f", 200.0), ("f", 220.0)], "g string, x double")
    edges = {r["g"]: r["edges"] for r in fit_group_edges(df, "x", "g", k=2, t=2).collect()}
    assert edges["m"] == [99.5, 100.0, 100.5]
    assert edges["f"] == [200.0, 210.0, 220.0]


def test_histogram_last_bucket_is_closed(spark):
    df = values(spark, [0, 1, 2, 3, 4])
    rows = histogram_table(df, "x", t=None, buckets=2).where(F.col("stage") == "raw").orderBy("bucket").collect()
    assert [r["n"] for r in rows] == [2, 3]


def test_speaker_profile_takes_first_known_gender_and_skips_nan(spark):
    df = spark.createDataFrame([(1, None, float("nan"), "a", 0), (1, "male", 2.0, "a", 1)],
                               "speaker_id long, gender string, utterance_pitch_mean double, shard string, row_index long")
    r = speaker_profile(df).collect()[0]
    assert (r["gender"], r["pitch_mean"], r["n_rows"]) == ("male", 2.0, 2)


@pytest.mark.parametrize("xs,expected", [
    ([1, 2, 3, 4, 5, 6, 7, 8], [0, 0, 1, 2, 3, 4, 5, 6]),
    ([0, 0, 0, 0, 1, 2, 7], [0, 0, 0, 0, 0, 1, 6]),
    ([2, 2, 2], [0, 0, 0]),
])
def test_quantile_labels_examples(spark, xs, expected):
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(xs)], "shard string, i int, speaking_rate double")
    got = [r["bin"] for r in quantile_labels(df).orderBy("i").collect()]
    assert got == expected


def test_quantile_labels_depend_only_on_the_own_shard(spark):
    rows = [("a", i, float(i)) for i in range(8)] + [("b", i, float(100 + i)) for i in range(3)]
    df = spark.createDataFrame(rows, "shard string, i int, speaking_rate double")
    alone = quantile_labels(df.where("shard = 'a'")).orderBy("i").collect()
    mixed = quantile_labels(df).where("shard = 'a'").orderBy("i").collect()
    assert [r["bin"] for r in alone] == [r["bin"] for r in mixed]


def test_broken_spec_is_rejected(spark, sf001):
    from voxtable.sources.tables import Corpus
    with pytest.raises(ValueError, match="broken"):
        read_bin_spec(Corpus(spark, sf001).bin_specs, "broken")


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    import numpy as np
    from voxtable.operators.ranks import exact_quantiles, lower_median
    rng = np.random.default_rng(3)
    hot = np.round(rng.gamma(2.0, 3.0, 4000), 2)   # many ties
    rows = [("hot", float(v)) for v in hot] + [("a", 1.0), ("a", 5.0), ("b", 2.0)]
    rows += [("a", float("nan")), ("b", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    probs = [i / 7 for i in range(8)]
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "x", ["g"], probs).collect()}
    assert got["hot"] == pytest.approx(list(np.quantile(hot, probs)), rel=1e-12)
    assert got["a"] == pytest.approx(list(np.quantile([1.0, 5.0], probs)))
    assert got["b"] == [2.0] * 8
    med = {r["g"]: r["median"] for r in lower_median(df, "x", ["g"]).collect()}
    assert med["hot"] == float(np.sort(hot)[int(np.ceil(len(hot) / 2)) - 1]) and med["a"] == 1.0
