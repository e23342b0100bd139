"""Property tests: bin rules against NumPy, and results independent of partitioning."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tests.helpers import as_multiset
from voxtable.functions.binning import bin_index_literal
from voxtable.operators import tagging
from voxtable.operators.binning import fit_bin_edges
from voxtable.operators.specs import read_bin_spec
from voxtable.sources.tables import Corpus

finite = st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=st.lists(finite, min_size=2, max_size=8, unique=True), xs=st.lists(finite, min_size=1, max_size=30))
def test_bin_index_matches_the_rule(spark, edges, xs):
    edges = sorted(edges)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(bin_index_literal("x", edges)).collect()]
    k = len(edges) - 1
    expected = [min(max(sum(1 for e in edges if e < x) - 1, 0), k - 1) for x in xs]
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(finite, min_size=1, max_size=40), t=st.sampled_from([None, 1.0, 2.0, 4.0]))
def test_fit_matches_numpy(spark, xs, t):
    arr = np.array(xs, dtype=float)
    mean, std = arr.mean(), arr.std()
    # Where a value lies on the clipping bound, the last bit of the mean decides; the next test has exact numbers.
    assume(t is None or std == 0 or not np.isclose(np.abs(arr - mean), t * std, rtol=1e-9, atol=0).any())
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    fit = fit_bin_edges(df, "x", k=5, t=t)
    if arr.min() == arr.max():
        v = arr.min()
        expected = [i * (1.0 / 5) + (v - 0.5) for i in range(5)] + [v + 0.5]
    else:
        kept = arr if t is None else arr[np.abs(arr - mean) < t * std]
        if len(kept) == 0:
            assert fit.edges is None
            return
        lo, hi = kept.min(), kept.max()
        expected = [i * ((hi - lo) / 5) + lo for i in range(5)] + [hi]
    assert fit.edges is not None
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(fit.edges, expected))


def test_values_on_the_clipping_bound_are_left_out(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    assert fit_bin_edges(df, "x", k=5, t=1.0).edges is None
    assert fit_bin_edges(df, "x", k=1, t=1.5).edges == [1.0, 3.0]


def test_tagging_does_not_depend_on_partitioning(spark):
    corpus = Corpus(spark, data_dir("sf0.001"))
    spec = read_bin_spec(corpus.bin_specs, "preset_a")
    one = tagging.tag_stored(corpus.utterances.coalesce(1), spec).collect()
    many = tagging.tag_stored(corpus.utterances.repartition(7), spec).collect()
    assert as_multiset(tuple(r) for r in one) == as_multiset(tuple(r) for r in many)
    fitted_one, _ = tagging.tag_per_shard(corpus.utterances.coalesce(1), read_bin_spec(corpus.bin_specs, "fit_default"))
    fitted_many, _ = tagging.tag_per_shard(corpus.utterances.repartition(5), read_bin_spec(corpus.bin_specs, "fit_default"))
    assert as_multiset(tuple(r) for r in fitted_one.collect()) == as_multiset(tuple(r) for r in fitted_many.collect())
