"""Merging batches into a keyed table: buckets, ties, repeats and stopped merges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from voxtable.operators.curate import latest_per_key
from voxtable.session import folder_names, scratch_path
from voxtable.sources.keyed_table import KeyedTable

SCHEMA = "utt_id string, annotated_at long, shard string, row_index long, snr double"


def batch(seed: int, n: int, ids: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice([None, *(f"u{i}" for i in range(ids))]), rng.choice([None, 1, 2, 3]), rng.choice("ab"), 1, rng.choice([None, 1.0, float("nan")])) for _ in range(n)]


def expected(rows: list[tuple]) -> list[str]:
    rank = lambda v: (v is not None, v != v, v if v == v and v is not None else 0)
    best = {}
    for row in rows:
        key = (rank(row[1]), row[2], row[3], rank(row[4]))
        best[row[0]] = max(best.get(row[0], (key, row)), (key, row), key=lambda x: x[0])
    return sorted(str(row) for _, row in best.values())


def test_batches_in_any_order_give_the_same_table(spark):
    batches = [batch(1, 300, 120), batch(2, 40, 200), batch(3, 5, 10)]
    want = expected([r for b in batches for r in b])
    for order in ([0, 1, 2, 2], [2, 1, 0]):
        table = KeyedTable(spark, scratch_path(spark, "keyed"), buckets=16)
        for i in order:
            table.merge(spark.createDataFrame(batches[i], SCHEMA))
        assert sorted(str(tuple(r)) for r in table.read().select("utt_id", "annotated_at", "shard", "row_index", "snr").collect()) == want


def test_a_small_batch_rewrites_few_buckets(spark):
    table = KeyedTable(spark, scratch_path(spark, "keyed"), buckets=32)
    table.merge(spark.createDataFrame([(f"u{i}", 1, "a", i, 1.0) for i in range(2000)], SCHEMA))
    before = table.folders()
    touched = table.merge(spark.createDataFrame([("u1", 2, "a", 1, 5.0), ("u1", 2, "a", 1, 5.0), ("new", 1, "a", 1, 1.0)], SCHEMA))
    after = table.folders()
    assert len(touched) <= 2 and {b for b in after if after[b] != before[b]} == set(touched)
    assert table.read().count() == 2001 and table.read().where("utt_id = 'u1'").first()["snr"] == 5.0
    assert KeyedTable(spark, table.path, buckets=3).folders() == after


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, monkeypatch):
    table = KeyedTable(spark, scratch_path(spark, "keyed"), buckets=4)
    table.merge(spark.createDataFrame([("a", 1, "s", 1, 1.0)], SCHEMA))
    create = type(spark).createDataFrame
    late = spark.createDataFrame([("a", 2, "s", 1, 2.0)], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(late)
    assert type(spark).createDataFrame is create
    assert table.read().first()["snr"] == 1.0 and len(folder_names(spark, f"{table.path}/versions")) == 1
    table.merge(late)
    assert table.read().first()["snr"] == 2.0


def test_rows_with_keys_of_their_own_are_neither_moved_nor_sorted(spark, sf001):
    u = spark.read.parquet(f"{sf001}/utterances.parquet")
    latest = latest_per_key(u)
    once = latest._jdf.queryExecution().sparkPlan().toString().split("SortAggregate")[0]
    assert "BroadcastHashJoin" in once and "Exchange" not in once and "Sort" not in once
    assert latest.count() == u.select(F.count_distinct("utt_id")).first()[0]


def test_an_empty_table_has_nothing_to_read(spark):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, scratch_path(spark, "keyed")).read()
