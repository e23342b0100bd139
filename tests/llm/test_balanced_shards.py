"""Balanced shards on made-up documents: order, gaps and sizes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from voxtable.llm.balanced_shards import balanced_shards, write_shards
from voxtable.session import scratch_path


def test_shards_are_contiguous_and_of_equal_size(spark):
    rng = random.Random(1)
    sizes = {i: rng.choice([None, -3, 0, 1, 10, 400]) for i in range(2000)}
    rows = spark.createDataFrame([(i, s, "mine") for i, s in sizes.items()], "doc_id long, size long, shard string").repartition(5)
    found = sorted(balanced_shards(rows, 7).collect())
    assert [r["doc_id"] for r in found] == list(range(2000))
    shards = [r["shard"] for r in found]
    assert shards == sorted(shards) and set(shards) == set(range(7))
    total = sum(max(s or 0, 0) for s in sizes.values())
    for shard in range(7):
        own = [r for r in found if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(max(r["size"] or 0, 0) for r in own) - total / 7) <= 400


def test_copies_of_one_row_are_dealt_to_all_shards(spark):
    rows = spark.createDataFrame([(None, 5)] * 80, "doc_id long, size long")
    assert {r["count"] for r in balanced_shards(rows, 8).groupBy("shard").count().collect()} == {10}


def test_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, size long")
    assert balanced_shards(empty, 8).collect() == []
    assert balanced_shards(spark.createDataFrame([(1, 0)], empty.schema), 8).count() == 1


def test_written_shards_hold_whole_texts(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else "é" * i) for i in range(100)], "doc_id long, text string")
    path = scratch_path(spark, "test-shards")
    write_shards(docs, path, 4)
    back = spark.read.parquet(path)
    assert back.select("doc_id", "text").exceptAll(docs).isEmpty() and back.count() == 100
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    sizes = [r["size"] for r in back.groupBy("shard").agg(F.sum(size).alias("size")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 400
