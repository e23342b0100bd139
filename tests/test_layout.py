"""Writers and Python work keep the layout of shard files, and never move audio."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from voxtable.operators import layout
from voxtable.session import scratch_path
from voxtable.sources import shards
from voxtable.sources.tables import Corpus


def plan(df) -> str:
    with redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def shard_files(spark, sf001):
    """Utterances stored as one file for each of twelve shards."""
    path = scratch_path(spark, "test-shard-files")
    u = Corpus(spark, sf001).utterances
    few = [r[0] for r in u.select("shard").distinct().orderBy("shard").limit(12).collect()]
    u.where(F.col("shard").isin(few)).withColumn("file", F.col("shard")).coalesce(1).write.partitionBy("file").parquet(path)
    return spark.read.schema(u.schema).option("recursiveFileLookup", "true").parquet(path)


def test_shard_files_are_written_without_an_exchange(spark, shard_files):
    kept = shard_files.where(F.col("snr") > 0).withColumn("noisy", F.col("snr") < 40)
    assert "Exchange" not in plan(layout.gathered(kept, ["shard"]))
    path = scratch_path(spark, "test-shards")
    shards.write_parquet_shards(kept, path)
    back = shards.read_parquet_shards(spark, path, kept.schema)
    assert back.exceptAll(kept).isEmpty() and back.count() == kept.count()


def test_scattered_rows_are_rebalanced(spark, shard_files):
    path = scratch_path(spark, "test-scattered")
    shard_files.repartition(40).write.parquet(path)
    assert "REBALANCE" in plan(layout.gathered(spark.read.parquet(path), ["shard"]))


def test_audio_never_crosses_a_shuffle(spark, sf001):
    clips = Corpus(spark, sf001).recordings
    assert "Exchange" not in plan(layout.gathered(clips, ["shard"])) + plan(layout.spread(clips))


def test_large_files_fill_many_tasks(spark, sf001):
    u = Corpus(spark, sf001).utterances
    assert layout.scan_tasks(u) == 1 and "Exchange" in plan(layout.spread(u))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        assert layout.scan_tasks(u) > 8 and "Exchange" not in plan(layout.spread(u))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
