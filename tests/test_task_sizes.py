"""How much one task holds: Arrow batches of clips, shards read together, and scans before a write by shard."""

from __future__ import annotations

import pyarrow as pa

from voxtable.operators import audio
from voxtable.sources.arrow_shards import read_arrow_shards
from voxtable.sources.shards import SCAN_BYTES, small_scans

SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def check_batches(spark, job):
    before = spark.conf.get(SIZE)
    spark.conf.set(SIZE, 1 << 30)
    try:
        clips = spark.createDataFrame([("a", (None, "a.wav"))], "utt_id string, audio struct<bytes: binary, path: string>")
        assert job(clips).count() == 1
        assert int(spark.conf.get(SIZE)) == audio.BATCH_BYTES
    finally:
        spark.conf.set(SIZE, before)


def test_resampling_takes_clips_in_small_batches(spark):
    check_batches(spark, audio.resample_audio)


def test_separation_takes_clips_in_small_batches(spark):
    check_batches(spark, audio.separate_vocals)


def test_many_small_arrow_shards_are_read_by_few_tasks(spark, tmp_path):
    table = pa.table({"x": [1, 2, 3]})
    for i in range(40):
        with pa.ipc.new_stream(str(tmp_path / f"s{i}.arrow"), table.schema) as out:
            out.write_table(table)
    rows = read_arrow_shards(spark, str(tmp_path))
    assert rows.count() == 120 and rows.select("arrow_stem").distinct().count() == 40
    assert rows.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism


def test_scans_are_small_while_shards_are_written(spark):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    with small_scans(spark):
        assert int(spark.conf.get(size)) <= SCAN_BYTES
    assert spark.conf.get(size) == before
