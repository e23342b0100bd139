"""Shard and split writes, shard scans, and streaming restarts, on small tables built here."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voxtable.operators.specs import BinEntry, BinSpec, read_bin_spec, save_bin_spec, spec_to_frame
from voxtable.plans import curation_jobs
from voxtable.sources import arrow_shards, intake, shards
from voxtable.streaming import jobs

ROWS = "utt_id string, dataset string, split string, shard string, row_index long, x double"


def folder(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_rewriting_some_shards_keeps_the_others(spark):
    out = folder("shards-") + "/t"
    first = spark.createDataFrame([("a", "d", "s", "A B.parquet", 0, 1.0), ("b", "d", "s", "c+d.parquet", 0, 2.0)], ROWS)
    shards.write_parquet_shards(first, out)
    again = spark.createDataFrame([("a2", "d", "s", "A B.parquet", 0, 9.0)], ROWS)
    with pytest.raises(Exception):
        shards.write_parquet_shards(again, out)
    shards.write_parquet_shards(again, out, replace=True)
    got = sorted(tuple(r) for r in shards.read_parquet_shards(spark, out, first.schema).collect())
    assert got == [("a2", "d", "s", "A B.parquet", 0, 9.0), ("b", "d", "s", "c+d.parquet", 0, 2.0)]
    scanned = shards.scan_parquet_shards(spark, out)
    assert sorted(r["shard"] for r in scanned.collect()) == ["A B.parquet", "c+d.parquet"]


def test_scan_takes_shard_names_from_files_and_fails_on_none(spark):
    base = folder("files-")
    spark.createDataFrame([(1,), (2,)], "v long").coalesce(1).write.parquet(base + "/in")
    files = [f for f in os.listdir(base + "/in") if f.endswith(".parquet")]
    df = shards.scan_parquet_shards(spark, base + "/in", pattern="*.parquet")
    rows = df.collect()
    assert {r["shard"] for r in rows} == set(files) and sorted(r["row_index"] for r in rows) == [0, 1]
    with pytest.raises(FileNotFoundError):
        shards.scan_parquet_shards(spark, base + "/in", pattern="*.nothing").collect()


def test_rewriting_a_split_keeps_the_others(spark):
    out = folder("splits-") + "/t"
    df = spark.createDataFrame([("a", "d", "train", "s", 0, 1.0), ("b", "d", "dev", "s", 1, 2.0)], ROWS)
    shards.write_dataset_splits(df, out)
    shards.write_dataset_splits(spark.createDataFrame([("c", "d", "train", "s", 2, 3.0)], ROWS), out, replace=True)
    got = sorted(r["utt_id"] for r in shards.read_dataset_splits(spark, out, df.schema).collect())
    assert got == ["b", "c"]
    with pytest.raises(ValueError, match="no split"):
        shards.select_splits(df, "d", "train+test")


def test_fitted_spec_round_trips(spark):
    entries = [BinEntry("noise", None, "snr", [0.0, 1.0, 2.0], ["lo", "hi"]),
               BinEntry("pitch", "male", "utterance_pitch_mean", [1.0, 2.0, 3.0], ["a", "b"])]
    path = folder("spec-") + "/spec"
    save_bin_spec(spec_to_frame(spark, "fitted", entries), path)
    back = read_bin_spec(spark.read.parquet(path), "fitted")
    assert back.get("noise").edges == [0.0, 1.0, 2.0] and back.get("pitch", "male").labels == ["a", "b"]


SPEC = BinSpec("s", [BinEntry("speaking_rate", None, "speaking_rate", [0.0, 10.0, 20.0], ["slow", "fast"]),
                     BinEntry("noise", None, "snr", [0.0, 10.0, 20.0], ["noisy", "clean"]),
                     BinEntry("reverberation", None, "c50", [0.0, 10.0, 20.0], ["far", "near"]),
                     BinEntry("speech_monotony", None, "utterance_pitch_std", [0.0, 10.0, 20.0], ["flat", "lively"])])
UTT = "utt_id string, speaking_rate float, snr float, c50 float, utterance_pitch_std float"


def test_tag_stream_restart_neither_loses_nor_repeats(spark):
    src, out, ckpt = folder("src-"), folder("out-") + "/t", folder("ckpt-")
    schema = spark.createDataFrame([], UTT).schema
    spark.createDataFrame([("a", 5.0, 15.0, 5.0, 1.0)], UTT).write.parquet(src + "/b1")
    jobs.run_tagging(spark, src + "/*", schema, SPEC, out, ckpt)
    spark.createDataFrame([("b", 15.0, float("nan"), None, 12.0)], UTT).write.parquet(src + "/b2")
    jobs.run_tagging(spark, src + "/*", schema, SPEC, out, ckpt)
    jobs.run_tagging(spark, src + "/*", schema, SPEC, out, ckpt)
    got = sorted((r["utt_id"], r["speaking_rate"], r["noise"], r["reverberation"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", "slow", "clean", "far"), ("b", "fast", None, None)]


def test_generation_stream_keeps_the_latest_description(spark):
    src, out, ckpt = folder("gsrc-"), folder("gout-") + "/t", folder("gckpt-")
    gen = "utt_id string, settings_hash string, model string, text_description string, finished_at timestamp_ntz"
    schema = spark.createDataFrame([], gen).schema
    spark.createDataFrame([("u", "s", "m", "first", datetime(2026, 3, 1))], gen).write.parquet(src + "/b1")
    jobs.run_collect_generations(spark, src + "/*", schema, out, ckpt)
    spark.createDataFrame([("u", "s", "m", " ", datetime(2026, 3, 5)), ("u", "s", "m2", "second", datetime(2026, 3, 2))],
                          gen).write.parquet(src + "/b2")
    jobs.run_collect_generations(spark, src + "/*", schema, out, ckpt)
    rows = jobs.current_generations(spark, out).collect()
    assert [(r["model"], r["text_description"]) for r in rows] == [("m2", "second")]


def test_broken_shard_files_are_reported_and_skipped(spark):
    base = folder("broken-")
    spark.createDataFrame([(1,), (2,)], "v long").coalesce(1).write.parquet(base + "/in")
    with open(base + "/in/part-broken.parquet", "wb") as f:
        f.write(b"PAR1 this is not a parquet file")  # a made-up corrupt file for the test
    report = {r["shard"]: r for r in intake.inspect_files(spark, base + "/in").collect()}
    assert report["part-broken.parquet"]["error"] is not None
    assert sum(r["n_rows"] or 0 for r in report.values()) == 2
    whole = [f for f in os.listdir(base + "/in") if f.endswith(".parquet") and f != "part-broken.parquet"]
    with open(f"{base}/in/{whole[0]}", "rb") as f, open(base + "/in/part-cut.parquet", "wb") as cut:
        cut.write(f.read()[:-30])
    accepted = intake.accept_shards(spark, base + "/in", base + "/out", ["v"])
    assert {r["shard"]: r["status"] for r in accepted.collect()} == {"part-broken.parquet": "unreadable", "part-cut.parquet": "unreadable", whole[0]: "accepted"}
    rows = spark.read.option("recursiveFileLookup", "true").parquet(base + "/out/corpus")
    assert sorted((r["v"], r["shard"], r["row_index"]) for r in rows.collect()) == [(1, whole[0], 0), (2, whole[0], 1)]
    with pytest.raises(FileNotFoundError):
        intake.inspect_files(spark, base + "/in", pattern="*.nothing")


def test_a_pattern_without_shards_is_an_error_and_broken_files_can_be_skipped(spark, sf001):
    assert curation_jobs.scan_parquet_shards(spark, sf001, "*_voice_*", skip_unreadable=True).count() > 0
    with pytest.raises(FileNotFoundError):
        curation_jobs.scan_parquet_shards(spark, sf001, "nothing-*")


@pytest.mark.parametrize("open_writer", [pa.ipc.new_stream, pa.ipc.new_file])
def test_one_arrow_file_is_read_by_several_tasks(spark, open_writer):
    base = folder("arrow-")
    table = pa.table({"n": list(range(5000)), "text": [None if i % 7 == 0 else f"é{i}" * (i % 5) for i in range(5000)]})
    with pa.OSFile(base + "/some name.arrow", "wb") as sink, open_writer(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=100)
    rows = arrow_shards.read_arrow_shards(spark, base, stretch_bytes=10_000)
    found = rows.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["n"], r["text"], r["arrow_stem"]) for r in found) == [(n, t, "some name") for n, t in zip(*table.to_pydict().values())]
    assert len({r["task"] for r in found}) > 4


def test_fitted_tagging_spec_reads_back_and_relabels_the_same(spark):
    from voxtable.operators import tagging
    from voxtable.sources.tables import Corpus
    from tests.conftest import data_dir
    from tests.helpers import as_multiset
    corpus = Corpus(spark, data_dir("sf0.001"))
    labels = read_bin_spec(corpus.bin_specs, "fit_default")
    tagged, entries = tagging.tag_fitted(corpus.utterances, labels)
    path = folder("fitted-") + "/spec"
    save_bin_spec(spec_to_frame(spark, "fitted", entries), path)
    stored = read_bin_spec(spark.read.parquet(path), "fitted")
    again = tagging.tag_stored(corpus.utterances, stored,
                               keywords=("speaking_rate", "noise", "reverberation", "speech_monotony", "pitch"))
    assert as_multiset(tuple(r) for r in tagged.collect()) == as_multiset(tuple(r) for r in again.collect())


def test_shard_counts_show_listed_empty_shards(spark):
    from voxtable.operators.reports import shard_row_counts
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "shard string")
    files = spark.createDataFrame([("a",), ("b",), ("c",)], "shard string")
    got = sorted(tuple(r) for r in shard_row_counts(rows, shard_list=files).collect())
    assert got == [("a", 2), ("b", 1), ("c", 0)]
