"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from voxtable.plans import stream_jobs
from voxtable.streaming import jobs

SCHEMA = "utt_id string, dataset string, speaker_id long, annotated_at timestamp_ntz"


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_daily_counts_update_with_late_rows_and_restart(spark):
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="ckpt-", dir="/tmp")
    schema = spark.createDataFrame([], SCHEMA).schema
    write_batch(spark, src, "b1", [("a", "d", 1, datetime(2026, 3, 5, 10)), ("b", "d", 2, datetime(2026, 3, 5, 11))])
    jobs.run_daily_counts(spark, src + "/*", schema, out, ckpt)
    # A later file with a row three days late and a repeat of an earlier row.
    write_batch(spark, src, "b2", [("c", "d", 1, datetime(2026, 3, 2, 9)), ("a", "d", 1, datetime(2026, 3, 5, 10))])
    jobs.run_daily_counts(spark, src + "/*", schema, out, ckpt)
    jobs.run_daily_counts(spark, src + "/*", schema, out, ckpt)
    got = {(str(r["day"]), r["n_rows"], r["n_speakers"]) for r in jobs.daily_counts(spark, out).collect()}
    assert got == {("2026-03-05", 3, 2), ("2026-03-02", 1, 1)}


def test_jobs_read_folders_and_resume(spark, sf001, tmp_path):
    """Tables stored as folders; a second call with the same output adds the rows of new files only."""
    base, tables = str(tmp_path / "corpus"), {}
    for name in ("utterances", "generations", "bin_specs"):
        tables[name] = spark.read.parquet(f"{sf001}/{name}.parquet")
        tables[name].repartition(3).write.parquet(f"{base}/{name}.parquet")
    for job, table in ((stream_jobs.stream_tag_arriving_annotations, "utterances"),
                       (stream_jobs.stream_daily_annotation_counts, "utterances"),
                       (stream_jobs.stream_collect_generations, "generations")):
        output = str(tmp_path / job.__name__)
        size = lambda df: df.count() if "n_rows" not in df.columns else sum(r["n_rows"] for r in df.collect())
        first = size(job(spark, base, output=output))
        assert first > 0
        assert size(job(spark, base, output=output)) == first
        more = tables[table].limit(5)
        more.write.mode("append").parquet(f"{base}/{table}.parquet")
        assert size(job(spark, base, output=output)) == first + (5 if table == "utterances" else 0)
