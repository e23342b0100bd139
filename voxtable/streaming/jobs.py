"""Structured Streaming jobs over annotations and generations as they arrive.

Each job reads a folder of Parquet files as a stream (new shard files become
new micro-batches), keeps its progress in a checkpoint under the shared
checkpoint folder, and writes idempotently, so a restart after a stop neither
loses nor repeats a row:

* tagging is stateless and appends to a file sink (exactly-once by the sink's
  commit log);
* counting writes each micro-batch's partial counts into a partition named by
  the batch id (rewritten whole on replay), and the current counts are an
  aggregation over the partials, so late rows update their own day;
* collecting generations writes each batch's best row per key into its batch
  partition, and then merges the new batches into a keyed table, whose
  versions are named by the last batch they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.functions.binning import bin_index_literal, label_at
from voxtable.functions.text import strip_ws
from voxtable.operators.specs import BinSpec
from voxtable.operators.tagging import RATE_VALUE_COL
from voxtable.session import folder_names, path_exists, unique_name


def read_stream(spark: SparkSession, path: str, schema: T.StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under the folder ``path`` (names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def tag_stream(stream: DataFrame, spec: BinSpec,
               keywords=("noise", "reverberation", "speech_monotony")) -> DataFrame:
    """Stored-edge tags on each arriving row: rate label (number kept), noise, reverberation, monotony."""
    rate = spec.get("speaking_rate")
    cols = []
    for c in stream.columns:
        if c == "speaking_rate":
            cols.append(label_at(bin_index_literal(rate.source_column, rate.edges), rate.labels).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.col("speaking_rate").alias(RATE_VALUE_COL))
    for kw in keywords:
        e = spec.get(kw)
        cols.append(label_at(bin_index_literal(e.source_column, e.edges), e.labels).alias(kw))
    return stream.select(*cols)


def run_tagging(spark: SparkSession, source: str, schema: T.StructType, spec: BinSpec,
                output: str, checkpoint: str, pattern: str | None = None) -> None:
    """Tag everything available under ``source`` and append it to ``output``; resumable."""
    q = (tag_stream(read_stream(spark, source, schema, pattern), spec).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).option("path", output)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("batch_id", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_daily_counts(spark: SparkSession, source: str, schema: T.StructType, output: str,
                     checkpoint: str, pattern: str | None = None) -> None:
    """Per micro-batch: rows per (day, dataset) and the distinct speakers seen, written by batch id."""
    def per_batch(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(F.to_date("annotated_at").alias("day"), "dataset", "speaker_id")
        _write_epoch(rows.groupBy("day", "dataset").agg(F.count(F.lit(1)).alias("n_rows")),
                     f"{output}/rows", epoch)
        _write_epoch(rows.where(F.col("speaker_id").isNotNull()).select("day", "dataset", "speaker_id").distinct(),
                     f"{output}/speakers", epoch)

    q = (read_stream(spark, source, schema, pattern).writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(day, dataset, n_rows, n_speakers)`` from the per-batch partials."""
    rows = (spark.read.parquet(f"{output}/rows").groupBy("day", "dataset")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows")))
    speakers = (spark.read.parquet(f"{output}/speakers").select("day", "dataset", "speaker_id").distinct()
                .groupBy("day", "dataset").agg(F.count(F.lit(1)).alias("n_speakers")))
    return (rows.join(speakers, on=["day", "dataset"], how="left")
            .select("day", "dataset", "n_rows", F.coalesce("n_speakers", F.lit(0)).cast("bigint").alias("n_speakers")))


def _best(df: DataFrame) -> DataFrame:
    ok = df.where(F.col("text_description").isNotNull() & (strip_ws("text_description") != ""))
    best = F.max_by(F.struct("model", "text_description", "finished_at"),
                    F.struct("finished_at", "text_description"))
    return (ok.groupBy("utt_id", "settings_hash").agg(best.alias("b"))
            .select("utt_id", "settings_hash", F.col("b.model").alias("model"),
                    F.col("b.text_description").alias("text_description"),
                    F.col("b.finished_at").alias("finished_at")))


def run_collect_generations(spark: SparkSession, source: str, schema: T.StructType, output: str,
                            checkpoint: str, pattern: str | None = None) -> None:
    """Upsert arriving generations into a table keyed by (utt_id, settings_hash).

    Micro-batches are kept as changes; once the stream has read what is
    available, changes newer than the table are merged into its next version.
    """
    def per_batch(batch: DataFrame, epoch: int) -> None:
        _write_epoch(_best(batch), f"{output}/changes", epoch)

    q = (read_stream(spark, source, schema, pattern).writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    _merge_changes(spark, output)


def _newest_version(spark: SparkSession, output: str) -> tuple[int, str | None]:
    """The newest complete version of the keyed table: the last batch it holds and its folder (-1 without one)."""
    folders = [f"{output}/table/{n}" for n in folder_names(spark, f"{output}/table")]
    complete = [(int(f.rsplit("-", 2)[1]), f) for f in folders if path_exists(spark, f"{f}/_SUCCESS")]
    return max(complete, default=(-1, None))


def _merge_changes(spark: SparkSession, output: str) -> None:
    merged, table = _newest_version(spark, output)
    batches = [int(n.split("=")[1]) for n in folder_names(spark, f"{output}/changes") if n.startswith("batch_id=")]
    if max(batches, default=-1) <= merged:
        return
    rows = spark.read.parquet(f"{output}/changes").where(F.col("batch_id") > merged).drop("batch_id")
    if table:
        rows = rows.unionByName(spark.read.parquet(table))
    _best(rows).write.parquet(f"{output}/table/{unique_name(f'upto-{max(batches)}')}")


def current_generations(spark: SparkSession, output: str) -> DataFrame:
    """The keyed table: per (utt_id, settings_hash) the latest non-empty description."""
    return spark.read.parquet(_newest_version(spark, output)[1])
