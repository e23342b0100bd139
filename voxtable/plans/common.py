"""Shared pieces of the corpus jobs: output folders and column lists."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voxtable.session import output_root
from voxtable.sources.shards import read_parquet_shards, write_parquet_shards


def job_output_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the configured output root."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def write_shards_and_read_back(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as one output per shard to a new job folder and return the read-back."""
    spark = df.sparkSession
    path = job_output_dir(spark, job)
    write_parquet_shards(df, path)
    return read_parquet_shards(spark, path, df.schema)
