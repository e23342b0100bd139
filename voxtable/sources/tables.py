"""Access to the corpus tables stored as Parquet under one folder.

A corpus folder holds one Parquet dataset per table (``utterances.parquet``,
``recordings.parquet`` ...). Readers are lazy: column pruning and filters reach
the Parquet scan because nothing here materialises rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxtable.session import ship_package

CORPUS_TABLES = (
    "utterances", "recordings", "frame_tracks", "speakers", "transcript_lines",
    "exclusion_lines", "generations", "bin_specs", "lexicon", "prompt_templates",
    "partner_utterances", "quality_models",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one corpus table by name from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


class Corpus:
    """Lazy handles on the tables of one corpus folder: ``Corpus(spark, d).utterances``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        ship_package(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in CORPUS_TABLES:
            return self.table(name)
        raise AttributeError(name)
