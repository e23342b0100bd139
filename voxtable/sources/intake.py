"""Taking delivered shard files into the corpus: sound ones are accepted, others set aside with the reason.

Every file is read through once on an executor before its rows are trusted, since a file may be
cut short or damaged anywhere. Delivered files are never changed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtable.functions.text import basename
from voxtable.operators.layout import spread
from voxtable.session import materialize, open_filesystem
from voxtable.sources.shards import read_shard_files, write_parquet_shards

ACCEPTED, UNREADABLE, MISSING_COLUMNS = "accepted", "unreadable", "missing_columns"


def inspect_files(spark: SparkSession, folder: str, required: Sequence[str] = (), pattern: str = "*.parquet") -> DataFrame:
    """``path``, ``shard``, ``status``, ``missing_columns``, ``n_rows`` and ``error`` of every Parquet file under ``folder``.

    Columns are required by exact name. A folder without files is an error.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .load(folder).select("path"))
    if files.isEmpty():
        raise FileNotFoundError(f"no file matches {pattern!r} in {folder!r}")
    wanted = sorted(set(required))

    def check(path: str) -> tuple:
        import pyarrow.parquet as pq

        filesystem, inner = open_filesystem(path)
        try:
            with filesystem.open_input_file(inner) as source:
                file = pq.ParquetFile(source)
                missing = [c for c in wanted if c not in file.schema_arrow.names]
                for _ in file.iter_batches(1024):
                    pass
                return MISSING_COLUMNS if missing else ACCEPTED, missing, file.metadata.num_rows, None
        except Exception as e:  # whatever is wrong with a file is the finding, not a failure
            return UNREADABLE, None, None, f"{type(e).__name__}: {e}"[:300]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([check(p) for p in batch["path"]], columns=["status", "missing_columns", "n_rows", "error"])
            yield pd.concat([batch.reset_index(drop=True), found.astype({"n_rows": "Int64"})], axis=1)

    report = spread(files).mapInPandas(run, "path string, status string, missing_columns array<string>, n_rows long, error string")
    return report.select("path", basename("path").alias("shard"), "status", "missing_columns", "n_rows", "error")


def accept_shards(spark: SparkSession, folder: str, output: str, required: Sequence[str], pattern: str = "*.parquet") -> DataFrame:
    """Write the rows of all sound files to ``output/corpus`` and the others' reasons to ``output/rejected``; return the report on all files.

    Rows keep their columns and get ``shard`` and ``row_index`` where these are missing.
    """
    report = materialize(inspect_files(spark, folder, required, pattern), "delivered-files")
    report.where(F.col("status") != ACCEPTED).write.parquet(f"{output}/rejected")
    accepted = [r["path"] for r in report.where(F.col("status") == ACCEPTED).select("path").collect()]
    if accepted:
        write_parquet_shards(read_shard_files(spark.read.option("mergeSchema", "true"), accepted), f"{output}/corpus")
    return report
