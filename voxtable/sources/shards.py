"""Reading and writing a corpus as shard files and dataset splits.

A corpus is processed shard by shard in the original tooling; here a shard is a
column. Reading keeps each row's shard name and position (stored columns win
over file metadata, because written shards may hold several part files).
Writing partitions by shard (or by config and split); with ``replace`` a rerun
replaces exactly the shards or splits it writes (dynamic partition overwrite),
without it an existing folder is an error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.operators.layout import gathered

SHARD_DIR_COL = "shard_file"
SCAN_BYTES = 32 << 20


def decode_file_name(c) -> F.Column:
    """Percent-decode a file name from ``_metadata`` (a literal ``+`` stays a plus)."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def read_shard_files(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Rows of Parquet files with their ``shard`` (the file's name) and ``row_index`` (the place in it), unless they are stored."""
    df = reader.parquet(*paths)
    if SHARD_DIR_COL in df.columns:
        df = df.drop(SHARD_DIR_COL)
    cols = {}
    if "shard" not in df.columns:
        cols["shard"] = decode_file_name(F.col("_metadata.file_name"))
    if "row_index" not in df.columns:
        cols["row_index"] = F.col("_metadata.row_index")
    return df.withColumns(cols) if cols else df


def scan_parquet_shards(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Read every Parquet shard under ``path`` with its shard name and row position.

    ``pattern`` is a file-name glob (``pathGlobFilter``). Stored ``shard`` and
    ``row_index`` columns are kept; otherwise they come from ``_metadata``.
    No matching file is an error, and so is an unreadable one; to go on without such files, use
    :func:`voxtable.sources.intake.accept_shards`.
    """
    reader = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
    try:
        return read_shard_files(reader, [path])
    except AnalysisException as e:
        raise FileNotFoundError(f"no Parquet shard matches {path!r} (pattern {pattern!r})") from e


def filter_shards(df: DataFrame, pattern: str | None) -> DataFrame:
    """Keep rows whose shard name matches a glob such as ``*_voice_*.parquet``."""
    if not pattern:
        return df
    like = pattern.replace("%", "\\%").replace("_", "\\_").replace("*", "%").replace("?", "_")
    return df.where(F.col("shard").like(like))


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Scans of at most ``SCAN_BYTES`` for each task: a write by shard sorts all rows of its task in memory."""
    name = "spark.sql.files.maxPartitionBytes"
    before, bytes_now = spark.conf.get(name), spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set(name, min(bytes_now, SCAN_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parquet_shards(df: DataFrame, path: str, shard_col: str = "shard", replace: bool = False) -> None:
    """Write one output per shard value under ``path``.

    Shard and row position stay stored as columns; the folder per shard is
    ``shard_file=<name>``. Rows that are read shard by shard, and all rows with audio,
    are written where they are read; others are rebalanced by shard (see
    :func:`~voxtable.operators.layout.gathered`). An existing ``path`` is an error unless ``replace`` is set, in which case exactly the
    shards being written are replaced and the others are left alone.
    """
    with small_scans(df.sparkSession):
        out = gathered(df, [shard_col]).withColumn(SHARD_DIR_COL, F.col(shard_col))
        writer = out.write.partitionBy(SHARD_DIR_COL)
        if replace:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("errorifexists")
        writer.parquet(path)


def read_parquet_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read shards written by :func:`write_parquet_shards` with the given row schema.

    The shard name is stored in the files, so the folders are listed without
    inferring partitions.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def write_dataset_splits(df: DataFrame, path: str, config: str = "default",
                         dataset_col: str = "dataset", split_col: str = "split", replace: bool = False) -> None:
    """Save every split of a configuration, one folder per (dataset, config, split).

    An existing ``path`` is an error unless ``replace`` is set; then a rerun
    over some splits replaces those splits and keeps the others.
    """
    out = gathered(df, [dataset_col, split_col]).withColumn("config", F.lit(config))
    writer = out.write.partitionBy(dataset_col, "config", split_col)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


def read_dataset_splits(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_dataset_splits`; columns in ``schema`` order plus config."""
    full = T.StructType(list(schema.fields) + [T.StructField("config", T.StringType())])
    return spark.read.schema(full).parquet(path).select(*full.fieldNames())


def select_splits(df: DataFrame, dataset: str, splits: str | Sequence[str] = "all",
                  dataset_col: str = "dataset", split_col: str = "split") -> DataFrame:
    """Rows of one dataset and the named splits (``'all'`` or ``'a+b'``).

    A named split with no rows is an error; names match exactly.
    """
    rows = df.where(F.col(dataset_col) == dataset)
    if isinstance(splits, str):
        if splits == "all":
            return rows
        names = [s for s in splits.split("+")]
    else:
        names = list(splits)
    rows = rows.where(F.col(split_col).isin(names))
    found = {r[0] for r in rows.select(split_col).distinct().collect()}
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"dataset {dataset!r} has no split named {missing}")
    return rows
