"""Partition layout: when rows are worth moving between tasks, and when not.

A corpus stored as many shard files, or as large ones, scans into enough tasks, and
jobs keep that layout: per-row work and writes happen where rows are read. A
small table in a few files scans into fewer tasks than the cluster has cores; only
then are rows spread. Rows that carry bytes, such as audio, never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.session import ship_package


def parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def carries_bytes(kind: T.DataType) -> bool:
    """Whether a type holds binary values at any depth."""
    if isinstance(kind, T.StructType):
        return any(carries_bytes(f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return carries_bytes(kind.elementType)
    if isinstance(kind, T.MapType):
        return carries_bytes(kind.keyType) or carries_bytes(kind.valueType)
    return isinstance(kind, T.BinaryType)


def scan_tasks(df: DataFrame) -> int:
    """About how many tasks the plan's file scans fill: one for each file, or for each full split of large files.

    File sizes come from the plan's own statistics, so no job runs.
    """
    split_bytes = df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName() == "LogicalRelation"]
    size = sum(int(scan.stats().sizeInBytes()) for scan in scans)
    files = len(df.inputFiles())
    return max(files, size // split_bytes) if files else 0


def spread(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition to the cluster's parallelism if the plan's scans fill fewer tasks; else unchanged.

    Called before Python work, so it also makes sure workers can import the package.

    With ``keys`` rows are hash-partitioned by them (rows of one key stay in
    one task); without, round-robin. Rows that carry bytes stay where they are.
    """
    ship_package(df.sparkSession)
    n = parallelism(df)
    if carries_bytes(df.schema) or scan_tasks(df) >= n:
        return df
    return df.repartition(n, *keys) if keys else df.repartition(n)


def gathered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` laid out for a write that makes one folder for each value of ``keys``.

    Rows stay where they are read if they carry bytes, or if the tasks already
    hold whole stretches of few keys each, as shard files do: every task then
    writes about one file, without a shuffle. Otherwise rows are rebalanced by
    ``keys``; a small key becomes one file, and a large one is divided among tasks.
    """
    if carries_bytes(df.schema):
        return df
    if scan_tasks(df) >= parallelism(df):
        held = df.groupBy(F.spark_partition_id().alias("__task"), *keys).agg(F.lit(1).alias("__one"))
        pairs, tasks, found = held.agg(F.count("*"), F.count_distinct("__task"), F.count_distinct(F.struct(*keys))).first()
        if pairs <= 2 * max(tasks, found):
            return df
    return df.hint("rebalance", *keys)
