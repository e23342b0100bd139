"""Session helpers: building a local session and finding shared scratch space.

Intermediate tables (speaker statistics, per-shard fits) and job outputs are
written under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared storage, so written tables survive the loss of an executor and
cut long lineages. The library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.voxtable.outputDir"

_RUN_ID = uuid.uuid4().hex[:12]


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "voxtable", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, skew joins split, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: voxtable writes intermediate tables to "
            "shared storage and needs a folder every executor can reach")
    return root.rstrip("/")


def unique_name(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this run and call."""
    return f"{checkpoint_root(spark)}/voxtable-{_RUN_ID}/{unique_name(name)}"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their outputs: ``spark.voxtable.outputDir`` or a folder beside the checkpoints."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/voxtable-output"


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (one filesystem call on the driver, no job)."""
    fs, p = _hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder; none if it does not exist."""
    fs, p = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def materialize_sized(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """:func:`materialize`, also returning the written size in bytes."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), folder_bytes(spark, path)


def materialize(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    Used for derived tables that are read several times (fits, speaker tables):
    the write cuts lineage, survives executor loss, and gives the planner the
    real on-disk size, so a small result is broadcast and a large one is not.
    With ``by``, its last columns, a read of some of their values opens only the files that hold them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_filesystem(path: str):
    """The ``pyarrow`` filesystem of a path or URI, and the path within it."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``voxtable`` importable in Python workers (once per application).

    Python UDFs refer to library functions by module name, so the package is
    zipped to the shared checkpoint folder and added with ``addPyFile``; a
    cluster that has the package installed loses nothing by it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    try:
        checkpoint_root(spark)
    except RuntimeError:
        # No shared folder to stage the zip: rely on the package being installed.
        return
    import io
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{scratch_path(spark, 'package')}/voxtable.zip"
    filesystem, path = open_filesystem(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
