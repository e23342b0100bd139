"""Converting a saved dataset folder of Arrow shards into Parquet shards.

Spark has no Arrow IPC file source. Executors first look up where the record
batches of each file begin, without reading them. Stretches of batches are then
dealt to tasks by size, so one large file is read by many, and many small files by one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voxtable.functions.text import basename
from voxtable.operators.layout import parallelism, spread
from voxtable.session import materialize, open_filesystem

STRETCH_BYTES = 64 * 1024 * 1024
STRETCHES = "path string, first long, count long"


def _open(path: str) -> pa.NativeFile:
    filesystem, inner = open_filesystem(path)
    return filesystem.open_input_file(inner)


def _file_reader(source: pa.NativeFile) -> pa.ipc.RecordBatchFileReader | None:
    """A reader if the file has a list of its batches at its end; None for a plain stream."""
    try:
        return pa.ipc.open_file(source)
    except pa.ArrowInvalid:
        source.seek(0)
        return None


def _messages(source: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Start and end of each message of a stream after its schema. Only the short heads of messages are read."""
    at = 0
    while len(head := source.read_at(8, at)) == 8:
        marker, size = struct.unpack("<II", head)
        if marker != 0xFFFFFFFF:
            raise pa.ArrowInvalid("an Arrow stream of a version before 0.15")
        if not size:
            return
        meta = source.read_at(size, at + 8)
        # The message is a table; the fourth of its fields is the length of the body that follows.
        table = struct.unpack_from("<I", meta)[0]
        fields = table - struct.unpack_from("<i", meta, table)[0]
        entry = struct.unpack_from("<H", meta, fields + 10)[0] if struct.unpack_from("<H", meta, fields)[0] > 10 else 0
        end = at + 8 + size + (struct.unpack_from("<q", meta, table + entry)[0] if entry else 0)
        if at:
            yield at, end
        at = end


def stretches(path: str, most_bytes: int = STRETCH_BYTES) -> list[tuple[int, int]]:
    """``(first, count)`` of runs of batches of about ``most_bytes``; ``first`` is a number in a file, and a position in a stream."""
    with _open(path) as source:
        reader = _file_reader(source)
        if reader is not None:
            batches = reader.num_record_batches
            each = max(1, batches * most_bytes // max(source.size(), 1))
            return [(i, min(each, batches - i)) for i in range(0, batches, each)]
        schema = pa.ipc.open_stream(source).schema
        places = list(_messages(source))
        if any(pa.types.is_dictionary(t) for t in schema.types):
            return [(0, len(places))]  # later batches may need the dictionaries of earlier ones
        found: list[tuple[int, int]] = []
        begin = None
        for start, end in places:
            if begin is None or end - begin > most_bytes:
                found.append((start, 0))
                begin = start
            found[-1] = (found[-1][0], found[-1][1] + 1)
        return found


def read_stretch(path: str, first: int, count: int) -> Iterator[pa.RecordBatch]:
    with _open(path) as source:
        reader = _file_reader(source)
        if reader is not None:
            yield from (reader.get_batch(i) for i in range(first, first + count))
            return
        stream = pa.ipc.open_stream(source)
        if not first:
            yield from stream
            return
        source.seek(first)
        for _ in range(count):
            yield pa.ipc.read_record_batch(pa.ipc.read_message(source), stream.schema)


def read_arrow_shards(spark: SparkSession, folder: str, pattern: str = "*.arrow", stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """All rows of the Arrow shards under ``folder`` plus ``arrow_stem`` (file name without ``.arrow``)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder).select("path", "length"))
    one = files.first()
    if not one:
        raise FileNotFoundError(f"no Arrow shard under {folder!r}")
    with _open(one["path"]) as source:
        schema = (_file_reader(source) or pa.ipc.open_stream(source)).schema

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(path, *s) for path in batch.column("path").to_pylist() for s in stretches(path, stretch_bytes)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["path", "first", "count"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for found in read_stretch(row["path"], row["first"], row["count"]):
                    yield pa.RecordBatch.from_arrays([*found.columns, pa.array([row["path"]] * found.num_rows, pa.string())],
                                                     [*found.schema.names, "arrow_stem"])

    places = materialize(spread(files).mapInArrow(locate, STRETCHES), "arrow-stretches")
    full = -(-files.agg(F.sum("length")).first()[0] // stretch_bytes)
    tasks = max(1, min(places.count(), max(full, 2 * parallelism(files))))
    rows = places.coalesce(1).repartition(tasks).mapInArrow(read, from_arrow_schema(schema.append(pa.field("arrow_stem", pa.string()))))
    return rows.withColumn("arrow_stem", F.regexp_replace(basename("arrow_stem"), r"\.arrow$", ""))


def convert_arrow_shards(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write each Arrow shard as a Parquet shard of the same stem; returns the read-back."""
    rows = read_arrow_shards(spark, folder)
    out = rows.withColumn("parquet_shard", F.concat("arrow_stem", F.lit(".parquet"))).drop("arrow_stem")
    out.write.partitionBy("parquet_shard").parquet(output)
    return spark.read.schema(out.schema).parquet(output)
