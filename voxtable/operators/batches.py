"""Running a user function over batches of rows on executors.

``map_batches`` is the one place where arbitrary Python (a model, a decoder,
a tokenizer) runs: the function's input columns go to a Python worker in Arrow
batches, its model is built once per worker process by a
cached factory, and results come back as new columns. Everything else stays
in the JVM, the other columns too.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.operators.layout import spread
from voxtable.session import ship_package

_MODELS: dict[str, object] = {}
_LOCK = threading.RLock()


def model_key(factory: Callable[[], object]) -> str:
    """A name for what ``factory`` builds, from its code and everything it closes over.

    Made on the driver and sent with the job: in a worker the factory is a new
    object for each task.
    """
    return hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()


def cached_model(factory: Callable[[], object], key: str) -> object:
    """What ``factory()`` built for ``key`` in this Python worker, where it is built once."""
    with _LOCK:
        if key not in _MODELS:
            _MODELS[key] = factory()
        return _MODELS[key]


def task_device(resource: str = "gpu") -> str:
    """The accelerator assigned to the running task (``cuda:<address>``), or ``cpu``.

    Model factories call it inside a task so each task uses the device Spark
    scheduled for it (``spark.task.resource.gpu.amount``).
    """
    from pyspark import TaskContext
    ctx = TaskContext.get()
    info = ctx.resources().get(resource) if ctx is not None else None
    return f"cuda:{info.addresses[0]}" if info is not None and info.addresses else "cpu"


def map_batches(df: DataFrame, fn_factory: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                output_fields: Sequence[T.StructField], input_columns: Sequence[str] | None = None,
                drop_columns: Sequence[str] = (), batch_size: int = 256, tasks: int | None = None) -> DataFrame:
    """Apply a batch function to ``df``, adding its output columns and optionally dropping inputs.

    ``fn_factory()`` returns the batch function; it runs once per worker
    process (the model is loaded once). The function receives a pandas frame of
    ``input_columns`` (all columns by default) with at most ``batch_size`` rows
    and returns a frame with the ``output_fields`` columns, row for row.
    It is called once for each row, and not at all where its columns go unused.
    ``tasks`` fixes how many tasks the rows are dealt to.
    """
    inputs = list(input_columns or df.columns)
    names = [f.name for f in output_fields]
    keep = [c for c in df.columns if c not in {*drop_columns, *names}]
    key = model_key(fn_factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = cached_model(fn_factory, key)
        for pdf in batches:
            parts = [fn(pdf.iloc[start:start + batch_size].reset_index(drop=True))[names] for start in range(0, len(pdf), batch_size)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=names, dtype=object)

    added = F.pandas_udf(run, T.StructType(list(output_fields))).asNondeterministic()(F.struct(*inputs))

    if tasks:
        ship_package(df.sparkSession)
    rows = df.repartition(tasks) if tasks else spread(df)
    # Not a number counts as missing, as in the frames that the function gets.
    kept = [F.nanvl(c, F.lit(None).cast(df.schema[c].dataType)).alias(c) if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)) else c for c in keep]
    return rows.select(*kept, added.alias("__added")).select(*keep, *[F.col("__added")[n].alias(n) for n in names])
