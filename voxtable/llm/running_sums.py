"""Prefix sums over the whole order of a table, from the sums of its ranges.

Rows are range-sorted, every task sums its own range, and one row for each task
then gives the sums that lie before its range. A key may span any number
of tasks, so no key or group is ever gathered in one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from voxtable.session import materialize, ship_package


def running_sums(rows: DataFrame, order: Sequence[str], values: Sequence[str], by: str | None = None) -> DataFrame:
    """``rows`` with ``<value>_before`` for each of ``values``: its sum over all earlier rows.

    ``values`` and ``by`` are columns of longs without nulls. With ``by``, sums start anew
    for each of its values. Null comes first in the order; rows that are equal in
    all of ``order`` follow each other in any order. ``rows`` is read twice, so it
    should be a written table.
    """
    spark = rows.sparkSession
    ship_package(spark)
    group = F.col(by) if by else F.lit(0).cast("long")
    keyed = rows.withColumns({"__group": group, "__row": F.monotonically_increasing_id()})
    sort = ["__group", *order, "__row"]
    names, before = keyed.columns, [f"{v}_before" for v in values]
    added = ["__part", *before]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen, last, total = TaskContext.get().partitionId(), 0, None, np.zeros((len(values), 1), np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = batch.column("__group").to_numpy()
            own = np.stack([batch.column(v).to_numpy() for v in values]).astype(np.int64)
            earlier = np.cumsum(own, axis=1) - own
            first = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
            base = earlier[:, first]
            if keys[0] == last:
                base[:, :1] -= total
            earlier -= np.repeat(base, np.diff(first, append=n), axis=1)
            last, total = keys[-1], earlier[:, -1:] + own[:, -1:]
            columns = [pa.array(np.arange(seen, seen + n)) if c == "__row" else batch.column(c) for c in names]
            seen += n
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(n, part)), *map(pa.array, earlier)], [*names, *added])

    schema = StructType([*keyed.schema.fields, *(StructField(c, LongType()) for c in added)])
    table = materialize(keyed.repartitionByRange(*sort).sortWithinPartitions(*sort).mapInArrow(run, schema), "running-sums")
    ends = table.groupBy("__part").agg(F.max_by(F.struct("__group", *(F.col(b) + F.col(v) for b, v in zip(before, values))), "__row").alias("end"))
    carried, key, sums = [], 0, [0] * len(values)
    for part, (own_key, *own) in sorted(ends.collect()):
        carried.append((part, key, *sums))
        sums = [a + b for a, b in zip(own, sums)] if own_key == key else own
        key = own_key
    starts = spark.createDataFrame(carried, ", ".join(["__part long", "__key long", *(f"__c{i} long" for i in range(len(values)))]))
    goes_on = F.col("__group") == F.col("__key")
    whole = [(F.col(b) + F.when(goes_on, F.col(f"__c{i}")).otherwise(0)).alias(b) for i, b in enumerate(before)]
    return table.join(F.broadcast(starts), "__part").select(*rows.columns, *whole)
