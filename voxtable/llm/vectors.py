"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtable.session import materialize


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column of equal lengths as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared.

    Left out are rows without an id, and vectors that are null, empty, zero, of
    another length than most, or hold null or non-finite components.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).filter("id is not null and size(vector) > 0")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.filter(F.size("vector") == F.lit(length if length is not None else 0))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector: ``id`` (the smallest), ``weight`` (rows that have it) and ``ids`` (the ``keep`` smallest)."""
    ranked = rows.distinct().withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).filter(F.col("n") <= keep)
    few = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    all_ = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    return materialize(all_.join(few, "vector").select("id", "weight", "ids", "vector"), "distinct-vectors")


def sample_vectors(rows: DataFrame, most: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of ``most`` rows at most, the same at every run."""
    order = F.xxhash64(F.lit(seed), "id")
    found = rows.select("id", "vector").orderBy(order, "id").limit(most).toArrow()
    return found["id"].to_numpy(), matrix(found["vector"]) if found.num_rows else np.zeros((0, 0))


def best_matches(rows: DataFrame, queries: np.ndarray, most: int, least: float = -np.inf, unit: bool = False) -> DataFrame:
    """For a few queries the ``most`` best of all rows by inner product (cosine with ``unit``): ``(query, id, score)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, ids = matrix(batch.column("vector")), batch.column("id").to_numpy()
                if unit:
                    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                scores = queries @ vectors.T
                best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
                query, place = np.nonzero(np.take_along_axis(scores, best, 1) >= least)
                row = best[query, place]
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[row]), pa.array(scores[query, row])], ["query", "id", "score"])

    found = rows.select("id", "vector").mapInArrow(run, "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most).drop("n")
