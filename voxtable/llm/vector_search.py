"""Nearest neighbours by inner product through an inverted multi-index.

Vectors are cut in two halves, and each half is assigned to one of a few
centroids, so a pair of centroids names a cell. A query visits cells in the order
of its summed distance to both centroids, which a heap finds without looking
at all pairs, until the cells hold enough vectors. What is enough is measured:
for a sample of queries the true neighbours are found by brute force, and
the budget is set so that their cells are reached.

Cells are packed into chunks of bounded size, and large cells are divided, so
a task holds one chunk and one block of the queries that visit it. Equal
vectors are one entry with their smallest ids.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtable.llm.graphs import groups
from voxtable.llm.vectors import best_matches, distinct_vectors, matrix, sample_vectors, usable_vectors
from voxtable.operators.lookup import derived_lookup
from voxtable.session import materialize, ship_package

TRAINING_VECTORS = 20_000
AUDIT_QUERIES = 100
CELL_VECTORS = 200
CHUNK_VECTORS = 4096


def centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means centres, started from evenly spread rows of ``points``."""
    centre = points[np.linspace(0, len(points) - 1, k).astype(int)]
    for _ in range(rounds):
        near = nearest(points, centre)
        size = np.bincount(near, minlength=k)
        total = np.zeros_like(centre)
        np.add.at(total, near, points)
        centre = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centre)
    return centre


def nearest(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((centre ** 2).sum(axis=1) - 2 * points @ centre.T).argmin(axis=1)


class MultiIndex:
    """Centroids of both halves, and how many vectors each cell holds."""

    def __init__(self, sample: np.ndarray, k: int):
        self.cut, self.k = (sample.shape[1] + 1) // 2, k
        self.halves = centroids(sample[:, :self.cut], k), centroids(sample[:, self.cut:], k)
        self.sizes = np.zeros(k * k, np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return nearest(vectors[:, :self.cut], self.halves[0]) * self.k + nearest(vectors[:, self.cut:], self.halves[1])

    def visit(self, query: np.ndarray, budget: int) -> list[int]:
        """Cells in the order of the summed distance (less inner product is farther) until they hold ``budget`` vectors."""
        costs = [-(half @ part) for half, part in zip(self.halves, (query[:self.cut], query[self.cut:]))]
        orders = [np.argsort(c, kind="stable").tolist() for c in costs]
        costs = [np.sort(c).tolist() for c in costs]
        sizes, found, held = self.sizes, [], 0
        heap = [(costs[0][0] + costs[1][0], 0, 0)]
        while heap and held < budget:
            _, i, j = heapq.heappop(heap)
            cell = orders[0][i] * self.k + orders[1][j]
            if sizes[cell]:
                found.append(cell)
                held += int(sizes[cell])
            if j + 1 < self.k:
                heapq.heappush(heap, (costs[0][i] + costs[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < self.k:
                heapq.heappush(heap, (costs[0][i + 1] + costs[1][0], i + 1, 0))
        return found


def _budget(index: MultiIndex, rows: DataFrame, neighbours: int, recall: float) -> int:
    """Vectors that a query must look at so that a share ``recall`` of true neighbours is among them."""
    _, queries = sample_vectors(rows, AUDIT_QUERIES, seed=2)
    true = best_matches(rows, queries, neighbours + 1)
    cells = true.join(rows.select("id", "cell"), "id").select("query", "cell").toPandas()  # a bounded number of queries and neighbours
    needed = []
    for query, own in cells.groupby("query")["cell"]:
        order = index.visit(queries[query], int(index.sizes.sum()))
        reached = dict(zip(order, np.cumsum(index.sizes[order]).tolist()))
        needed += [reached[c] for c in own]
    return int(np.quantile(needed, recall, method="higher"))


def nearest_neighbours(table: DataFrame, is_query: Column, neighbours: int = 20, recall: float = 0.97, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the rows with the largest inner product for each row where ``is_query`` holds.

    ``is_query`` is a condition on ``id``. A query's own row is no candidate;
    ties go to the smaller id. Rows that :func:`usable_vectors` leaves out take
    no part. ``recall`` is the share of true neighbours that the index is set to reach.
    """
    ship_package(table.sparkSession)
    usable = usable_vectors(table, id_column, vector_column)
    entries = distinct_vectors(usable, neighbours + 1)
    n = entries.count()
    fields = "query_id long, rank int, vec_id long, score double"
    if not n:
        return table.sparkSession.createDataFrame([], fields)
    sample = sample_vectors(entries, TRAINING_VECTORS, seed=1)[1]
    index = MultiIndex(sample, min(len(sample), 1024, max(1, math.ceil(math.sqrt(n / CELL_VECTORS)))))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.cells(matrix(batch.column("vector"))))], [*batch.schema.names, "cell"])

    entries = materialize(entries.select("id", "ids", "vector").mapInArrow(assign, "id long, ids array<long>, vector array<double>, cell long"), "cells")
    for cell, size in entries.groupBy("cell").count().collect():  # a row per cell, a million at most
        index.sizes[cell] = size
    budget = _budget(index, entries, neighbours, recall)
    # Chunks hold neighbouring cells; a cell that is larger than a chunk has several.
    parts = np.maximum(1, -(-index.sizes // CHUNK_VECTORS))
    filled = np.cumsum(np.minimum(index.sizes, CHUNK_VECTORS)) // CHUNK_VECTORS
    first = filled + np.cumsum(parts - 1) - (parts - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, ids = (batch.column(c).to_numpy() for c in ("cell", "id"))
            yield pa.RecordBatch.from_arrays([pa.array(first[cell] + ids % parts[cell]), *batch.columns], ["chunk", *batch.schema.names])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, list[int]]] = []
            for row, vector in enumerate(matrix(batch.column("vector")) if batch.num_rows else []):
                chunks: dict[int, list[int]] = {}
                for cell in index.visit(vector, budget):
                    for part in range(int(parts[cell])):
                        chunks.setdefault(int(first[cell]) + part, []).append(cell)
                rows += [(row, chunk, cells) for chunk, cells in chunks.items()]
            if rows:
                row, chunk, cells = zip(*rows)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(chunk), batch.column("id").take(row), pa.array(cells), batch.column("vector").take(row)],
                                                 ["chunk", "id", "cells", "vector"])

    owners = usable.select("id", "vector").filter(is_query).distinct().withColumnRenamed("id", "query_id")
    owners = materialize(owners.join(entries.select("id", "vector"), "vector").select("query_id", "id"), "queries")
    asked = entries.join(owners.select("id").distinct(), "id", "left_semi").select("id", "vector")
    asked = materialize(asked.repartition(table.sparkSession.sparkContext.defaultParallelism, "id").mapInArrow(
        visits, "chunk long, id long, cells array<long>, vector array<double>"), "visits")
    blocks = derived_lookup(asked.groupBy("chunk").agg(F.ceil(F.count("*") / CHUNK_VECTORS).cast("int").alias("blocks")), "query-blocks")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    asked = asked.join(blocks, "chunk").select("chunk", block.alias("block"), "id", "cells", F.lit(None).cast("array<long>").alias("ids"), "vector")
    held = entries.mapInArrow(place, "chunk long, id long, ids array<long>, vector array<double>, cell long").join(blocks, "chunk")
    held = held.select("chunk", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", F.array("cell").alias("cells"), "ids", "vector")

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["chunk", "block"]):
            stored = group["ids"].is_valid().to_numpy()
            entry, query = group.filter(pa.array(stored)), group.filter(pa.array(~stored))
            if not entry.num_rows or not query.num_rows:
                continue
            cell = entry["cells"].combine_chunks().flatten().to_numpy()
            scores = matrix(query["vector"]) @ matrix(entry["vector"]).T
            for row, cells in enumerate(query["cells"].to_pylist()):
                scores[row, ~np.isin(cell, cells)] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours + 1]
            row, at = np.nonzero(np.take_along_axis(scores, best, 1) > -np.inf)
            hit = best[row, at]
            yield pa.RecordBatch.from_arrays([query["id"].combine_chunks().take(pa.array(row)), entry["ids"].combine_chunks().take(pa.array(hit)),
                                              pa.array(scores[row, hit])], ["id", "ids", "score"])

    found = asked.union(held).repartition("chunk", "block").sortWithinPartitions("chunk", "block").mapInArrow(
        rerank, "id long, ids array<long>, score double")
    top = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), F.col("ids")[0]))
    found = found.withColumn("n", top).filter(F.col("n") <= neighbours + 1).drop("n")
    pairs = owners.join(found, "id").select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
