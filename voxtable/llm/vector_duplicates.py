"""Embeddings that nearly repeat each other, found by NN-descent.

Every vector starts with the nearest of a few random leaves as neighbours; there
are enough trees for any two linked vectors to share a leaf with the wanted chance.
In each round the neighbours of a vector, and those that have it as a
neighbour, are compared with each other, and every list keeps its best. The
links at or above the threshold form components. A sample of vectors is compared
with all others; rounds go on, with new trees, until enough of each one's true
links lie within components. Vectors with few links are judged apart from those
of large groups, which are found easily and would hide what is lost.

A list of fixed length is saturated where a vector has more links than it
holds. So components do not depend on the lists: whatever rows are compared, all
their links at or above the threshold count, each row being joined to the first
that it reaches over them. At the end all members of a component are compared,
in blocks, which gives the exact links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtable.llm.graphs import connected_components, count_links, groups, local_roots
from voxtable.llm.vectors import best_matches, distinct_vectors, matrix, sample_vectors, usable_vectors
from voxtable.session import materialize, ship_package

NEIGHBOURS = 8
LEAF_VECTORS = 64
MOST_COMPARED = 512
AUDIT_VECTORS = 2000
AUDIT_LOTS = 8
AUDIT_ENOUGH = 200
MOST_ROUNDS = 8


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best_pairs(ids: np.ndarray, scores: np.ndarray, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row its best other rows that beat the worst neighbour it has."""
    np.fill_diagonal(scores, -2)
    scores[ids[:, None] == ids[None, :]] = -2
    most = min(NEIGHBOURS, len(ids) - 1)
    best = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most > 0 else np.zeros((len(ids), 0), int)
    row, at = np.nonzero(np.take_along_axis(scores, best, 1) > np.maximum(worst, -1.5)[:, None])
    other = best[row, at]
    return ids[row], ids[other], scores[row, other]


def _compared(rows: DataFrame, keys: list[str], similarity: float) -> DataFrame:
    """Neighbours found by comparing the rows that share ``keys``; rows have ``id``, ``worst`` and ``vector``.

    Rows without a score join an id to another that it reaches over links. The
    order within a large group differs from key to key, and so do its parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys, MOST_COMPARED):
            vectors = unit(matrix(group["vector"]))
            ids, scores = group["id"].to_numpy(), vectors @ vectors.T
            root = ids[local_roots(scores >= similarity - 1e-6)]
            joined = np.flatnonzero(root != ids)
            a, b, score = _best_pairs(ids, scores, group["worst"].to_numpy())
            if len(a) or len(joined):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((a, ids[joined]))), pa.array(np.concatenate((b, root[joined]))),
                     pa.concat_arrays([pa.array(score, pa.float64()), pa.nulls(len(joined), pa.float64())])], ["id", "other", "score"])

    return rows.repartition(*keys).sortWithinPartitions(*keys, F.xxhash64("id", *keys)).mapInArrow(run, "id long, other long, score double")


def _best_lists(found: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` best neighbours of each id, and all rows that join ids (without a score)."""
    scored = F.col("score").isNotNull()
    order = Window.partitionBy("id", scored).orderBy(F.desc("score"), "other")
    best = found.groupBy("id", "other", scored.alias("scored")).agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(order))
    return materialize(best.filter(~F.col("scored") | (F.col("n") <= NEIGHBOURS)).drop("n", "scored"), "neighbours")


def tree_shape(n: int, similarity: float, recall: float) -> tuple[int, int]:
    """Number and depth of the trees in which two vectors of that cosine share a leaf with a chance of ``recall``."""
    depth = max(1, math.ceil(math.log2(max(2, n / LEAF_VECTORS))))
    together = (1 - math.acos(min(1.0, similarity)) / math.pi) ** depth
    return (1 if together == 1 else max(1, math.ceil(math.log(max(1e-9, 1 - recall)) / math.log1p(-together)))), depth


def tree_lists(entries: DataFrame, n: int, size: int, similarity: float, recall: float, seed: int) -> DataFrame:
    """Neighbours within the leaves of random trees, in which near vectors meet often."""
    trees, depth = tree_shape(n, similarity, recall)
    planes = np.random.default_rng(seed).standard_normal((trees, depth, size))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("vector"))
                for tree, plane in enumerate(planes):
                    leaf = (vectors @ plane.T > 0) @ (1 << np.arange(len(plane)))
                    yield pa.RecordBatch.from_arrays([pa.array(leaf * trees + tree), batch.column("id"), pa.array(np.full(len(leaf), -1.0)), batch.column("vector")],
                                                     ["leaf", "id", "worst", "vector"])

    return _best_lists(_compared(entries.select("id", "vector").mapInArrow(leaves, "leaf long, id long, worst double, vector array<float>"), ["leaf"], similarity))


def refine(found: DataFrame, entries: DataFrame, similarity: float) -> DataFrame:
    """One round: neighbours and reverse neighbours of each vector are compared with each other."""
    lists = found.filter("score is not null")
    full = lists.groupBy("id").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("score")).otherwise(F.lit(-1.0)).alias("worst"))
    known = entries.select("id", "vector").join(full, "id", "left").fillna(-1.0, ["worst"])
    around = lists.select(F.col("id").alias("centre"), F.col("other").alias("id")).union(lists.select("other", "id")).distinct()
    return _best_lists(found.union(_compared(around.join(known, "id").select("centre", "id", "worst", "vector"), ["centre"], similarity)))


def true_links(entries: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` of sampled vectors ``a``, found by brute force.

    Lots of vectors are sampled until enough of them have a few links only.
    """
    ids, vectors = sample_vectors(entries, AUDIT_VECTORS * AUDIT_LOTS, seed=4)
    found = None
    for start in range(0, len(ids), AUDIT_VECTORS):
        lot = slice(start, start + AUDIT_VECTORS)
        names = entries.sparkSession.createDataFrame(list(enumerate(ids[lot].tolist())), "query long, a long")
        links = best_matches(entries, unit(vectors[lot]), MOST_COMPARED, similarity, unit=True).join(F.broadcast(names), "query")
        links = materialize(links.select("a", F.col("id").alias("b")).filter("a <> b"), "true-links")
        found = links if found is None else found.union(links)
        if found.groupBy("a").count().filter(F.col("count") <= NEIGHBOURS).count() >= AUDIT_ENOUGH:
            break
    return found


def reached_share(true: DataFrame, components: DataFrame) -> float:
    """Mean share of a vector's true links that lie within its component.

    It is taken over vectors with few links and over those with many; the lower one counts.
    """
    ends = [components.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}")) for end in ("a", "b")]
    inside = F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).cast("double")
    shares = true.join(ends[0], "a", "left").join(ends[1], "b", "left").groupBy("a").agg(F.avg(inside).alias("share"), F.count("*").alias("n"))
    return min((r["share"] for r in shares.groupBy(F.col("n") <= NEIGHBOURS).agg(F.avg("share").alias("share")).collect()), default=1.0)


def duplicate_vectors(table: DataFrame, similarity: float = 0.95, recall: float = 0.99, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``table``.

    Two vectors are linked if their cosine is at least ``similarity``. ``kept``
    marks the smallest id of each component. Rows that :func:`usable_vectors`
    leaves out link with nothing and are kept; a null id has a null component.
    An error is raised if the share ``recall`` of the links can't be found.
    """
    ship_package(table.sparkSession)
    usable = usable_vectors(table, id_column, vector_column)
    entries = distinct_vectors(usable, 1)
    entries = entries.select("id", "weight", F.col("vector").cast("array<float>").alias("vector"), F.col("vector").alias("exact"))
    n = entries.count()
    components = None
    if n > 1:
        true, size = true_links(entries, similarity), len(entries.first()["vector"])
        lists = None
        for step in range(MOST_ROUNDS):
            met = tree_lists(entries, n, size, similarity, recall, seed=3 + step)
            lists = refine(met if lists is None else _best_lists(lists.union(met)), entries, similarity)
            components = connected_components(lists.filter("score is null").select(F.col("id").alias("a"), F.col("other").alias("b")))
            share = reached_share(true, components)
            if share >= recall:
                break
        else:
            raise RuntimeError(f"only {share:.4f} of the links were found, {recall} are wanted")

    def linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        return unit(matrix(left["exact"])) @ unit(matrix(right["exact"])).T >= similarity

    own = table.select(F.col(id_column).cast("long").alias("vec_id"))
    copies = usable.distinct().join(entries.select(F.col("id").alias("first"), "weight", F.col("exact").alias("vector")), "vector").select("id", "first", "weight")
    if components is None:
        found = copies.withColumns({"n": F.lit(0), "component": F.col("first")})
    else:
        members = components.join(entries.select("id", "weight", "exact"), "id")
        links = materialize(count_links(members, linked), "links")
        classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
        found = (copies.join(links.groupBy(F.col("id").alias("first")).agg(F.sum("n_links").alias("n")), "first", "left")
                 .join(classes.withColumnRenamed("id", "first"), "first", "left"))
    found = found.groupBy(F.col("id").alias("vec_id")).agg(F.max(F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                                                           F.min(F.coalesce("component", "first")).alias("component_id"))
    return (own.join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
