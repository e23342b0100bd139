"""Groups in graphs of similar rows: connected components, and comparing all members of a group in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.operators.lookup import derived_lookup
from voxtable.session import materialize, ship_package


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (columns ``a`` and ``b``); a component is named by its smallest id.

    Large-star and small-star steps take turns: each links the neighbours of
    an id to the smallest id among them, until nothing changes. Every step is an
    aggregation and a join, so an id with very many neighbours is divided
    among tasks. Each pair of steps is written, which keeps plans short.
    """
    pairs = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        pairs = materialize(small.select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).filter("a <> b").distinct(), "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())


def local_roots(links: np.ndarray) -> np.ndarray:
    """Smallest index that each index reaches in a symmetric boolean matrix."""
    n = len(links)
    root = np.arange(n)
    while True:
        reached = np.where(links, root[None, :], n).min(axis=1, initial=n)
        new = np.minimum(root, reached)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], most: int | None = None) -> Iterator[pa.Table]:
    """Tables of the rows that share ``keys`` (integers), from batches sorted by them.

    With ``most``, a larger group comes in several tables of that many rows.
    """
    for table in _groups(batches, keys, most):
        for start in range(0, table.num_rows, most or table.num_rows):
            yield table.slice(start, most)


def _groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], most: int | None) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1].as_py() != v for k, v in zip(keys, values[:, 0].tolist())):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(cuts[-2]))
        if most and sum(b.num_rows for b in held) >= most:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def count_links(members: DataFrame, linked: Callable[[pa.Table, pa.Table], np.ndarray], block_rows: int = 1024) -> DataFrame:
    """Compare all members of each component exactly; ``(id, n_links, root)`` rows, several for an id.

    ``members`` has ``component``, ``id``, ``weight`` and what ``linked`` needs
    to give the boolean matrix of two tables of members. A large component is
    cut into blocks, and each pair of blocks is one unit of work, so no task
    holds more than two blocks. ``n_links`` are weights to be summed by id;
    ``root`` is an id to which the row's id is linked, for components.
    """
    ship_package(members.sparkSession)
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    blocked = members.join(derived_lookup(sizes, "component-blocks"), "component")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    blocked = blocked.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    blocked = blocked.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    keys = ["component", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            ids, weight, side = (group.column(c).to_numpy() for c in ("id", "weight", "own"))
            low, high = group["low"][0].as_py(), group["high"][0].as_py()
            order = np.argsort(ids, kind="stable")
            group, ids, weight, side = group.take(order), ids[order], weight[order], side[order]
            if low == high:
                links = linked(group, group)
                np.fill_diagonal(links, False)
            else:
                left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
                links = np.zeros((len(ids), len(ids)), bool)
                links[np.ix_(left, right)] = linked(group.take(left), group.take(right))
                links |= links.T
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links @ weight), pa.array(ids[local_roots(links)])], ["id", "n_links", "root"])

    return blocked.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, n_links long, root long")
