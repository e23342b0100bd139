"""The trie of conversation prefixes: what conversations share from their first turn on.

Serving and training caches keep what a shared prefix has cost. The trie says
how many conversations begin with each prefix, and how many characters its
subtree saves if each shared turn is processed once.

Sums over subtrees come from an Euler tour. Every node is an arc into it
and an arc out of it; the tour is a linked list of arcs, whose order is found by
list ranking. Along that order, the prefix sums at a node's two arcs differ by the sum
over its subtree, however deep or wide the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.llm.list_ranking import distances_to_end
from voxtable.llm.running_sums import running_sums
from voxtable.session import materialize

PREFIX = ["depth", "key_a", "key_b"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by ``depth`` and by ``conv_id``, the smallest conversation
    that begins with it; its parent by ``parent_conv_id`` one level up.
    ``n_convs`` conversations begin with it, ``n_children`` nodes follow it,
    ``n_leaves`` nodes without children are in its subtree, itself included.
    ``saved_chars`` adds up, over its subtree, the characters of each
    node's last text times the conversations beyond the first.
    ``ends_sha256`` is the digest of the ids of conversations that end there,
    ascending and joined by commas.

    ``conversations`` (``conv_id``) adds conversations without turns, which only
    the root counts. Turns are ordered by ``turn``, null first, then by a hash
    of role and text; repeated rows are turns of their own. Null roles
    and texts count as empty, rows without ``conv_id`` are left out. Other
    columns are ignored. Without conversations there are no nodes. Prefixes are
    told apart by 84-bit hashes.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    narrow = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.length(text).cast("long").alias("chars"), F.lit(1).cast("long").alias("one"))
    placed = running_sums(materialize(narrow, "turns"), ["turn", "a", "b"], ["one"], "conv_id")
    depth = F.col("one_before") + 1
    own = lambda c: F.shiftrightunsigned(F.xxhash64(c, depth), 22)  # sums of two million turns stay in range
    hashed = materialize(placed.select("conv_id", depth.alias("depth"), "chars", own("a").alias("own_a"), own("b").alias("own_b")), "turn-hashes")
    prefixes = materialize(running_sums(hashed, ["depth"], ["own_a", "own_b"], "conv_id").select(
        "conv_id", "depth", "chars", F.col("own_a_before").alias("parent_a"), F.col("own_b_before").alias("parent_b"),
        (F.col("own_a_before") + F.col("own_a")).alias("key_a"), (F.col("own_b_before") + F.col("own_b")).alias("key_b")), "prefixes")

    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*PREFIX), "depth").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
        without = ids.join(last, "conv_id", "left_anti")
        last = last.union(without.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in PREFIX)))
    last = materialize(last, "conversation-ends")

    nodes = _tree(prefixes, last)
    ends = _digests(last)
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (nodes.join(_subtree_sums(nodes), "node").join(ends, PREFIX, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
                    F.coalesce("ends_sha256", none).alias("ends_sha256")))


def _tree(prefixes: DataFrame, last: DataFrame) -> DataFrame:
    """Distinct prefixes with their parent and next arcs, numbered so that the root is 0 and siblings follow each other."""
    zero, none = F.lit(0).cast("long"), F.lit(-1).cast("long")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    found = prefixes.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                          *(F.max(c).alias(c) for c in ("chars", "parent_a", "parent_b")))
    whole = found.union(root.select(zero, zero, zero, "conv_id", "n_convs", zero, none, none)).withColumn("one", F.lit(1).cast("long"))
    numbered = running_sums(materialize(whole, "trie"), ["depth", "parent_a", "parent_b", "conv_id"], ["one"])
    numbered = materialize(numbered.drop("one").withColumnRenamed("one_before", "node"), "trie-order")
    above = numbered.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                            F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = materialize(numbered.join(above, ["depth", "parent_a", "parent_b"], "left").drop("parent_a", "parent_b"), "trie-parents")
    families = materialize(nodes.filter("parent IS NOT NULL").groupBy("parent")
                           .agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children")), "trie-families")
    below = families.select(F.col("parent").alias("node"), "first", "n_children")
    last_ones = families.select(F.col("last").alias("node"), F.col("parent").alias("up"))
    arcs = nodes.join(below, "node", "left").join(last_ones, "node", "left")
    into, out = 2 * F.col("node"), 2 * F.col("node") + 1
    after = F.when(F.col("up").isNotNull(), 2 * F.col("up") + 1).when(F.col("depth") > 0, into + 2)
    return materialize(arcs.select("node", *PREFIX, "conv_id", "parent_conv_id", "n_convs", "chars", F.coalesce("n_children", zero).alias("n_children"),
                                   F.coalesce(2 * F.col("first"), out).alias("next_in"), after.alias("next_out")), "trie-arcs")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``(node, n_leaves, saved_chars)`` from prefix sums at the arc into each node and the arc out of it."""
    zero = F.lit(0).cast("long")
    leaf, saved = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    into = nodes.select((2 * F.col("node")).alias("id"), F.col("next_in").alias("next"), leaf.alias("leaf"), saved.alias("saved"))
    out = nodes.select((2 * F.col("node") + 1).alias("id"), F.col("next_out").alias("next"), zero.alias("leaf"), zero.alias("saved"))
    arcs = into.union(out)
    ranked = distances_to_end(arcs.select("id", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("dist")))
    tour = materialize(arcs.join(ranked, "id").select("id", (-F.col("to_end")).alias("place"), "leaf", "saved"), "tour")
    summed = running_sums(tour, ["place"], ["leaf", "saved"])
    gained = lambda c: F.max(c) - F.min(c)
    return summed.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(gained("leaf_before").alias("n_leaves"), gained("saved_before").alias("saved_chars"))


def _digests(last: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each prefix. Ids stream through the hash in order, so none are held together."""
    names = [*PREFIX, "ends_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in PREFIX])
            ids = [b"%d" % i for i in batch.column("conv_id").to_pylist()]
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
            done = []
            for start, end in zip(cuts, cuts[1:]):
                own = tuple(keys[:, start].tolist())
                if own == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256()
                digest.update(b",".join(ids[start:end]))
            yield from _rows(done, names)
        if key is not None:
            yield from _rows([(*key, digest.hexdigest())], names)

    return last.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "conv_id").mapInArrow(run, "depth long, key_a long, key_b long, ends_sha256 string")


def _rows(rows: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
