"""Mixing sources to target weights, cut at each source's budget.

Every document gets a random key from a hash, and the rows are range-sorted by
source and key, so one source may span any number of tasks. Each task sums the
sizes in its range; the ranges' totals (a row for each file and source) then
give every document the number of words that its source has before it. A
source's budget takes whole passes over its documents first, then the
documents whose turn comes before the rest of the budget is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxtable.llm.arrow_text import prepare_session
from voxtable.session import materialize


def count_words(text) -> F.Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(names: Sequence[str | None], cycle: Sequence[float] = (5, 2, 1)) -> list[float]:
    return [cycle[i % len(cycle)] for i in range(len(names))]


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` times all sizes by weight; none gets over ``most`` times its size, the rest share the excess."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), share * sizes.sum()
    while free.any():
        part = np.where(free, left * weights / weights[free].sum(), 0)
        over = free & (part > most * sizes)
        if not over.any():
            targets[free] = part[free]
            break
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        free &= ~over
    return targets.tolist()


def mix_sources(docs: DataFrame, weigh: Callable[[Sequence[str | None]], list[float]] = cyclic_weights, share: float = 1.5,
                most: float = 2.0, seed: int = 7, id_column: str = "doc_id", source_column: str = "source",
                size_column: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (words its source should give) and ``taken`` (words taken of this row).

    ``weigh`` gets the sources in code-point order, null last, and returns
    their weights. A source's ``taken`` add up to its target, rounded; the one
    document at the cut gives a part of its words. The same rows and seed give
    the same mix. Rows of size 0 or null give nothing, and null is a source of
    its own. One row per source is held on the driver.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    docs = docs.drop("source_size", "target", "taken")
    size, source = F.coalesce(F.col(size_column).cast("long"), F.lit(0)), F.col(source_column)
    keyed = docs.withColumns({"__size": size, "__key": F.xxhash64(F.lit(seed), id_column)})
    order = [source, F.col("__key"), F.col(id_column), F.col("__size")]
    schema = StructType.fromDDL("__part long, __before long")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words of the same source before each row of this task; rows come sorted by source."""
        from pyspark import TaskContext

        part, last, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column(source_column).dictionary_encode(null_encoding="encode")
            code, sizes = names.indices.to_numpy(), batch.column("__size").to_numpy(zero_copy_only=False)
            ends, held = np.cumsum(sizes), names.dictionary.to_pylist()
            first = np.flatnonzero(np.diff(code, prepend=-1))
            base = (ends - sizes)[first]
            if last is not None and held[code[0]] == last[0]:
                base[0] -= total
            before = ends - sizes - np.repeat(base, np.diff(first, append=len(code)))
            last, total = (held[code[-1]],), int(before[-1] + sizes[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(code), part)), pa.array(before)],
                                             [*batch.schema.names, "__part", "__before"])

    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    table = materialize(ranged.mapInArrow(number, StructType([*ranged.schema.fields, *schema.fields])), "mix-order")
    parts = table.groupBy(source.alias("__source"), F.col("__part").alias("__file")).agg(F.sum("__size").alias("n"))
    parts = materialize(parts.select("*", (F.sum("n").over(Window.partitionBy("__source").orderBy("__file")) - F.col("n")).alias("__start")), "mix-parts")
    totals = parts.groupBy("__source").agg(F.sum("n")).collect()
    totals = sorted(((s, int(n)) for s, n in totals), key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [n for _, n in totals]
    targets = target_sizes(sizes, weigh([s for s, _ in totals]), share, most)
    rows = [(s, n, t, *divmod(round(t), n or 1)) for (s, n), t in zip(totals, targets)]
    budgets = spark.createDataFrame(rows, "__name string, source_size long, target double, __passes long, __rest long")
    found = (table.join(F.broadcast(parts.drop("n")), source.eqNullSafe(F.col("__source")) & (F.col("__part") == F.col("__file")))
             .join(F.broadcast(budgets), source.eqNullSafe(F.col("__name"))))
    rest = F.greatest(F.lit(0), F.least(F.col("__size"), F.col("__rest") - F.col("__start") - F.col("__before")))
    return found.withColumn("taken", (F.col("__passes") * F.col("__size") + rest).cast("long")).select(*docs.columns, "source_size", "target", "taken")


def repeat_by_mix(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", source_column: str = "source",
                  seed: int = 7, **options) -> DataFrame:
    """``docs`` mixed by number of words: one row for each time that a document is taken.

    The mix is worked out on ids and sizes alone. In the order of its hashed ids, each source is
    taken whole some times and once more up to a cut, so one row for each source tells
    every document how often it is taken, and texts stay where they are. The document at
    the cut counts if half of it or more is taken. Rows that share an id and a size are taken alike.
    ``options`` are those of :func:`mix_sources`.
    """
    words = count_words(F.col(text_column))
    sized = materialize(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size")), "mix-sizes")
    mixed = materialize(mix_sources(sized, seed=seed, id_column="id", **options), "mix")
    place = lambda id_, size: F.struct(F.xxhash64(F.lit(seed), id_).alias("key"), F.col(id_).alias("id"), F.col(size).alias("size"))
    passes = F.floor(F.sum("taken") / F.greatest(F.max("source_size"), F.lit(1))).cast("int")
    totals = mixed.groupBy(F.col("source").alias("__source")).agg(passes.alias("__passes"))
    rest = F.col("taken") - F.col("__passes") * F.col("size")
    last = F.max(F.when(rest > 0, F.struct(place("id", "size").alias("at"), (2 * rest >= F.col("size")).alias("counts"))))
    cuts = mixed.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("__source"))).groupBy("__source", "__passes").agg(last.alias("__last"))
    taken = docs.withColumn("__words", words).join(F.broadcast(materialize(cuts, "mix-cuts")), F.col(source_column).eqNullSafe(F.col("__source")))
    own, at = place(id_column, "__words"), F.col("__last.at")
    once_more = F.when(own < at, 1).when(own == at, F.col("__last.counts").cast("int")).otherwise(0)
    times = F.when(F.col("__words") > 0, F.col("__passes") + once_more).otherwise(0)
    return taken.withColumn("__time", F.explode(F.array_repeat(F.lit(1), times))).select(*docs.columns)
