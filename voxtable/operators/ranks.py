"""Exact order statistics per group without holding a group in one task.

A shard may hold a third of the corpus, so values are not gathered by group.
Equal values are counted first; the distinct ones are range-partitioned by
``(group, value)``, which spreads a large group over many tasks. Running counts
within each partition, plus the counts of the partitions before it, say which
ranks every value covers, and one aggregation picks the values asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtable.functions.measures import present_double
from voxtable.operators.lookup import derived_lookup, join_lookup
from voxtable.session import materialize


def values_at_ranks(df: DataFrame, value_col: str, group: Sequence[str],
                    ranks: Callable[[Column], list[Column]]) -> DataFrame:
    """``(group..., __n, __v0, __v1, ...)``: each group's number of present values, and those at the requested ranks.

    ``ranks(n)`` gives the 0-based ranks in terms of the group's count ``n``.
    """
    group = list(group)
    values = (df.select(*group, present_double(value_col).alias("__x")).where(F.col("__x").isNotNull())
              .groupBy(*group, "__x").agg(F.count(F.lit(1)).alias("__c")))
    # Written once, so that every reader sees a value in the same part.
    parts = materialize(values.repartitionByRange(*group, "__x").withColumn("__part", F.spark_partition_id()), "ordered_values")
    by_group = Window.partitionBy(*group)
    counts = parts.groupBy("__part", *group).agg(F.sum("__c").alias("__c"))
    before = F.sum("__c").over(by_group.orderBy("__part")) - F.col("__c")
    offsets = derived_lookup(counts.select("__part", *group, before.alias("__before"), F.sum("__c").over(by_group).alias("__n")),
                             "rank_offsets")
    upto = F.sum("__c").over(Window.partitionBy("__part", *group).orderBy("__x"))
    placed = join_lookup(parts.withColumn("__upto", upto), offsets, ["__part", *group], how="inner", null_safe=True)
    end = F.col("__before") + F.col("__upto")
    picks = [F.max(F.when((end - F.col("__c") <= r) & (r < end), F.col("__x"))).alias(f"__v{i}")
             for i, r in enumerate(ranks(F.col("__n")))]
    return placed.groupBy(*group, "__n").agg(*picks)


def exact_quantiles(df: DataFrame, value_col: str, group: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``(group..., quantiles array<double>)``: linearly interpolated quantiles, as ``percentile`` gives."""
    at = [(F.col("__n") - 1) * F.lit(float(p)) for p in probs]
    picked = values_at_ranks(df, value_col, group, lambda n: [end for pos in at for end in (F.floor(pos), F.ceil(pos))])
    quantiles = []
    for i, pos in enumerate(at):
        low, high = F.col(f"__v{2 * i}"), F.col(f"__v{2 * i + 1}")
        quantiles.append(low + (high - low) * (pos - F.floor(pos)))
    return picked.select(*group, F.array(*quantiles).alias("quantiles"))


def lower_median(df: DataFrame, value_col: str, group: Sequence[str]) -> DataFrame:
    """``(group..., median)``: the smallest value with at least half of the group's values at or below it."""
    picked = values_at_ranks(df, value_col, group, lambda n: [F.ceil(n / 2) - 1])
    return picked.select(*group, F.col("__v0").alias("median"))
