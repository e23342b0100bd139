"""Contiguous shards of equal size, cut from the prefix sums of all row sizes.

Training readers stream one shard each, so shards should take equally long to
read. Rows keep their order; each row goes to the shard in whose stretch of
the corpus its middle lies. A shard's size is thus within one
row of an equal share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.llm.running_sums import running_sums
from voxtable.session import materialize


def balanced_shards(rows: DataFrame, shards: int, size_column: str = "size", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    Shards follow ``order``, null first. Rows that are equal in it may be dealt
    to neighbouring shards, so copies never upset the balance. Null and
    negative sizes count as 0. Columns of ``rows`` named ``shard`` or ``slot``
    are replaced. An empty table gives an empty result.
    """
    kept = rows.drop("shard", "slot")
    sized = materialize(kept.withColumns({"__size": F.greatest(F.coalesce(F.col(size_column).cast("long"), F.lit(0)), F.lit(0)),
                                          "__one": F.lit(1).cast("long")}), "shard-sizes")
    total = sized.agg(F.sum("__size")).first()[0] or 1
    middle = F.col("__size_before") + F.col("__size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(float(total)))).cast("int")
    placed = running_sums(sized, order, ["__size", "__one"]).withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("__one_before").alias("__first"))
    return (placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("__one_before") - F.col("__first"))
            .select(*kept.columns, "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int, text_column: str = "text", order: Sequence[str] = ("doc_id",)) -> None:
    """Write whole documents as folders ``shard=<n>`` of about equal size in UTF-8 bytes; ``path`` must be new."""
    sized = docs.withColumn("__bytes", F.octet_length(text_column) + 1)
    balanced_shards(sized, shards, "__bytes", order).drop("__bytes").write.partitionBy("shard").parquet(path)
