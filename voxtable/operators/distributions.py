"""Distribution-based binning and reports: equal-frequency labels and histograms.

Equal-frequency labels use exact linearly interpolated quantiles per group
(:mod:`voxtable.operators.ranks`), selected by rank, so a shard holding a third
of the corpus is spread over many tasks. Corpus-wide approximate quantiles use
``percentile_approx``, whose sketch is bounded whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.functions.binning import bin_index_array, bin_index_literal, label_at
from voxtable.functions.measures import present_double
from voxtable.operators.binning import clip_condition
from voxtable.operators.lookup import derived_lookup, join_lookup
from voxtable.operators.ranks import exact_quantiles

# Seven speaking-rate labels for equal-frequency relabelling, slowest first.
RATE_QUANTILE_LABELS = ["very slowly", "slowly", "slightly slowly", "moderate speed",
                        "slightly fast", "fast", "very fast"]


def quantile_edges(df: DataFrame, value_col: str, group: Sequence[str], q: int = 7,
                   decimals: int = 9) -> DataFrame:
    """Per group, ``q + 1`` edges: exact quantiles at ``i / q``, or equal width on ties.

    If any two quantile edges are equal once rounded the group falls back to ``q``
    equal-width bins from min to max. Edges are rounded to ``decimals``.
    """
    probs = [i / q for i in range(q + 1)]
    stats = exact_quantiles(df, value_col, list(group), probs).select(
        *group, F.col("quantiles").alias("__qs"), F.col("quantiles")[0].alias("__min"),
        F.col("quantiles")[q].alias("__max"))
    tied = F.size(F.array_distinct(F.transform("__qs", lambda e: F.round(e, decimals)))) < q + 1
    width = (F.col("__max") - F.col("__min")) / F.lit(float(q))
    equal = F.transform(F.sequence(F.lit(0), F.lit(q)),
                        lambda i: F.when(i == q, F.col("__max"))
                        .otherwise(i.cast("double") * width + F.col("__min")))
    edges = F.when(tied, equal).otherwise(F.col("__qs"))
    return stats.select(*group, F.transform(edges, lambda e: F.round(e, decimals)).alias("edges"))


def quantile_labels(df: DataFrame, value_col: str = "speaking_rate", group: Sequence[str] = ("shard",),
                    labels: Sequence[str] = tuple(RATE_QUANTILE_LABELS), decimals: int = 9,
                    index_col: str = "bin", label_col: str = "label") -> DataFrame:
    """Label each row with its equal-frequency bin within its group (right-closed, min in bin 0).

    Rows with a null or NaN value get null labels and do not count.
    """
    group = list(group)
    edges = derived_lookup(quantile_edges(df, value_col, group, len(labels), decimals), "quantile_edges")
    joined = df.join(edges.withColumnRenamed("edges", "__edges"), on=group, how="left")
    idx = bin_index_array(F.round(present_double(value_col), decimals), "__edges")
    return joined.withColumns({index_col: idx, label_col: label_at(idx, list(labels))}).drop("__edges")


def approx_quantile_edges(df: DataFrame, value_col: str, q: int = 7,
                          accuracy: int = 10000) -> tuple[list[float] | None, int]:
    """Corpus-wide approximate quantile edges at ``i / q`` with exact min and max.

    One aggregation with a bounded sketch; returns the edges and the value count.
    """
    x = present_double(value_col)
    inner = [i / q for i in range(1, q)]
    r = df.agg(F.percentile_approx(x, inner, accuracy).alias("qs"), F.min(x).alias("mn"),
               F.max(x).alias("mx"), F.count(x).alias("n")).first()
    if r["n"] == 0:
        return None, 0
    return [r["mn"], *list(r["qs"]), r["mx"]], r["n"]


def approx_quantile_table(df: DataFrame, value_col: str = "speaking_rate", q: int = 7,
                          accuracy: int = 10000) -> DataFrame:
    """``(idx, edge, n_rows)``: approximate equal-frequency edges and the count in each bin.

    Bin ``idx >= 1`` holds the values in ``(edge[idx-1], edge[idx]]`` (bin 1
    also holds the minimum); ``idx = 0`` carries the minimum with no rows.
    """
    edges, _ = approx_quantile_edges(df, value_col, q, accuracy)
    x = present_double(value_col)
    if edges is None:
        idx = F.lit(None).cast("int")
        edges = [None] * (q + 1)
    else:
        # Values map to bins 1..q: one plus the inner edges strictly below the value.
        idx = bin_index_literal(x, [edges[0], *edges[1:q], edges[q]]) + 1
    agg = df.agg(*[F.count_if(idx == i).alias(f"b{i}") for i in range(1, q + 1)])
    rows = [F.struct(F.lit(0).alias("idx"), F.lit(edges[0]).cast("double").alias("edge"),
                     F.lit(0).cast("bigint").alias("n_rows"))]
    rows += [F.struct(F.lit(i).alias("idx"), F.lit(edges[i]).cast("double").alias("edge"),
                      F.col(f"b{i}").cast("bigint").alias("n_rows")) for i in range(1, q + 1)]
    return agg.select(F.inline(F.array(*rows)))


def histogram_table(df: DataFrame, column: str = "snr", t: float | None = 3.5, buckets: int = 100,
                    group_col: str | None = None) -> DataFrame:
    """Bucket counts of a measure before and after clipping, every bucket present.

    Per group, the range is min..max of the group's present values; bucket
    ``floor((x - min) / width)`` with the maximum in the last bucket. ``raw``
    counts all values and ``clipped`` those kept by the sigma-clip rule.
    """
    x = present_double(column)
    g = F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")
    vals = df.select(g.alias("group"), x.alias("__x")).where(F.col("__x").isNotNull())
    stats = vals.groupBy("group").agg(F.min("__x").alias("__min"), F.max("__x").alias("__max"),
                                      F.avg("__x").alias("__m"), F.stddev_pop("__x").alias("__s"))
    stats = derived_lookup(stats, "histogram_stats")
    width = (F.col("__max") - F.col("__min")) / F.lit(float(buckets))
    joined = join_lookup(vals, stats, ["group"], how="inner", null_safe=True)
    bucket = F.when(width > 0, F.least(F.floor((F.col("__x") - F.col("__min")) / width),
                                       F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")
    keep = clip_condition(F.col("__x"), F.col("__m"), F.col("__s"), t)
    counts = joined.groupBy("group", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(keep).alias("clipped"))
    grid = stats.select("group", "__min", width.alias("__w"),
                        F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    full = join_lookup(grid, counts, ["group", "bucket"], how="left", null_safe=True)
    lower = F.col("__min") + F.col("bucket") * F.col("__w")
    upper = F.col("__min") + (F.col("bucket") + 1) * F.col("__w")
    stage = F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.coalesce(F.col("raw"), F.lit(0)).alias("n")),
        F.struct(F.lit("clipped").alias("stage"), F.coalesce(F.col("clipped"), F.lit(0)).alias("n"))))
    return (full.select("group", "bucket", lower.alias("lower"), upper.alias("upper"), stage.alias("s"))
            .select(F.col("s.stage").alias("stage"), "group", F.col("bucket").cast("int").alias("bucket"),
                    "lower", "upper", F.col("s.n").cast("bigint").alias("n")))
