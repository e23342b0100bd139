"""Fitting and applying keyword bins.

Fitting follows one rule everywhere: take the present values (neither null nor
NaN), sigma-clip them with the population standard deviation and a strict
bound, and cut ``[lo, hi]`` of the kept values into ``k`` equal-width bins.
Clipping only shapes the fit; every row is labelled, outliers included.

Global fits reduce the data with two aggregations whose one-row results
(mean, std, then min and max) come to the driver, so labelling is one
projection with literal edges. Grouped fits (per gender, per shard) keep the
statistics as a small materialised table joined back by group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtable.functions.binning import (bin_index_array, bin_index_literal,
                                        equal_width_edges, equal_width_edges_py,
                                        label_at)
from voxtable.functions.measures import col_of, present_double
from voxtable.operators.lookup import derived_lookup, join_lookup


@dataclass(frozen=True)
class Fit:
    """A fitted bin range: edges plus the kept range and clipping statistics."""

    edges: list[float] | None
    lo: float | None
    hi: float | None
    mean: float | None
    std: float | None
    n_values: int
    n_kept: int


def split_filter(split_col: str | Column, leading: str | Sequence[str] | None) -> Column | None:
    """Rows whose split contains one of the leading strings (``''`` or ``None``: all rows)."""
    if leading is None:
        return None
    names = [leading] if isinstance(leading, str) else list(leading)
    if any(n == "" for n in names) or not names:
        return None
    c = col_of(split_col)
    cond = None
    for n in names:
        part = c.contains(n)
        cond = part if cond is None else cond | part
    return cond


def clip_condition(x: Column, mean: Column, std: Column, t: float | None) -> Column:
    """Sigma-clip rule: keep ``|x - mean| < t * std``; ``t=None`` or ``std == 0`` keeps all."""
    if t is None:
        return F.lit(True)
    return (std == 0) | (F.abs(x - mean) < F.lit(float(t)) * std)


def sigma_clip(df: DataFrame, column: str, t: float | None = 3.5,
               group: str | Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` lies strictly within ``t`` population stds of the mean.

    Rows with a null or NaN value are dropped. With ``group`` the statistics are
    per group, and a null group is a group of its own.
    """
    x = present_double(column)
    present = df.where(x.isNotNull())
    groups = [group] if isinstance(group, str) else list(group or [])
    if not groups:
        if t is None:
            return present
        row = present.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")).first()
        if row["m"] is None:
            return present
        return present.where(clip_condition(x, F.lit(row["m"]), F.lit(row["s"]), t))
    stats = present.groupBy(*groups).agg(F.avg(x).alias("__m"), F.stddev_pop(x).alias("__s"))
    stats = derived_lookup(stats, "clip_stats")
    joined = join_lookup(present, stats, groups, how="inner", null_safe=True)
    return joined.where(clip_condition(x, F.col("__m"), F.col("__s"), t)).drop("__m", "__s")


def fit_bin_edges(df: DataFrame, column: str, k: int = 7, t: float | None = 4.0,
                  leading_split: str | Sequence[str] | None = None,
                  lower_bound: float | None = None, split_col: str = "split") -> Fit:
    """Fit ``k + 1`` equal-width edges for one measure over the whole table.

    Two aggregations, each a single partial-aggregated pass over one column:
    mean and population std, then the clipped min and max. A constant measure
    (std 0) is not clipped and gets edges from ``v - 0.5`` to ``v + 0.5``. No
    values gives null edges. A lower bound of 0 is honoured; one above the
    clipped maximum is an error.
    """
    x = present_double(column)
    vals = df.select(x.alias("x"), F.col(split_col) if split_col in df.columns else F.lit(None).alias(split_col))
    cond = split_filter(split_col, leading_split)
    if cond is not None:
        vals = vals.where(cond)
    vals = vals.where(F.col("x").isNotNull()).select("x")
    s = vals.agg(F.count("x").alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s"),
                 F.min("x").alias("mn")).first()
    n, mean, std = s["n"], s["m"], s["s"]
    if n == 0:
        return Fit(None, None, None, None, None, 0, 0)
    if std == 0:
        v = s["mn"]
        lo, hi, n_kept = v - 0.5, v + 0.5, n
    else:
        kept = vals.where(clip_condition(F.col("x"), F.lit(mean), F.lit(std), t))
        r = kept.agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
        n_kept = r["n"]
        if n_kept == 0:
            return Fit(None, None, None, mean, std, n, 0)
        lo, hi = r["lo"], r["hi"]
    if lower_bound is not None:
        if lower_bound > hi:
            raise ValueError(f"lower bound {lower_bound} lies above the fitted maximum {hi}")
        lo = float(lower_bound)
    return Fit(equal_width_edges_py(lo, hi, k), lo, hi, mean, std, n, n_kept)


def fit_group_edges(df: DataFrame, column: str, group: str | Sequence[str], k: int = 7,
                    t: float | None = 4.0, lower_bound: float | None = None) -> DataFrame:
    """Fit equal-width edges per group, as a table ``(group..., n_values, n_kept, lo, hi, edges)``.

    Groups are the distinct values of ``group`` among rows with a present value;
    a null group is a group. A group whose values are all clipped away gets
    null edges. Statistics travel as a small materialised table, so a hot group
    never lands in one task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    x = present_double(column)
    vals = df.select(*groups, x.alias("__x")).where(F.col("__x").isNotNull())
    stats = vals.groupBy(*groups).agg(
        F.count("__x").alias("n_values"), F.avg("__x").alias("mean"),
        F.stddev_pop("__x").alias("std"), F.min("__x").alias("__min"))
    stats = derived_lookup(stats, "group_fit_stats")
    kept = join_lookup(vals, stats.select(*groups, "mean", "std"), groups, how="inner", null_safe=True)
    kept = kept.where(clip_condition(F.col("__x"), F.col("mean"), F.col("std"), t))
    ranges = kept.groupBy(*groups).agg(F.count("__x").alias("n_kept"),
                                       F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
    out = join_lookup(stats, ranges, groups, how="left", null_safe=True)
    const = F.col("std") == 0
    lo = F.when(const, F.col("__min") - 0.5).otherwise(F.col("__lo"))
    hi = F.when(const, F.col("__min") + 0.5).otherwise(F.col("__hi"))
    if lower_bound is not None:
        lo = F.when(hi.isNotNull(), F.lit(float(lower_bound)))
    n_kept = F.when(const, F.col("n_values")).otherwise(F.coalesce(F.col("n_kept"), F.lit(0)))
    return out.select(*groups, "n_values", n_kept.alias("n_kept"), "mean", "std",
                      lo.alias("lo"), hi.alias("hi"),
                      equal_width_edges(lo, hi, k).alias("edges"))


def apply_bins(df: DataFrame, column: str, edges: Sequence[float] | None,
               labels: Sequence[str], label_col: str, index_col: str | None = None,
               on_nan: str | None = None) -> DataFrame:
    """Label ``column`` with literal edges; null edges (nothing to fit) give null labels."""
    if edges is None:
        idx = F.lit(None).cast("int")
    else:
        check_spec(edges, labels, label_col)
        idx = bin_index_literal(column, edges, on_nan=on_nan)
    cols = {label_col: label_at(idx, labels)}
    if index_col:
        cols = {index_col: idx, **cols}
    return df.withColumns(cols)


def apply_group_bins(df: DataFrame, column: str, edges_table: DataFrame,
                     group: str | Sequence[str], labels: Sequence[str], label_col: str,
                     index_col: str | None = None) -> DataFrame:
    """Label ``column`` with edges looked up per group from ``(group..., edges)``."""
    groups = [group] if isinstance(group, str) else list(group)
    e = edges_table.select(*groups, F.col("edges").alias("__edges"))
    joined = join_lookup(df, e, groups, how="left", null_safe=False)
    idx = bin_index_array(column, "__edges")
    cols = {label_col: label_at(idx, labels)}
    if index_col:
        cols = {index_col: idx, **cols}
    return joined.withColumns(cols).drop("__edges")


def check_spec(edges: Sequence[float], labels: Sequence[str], name: str = "") -> None:
    """Edges must be ``k + 1`` strictly ascending values for ``k`` labels."""
    problems = spec_problems(edges, labels)
    if problems:
        raise ValueError(f"invalid bin spec {name}: {problems}")


def spec_problems(edges: Sequence[float] | None, labels: Sequence[str] | None) -> str | None:
    if edges is None:
        return None
    labels = labels or []
    if len(edges) != len(labels) + 1:
        return f"{len(edges)} edges for {len(labels)} labels (need {len(labels) + 1})"
    if any(not (a < b) for a, b in zip(edges, edges[1:])):
        return "edges do not strictly ascend"
    return None


@dataclass(frozen=True)
class MeasureFit:
    """What to fit for one keyword: source column, bin count and clipping tolerance."""

    column: str
    k: int = 7
    t: float | None = 4.0


def fit_many(df: DataFrame, measures: Sequence[MeasureFit]) -> dict[str, Fit]:
    """Fit several measures over the whole table with two shared aggregations.

    The first pass computes count, mean, population std and min of every
    measure; the second the clipped min and max of every measure. Each pass is
    one partial aggregation over only the measure columns.
    """
    measures = list(measures)
    if not measures:
        return {}
    xs = {m.column: present_double(m.column) for m in measures}
    first = df.agg(*[a for i, m in enumerate(measures) for a in (
        F.count(xs[m.column]).alias(f"n{i}"), F.avg(xs[m.column]).alias(f"m{i}"),
        F.stddev_pop(xs[m.column]).alias(f"s{i}"), F.min(xs[m.column]).alias(f"mn{i}"))]).first()
    second_aggs = []
    for i, m in enumerate(measures):
        mean, std = first[f"m{i}"], first[f"s{i}"]
        if first[f"n{i}"] == 0 or std == 0:
            continue
        keep = clip_condition(xs[m.column], F.lit(mean), F.lit(std), m.t)
        kept = F.when(keep, xs[m.column])
        second_aggs += [F.count(kept).alias(f"k{i}"), F.min(kept).alias(f"lo{i}"),
                        F.max(kept).alias(f"hi{i}")]
    second = df.agg(*second_aggs).first() if second_aggs else None
    fits = {}
    for i, m in enumerate(measures):
        n, mean, std = first[f"n{i}"], first[f"m{i}"], first[f"s{i}"]
        if n == 0:
            fits[m.column] = Fit(None, None, None, None, None, 0, 0)
        elif std == 0:
            v = first[f"mn{i}"]
            fits[m.column] = Fit(equal_width_edges_py(v - 0.5, v + 0.5, m.k), v - 0.5, v + 0.5,
                                 mean, std, n, n)
        else:
            n_kept, lo, hi = second[f"k{i}"], second[f"lo{i}"], second[f"hi{i}"]
            edges = equal_width_edges_py(lo, hi, m.k) if n_kept else None
            fits[m.column] = Fit(edges, lo, hi, mean, std, n, n_kept)
    return fits


def fit_many_by_group(df: DataFrame, group: Sequence[str],
                      measures: Sequence[MeasureFit]) -> DataFrame:
    """Fit several measures per group: ``(group..., edges_<column>...)``.

    Two grouped aggregations shared by all measures; the first one's small
    result is materialised and joined back to clip. Groups are those with at
    least one row; a measure with no present value in a group gets null edges.
    """
    groups = list(group)
    measures = list(measures)
    xs = {m.column: present_double(m.column) for m in measures}
    vals = df.select(*groups, *[xs[m.column].alias(f"__x{i}") for i, m in enumerate(measures)])
    stats = vals.groupBy(*groups).agg(*[a for i, _ in enumerate(measures) for a in (
        F.avg(f"__x{i}").alias(f"__m{i}"), F.stddev_pop(f"__x{i}").alias(f"__s{i}"),
        F.min(f"__x{i}").alias(f"__mn{i}"))])
    stats = derived_lookup(stats, "group_fit_stats")
    joined = join_lookup(vals, stats, groups, how="inner", null_safe=True)
    range_aggs = []
    for i, m in enumerate(measures):
        x = F.col(f"__x{i}")
        kept = F.when(clip_condition(x, F.col(f"__m{i}"), F.col(f"__s{i}"), m.t), x)
        range_aggs += [F.min(kept).alias(f"__lo{i}"), F.max(kept).alias(f"__hi{i}")]
    ranges = joined.groupBy(*groups).agg(*range_aggs)
    out = join_lookup(stats, ranges, groups, how="left", null_safe=True)
    cols = []
    for i, m in enumerate(measures):
        const = F.col(f"__s{i}") == 0
        lo = F.when(const, F.col(f"__mn{i}") - 0.5).otherwise(F.col(f"__lo{i}"))
        hi = F.when(const, F.col(f"__mn{i}") + 0.5).otherwise(F.col(f"__hi{i}"))
        cols.append(equal_width_edges(lo, hi, m.k).alias(f"edges_{m.column}"))
    return out.select(*groups, *cols)
