"""Bin-index expressions: a measure value to the index of its keyword bin.

Bins are right-closed and out-of-range values clamp: with edges
``e0 < e1 < ... < ek`` and ``n`` edges strictly below ``x``, the index is
``min(max(n - 1, 0), k - 1)``, which equals the number of inner edges
``e1 .. e(k-1)`` strictly below ``x``. A value on an edge takes the lower bin,
so neither ``Bucketizer`` nor ``width_bucket`` (both upper-bin) fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtable.functions.measures import col_of, is_present


def bin_index_literal(value: str | Column, edges: Sequence[float],
                      on_nan: str | None = None) -> Column:
    """Bin index for edges known on the driver, as a ``CASE`` chain (whole-stage codegen).

    Null or NaN gives null; ``on_nan="last"`` gives NaN the last bin instead.
    """
    x = col_of(value).cast("double")
    k = len(edges) - 1
    inner = list(edges[1:k])
    expr = None
    for i, e in enumerate(inner):
        cond = x <= F.lit(float(e))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    expr = F.lit(k - 1) if expr is None else expr.otherwise(F.lit(k - 1))
    out = F.when(is_present(x), expr.cast("int"))
    if on_nan == "last":
        out = F.when(F.isnan(x), F.lit(k - 1)).otherwise(out)
    return out


def bin_index_array(value: str | Column, edges: str | Column) -> Column:
    """Bin index when each row carries its own edges (per-group fits): inner edges below x."""
    x = col_of(value).cast("double")
    e = col_of(edges)
    inner = F.slice(e, 2, F.size(e) - 2)
    idx = F.size(F.filter(inner, lambda v: v < x))
    return F.when(is_present(x) & e.isNotNull(), idx.cast("int"))


def label_at(index: Column, labels: Sequence[str] | Column) -> Column:
    """The label for a 0-based bin index (null index gives null)."""
    arr = F.array(*[F.lit(s) for s in labels]) if not isinstance(labels, Column) else labels
    return F.when(index.isNotNull(), F.element_at(arr, index + 1))


def equal_width_edges(lo: Column, hi: Column, k: int) -> Column:
    """``k + 1`` edges ``i * ((hi - lo) / k) + lo`` with the last edge exactly ``hi``."""
    step = (hi - lo) / F.lit(float(k))
    return F.when(lo.isNotNull() & hi.isNotNull(), F.transform(
        F.sequence(F.lit(0), F.lit(k)),
        lambda i: F.when(i == k, hi).otherwise(i.cast("double") * step + lo)))


def equal_width_edges_py(lo: float | None, hi: float | None, k: int) -> list[float] | None:
    """Driver-side twin of :func:`equal_width_edges` with the same operation order."""
    if lo is None or hi is None:
        return None
    step = (hi - lo) / k
    return [i * step + lo for i in range(k)] + [hi]
