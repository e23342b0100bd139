"""Column expressions for measure columns, which may hold null and NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is null or NaN (both count as a missing measure)."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def present_double(c: str | Column) -> Column:
    """The value as double, or null when it is null or NaN (NaN would poison ``avg``)."""
    c = col_of(c)
    return F.when(is_present(c), c.cast("double"))
