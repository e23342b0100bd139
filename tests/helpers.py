"""Comparison helpers for query results."""

from __future__ import annotations

import math


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows, expected_cols):
    assert df.columns == list(expected_cols)
    got = as_multiset(tuple(r) for r in df.collect())
    exp = as_multiset(expected_rows)
    assert len(got) == len(exp)
    assert got == exp
