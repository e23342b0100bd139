"""Joining derived lookup tables (per-speaker, per-shard, per-gender) back onto rows.

A lookup table derived from the corpus is first written to shared scratch
storage, so its real size is known from the filesystem. Under a byte bound it
is broadcast and the large side is never shuffled; above it the join falls
back to a shuffle join, where adaptive execution splits skewed keys (one
speaker may hold a third of the corpus). Fixed lookup files are checked by a
bounded row count instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.session import materialize_sized

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# Largest derived lookup (compressed Parquet on disk) that is broadcast.
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``small`` only if it has at most ``max_rows`` rows.

    ``small`` should be cheap to count: a materialised table or a fixed lookup
    file. The ``limit`` keeps the check bounded even when it is not.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def derived_lookup(df: DataFrame, name: str,
                   max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialise a derived lookup and return it broadcast-hinted when its written size allows.

    The size is read from the filesystem after the write, so the check costs
    no extra job; a larger lookup is joined by shuffle instead.
    """
    table, size = materialize_sized(df, name)
    return F.broadcast(table) if size <= max_bytes else table


def join_lookup(big: DataFrame, small: DataFrame, keys: Sequence[str],
                how: str = "left", null_safe: bool = False) -> DataFrame:
    """Join a lookup onto rows by ``keys``, keeping the big side's key columns."""
    keys = list(keys)
    if not null_safe:
        return big.join(small, on=keys, how=how)
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__lk_{k}")
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"__lk_{k}"])
        cond = c if cond is None else cond & c
    out = big.join(renamed, on=cond, how=how)
    return out.drop(*[f"__lk_{k}" for k in keys])
