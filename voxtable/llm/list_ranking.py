"""Positions in a linked list that is spread over a cluster.

Every element knows only its successor. Pointer jumping doubles the
distance that an element has looked ahead in each round, but stops at marked
elements, about one in 32. These make a short list of their own, which is ranked
first; the others then add their distance to the next mark. The work thus
stays in proportion to the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.session import materialize

MARK_EVERY = 32
SHORT_LIST = 4096


def distances_to_end(links: DataFrame) -> DataFrame:
    """``(id, to_end)`` for ``links`` of ``id``, ``next`` (null at the end) and ``dist`` (the step to ``next``).

    Ids are longs and occur once. Several lists may be ranked at once.
    """
    return _rank(materialize(links.select("id", "next", "dist"), "list"), 0)


def _rank(links: DataFrame, level: int) -> DataFrame:
    short = links.count() <= SHORT_LIST
    mark = lambda c: F.lit(False) if short else F.pmod(F.xxhash64(c, F.lit(level)), F.lit(MARK_EVERY)) == 0
    rests = F.col("next").isNull() | mark(F.col("next"))
    state = links
    while not state.filter(~rests).isEmpty():
        ahead = state.select(F.col("id").alias("next"), F.col("next").alias("after"), F.col("dist").alias("more"))
        moved = state.filter(~rests).join(ahead, "next").select("id", F.col("after").alias("next"), (F.col("dist") + F.col("more")).alias("dist"))
        state = materialize(state.filter(rests).union(moved), "list")
    if short:
        return state.select("id", F.col("dist").alias("to_end"))
    marks = _rank(materialize(state.filter(mark(F.col("id"))), "list"), level + 1)
    known = marks.select(F.col("id").alias("next"), F.col("to_end").alias("rest"))
    return materialize(state.join(known, "next", "left").select("id", (F.col("dist") + F.coalesce("rest", F.lit(0))).alias("to_end")), "list")
