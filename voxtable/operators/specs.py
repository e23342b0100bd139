"""Keyword bin specifications: which labels and edges each keyword uses.

A spec table has one row per ``(spec_name, measure, group_value)`` with the
measure's ``source_column``, its ascending ``edges`` (null when the edges are
to be fitted) and its ``labels``, lowest bin first. A spec is a handful of rows,
so it is read to the driver and turned into literal expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.operators.binning import spec_problems

SPEC_SCHEMA = T.StructType([
    T.StructField("spec_name", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("group_value", T.StringType()),
    T.StructField("source_column", T.StringType()),
    T.StructField("edges", T.ArrayType(T.DoubleType())),
    T.StructField("labels", T.ArrayType(T.StringType())),
])


@dataclass(frozen=True)
class BinEntry:
    measure: str
    group_value: str | None
    source_column: str
    edges: list[float] | None
    labels: list[str]

    @property
    def mode(self) -> str:
        return "stored" if self.edges is not None else "fit"


class BinSpec:
    """The entries of one spec, keyed by ``(measure, group_value)``."""

    def __init__(self, name: str, entries: list[BinEntry]):
        self.name = name
        self.entries = {(e.measure, e.group_value): e for e in entries}

    def get(self, measure: str, group_value: str | None = None) -> BinEntry | None:
        return self.entries.get((measure, group_value))

    def groups(self, measure: str) -> dict[str | None, BinEntry]:
        return {g: e for (m, g), e in self.entries.items() if m == measure}

    def measures(self) -> list[str]:
        return sorted({m for m, _ in self.entries})

    def labels(self, measure: str) -> list[str]:
        entries = self.groups(measure)
        if not entries:
            raise KeyError(f"spec {self.name} has no measure {measure}")
        return next(iter(entries.values())).labels


def spec_rows(bin_specs: DataFrame, spec_name: str) -> DataFrame:
    return bin_specs.where(F.col("spec_name") == spec_name)


def read_bin_spec(bin_specs: DataFrame, spec_name: str, validate: bool = True) -> BinSpec:
    """Read one spec to the driver; with ``validate`` fail naming every invalid row.

    A row is invalid when its stored edges are not ``k + 1`` strictly
    ascending values for ``k`` labels, or when the spec holds several rows for
    the same keyword and group (the spec would be ambiguous).
    """
    rows = spec_rows(bin_specs, spec_name).collect()
    if not rows:
        raise ValueError(f"no bin spec named {spec_name!r}")
    entries = [BinEntry(r["measure"], r["group_value"], r["source_column"],
                        list(r["edges"]) if r["edges"] is not None else None,
                        list(r["labels"] or [])) for r in rows]
    if validate:
        bad = [f"{e.measure}/{e.group_value}: {p}" for e in entries
               if (p := spec_problems(e.edges, e.labels))]
        seen: dict[tuple, int] = {}
        for e in entries:
            seen[(e.measure, e.group_value)] = seen.get((e.measure, e.group_value), 0) + 1
        bad += [f"{m}/{g}: {n} rows for one keyword and group" for (m, g), n in seen.items() if n > 1]
        if bad:
            raise ValueError(f"bin spec {spec_name!r} has invalid rows: " + "; ".join(bad))
    return BinSpec(spec_name, entries)


def load_bin_spec(bin_specs: DataFrame, spec_name: str) -> DataFrame:
    """The rows of one spec with their label count and mode (``stored`` or ``fit``).

    Fails, naming every invalid row, when stored edges are not ``k + 1``
    strictly ascending values for ``k`` labels.
    """
    read_bin_spec(bin_specs, spec_name, validate=True)
    return spec_rows(bin_specs, spec_name).select(
        "measure", "group_value", "source_column", "edges", "labels",
        F.size("labels").cast("int").alias("n_labels"),
        F.when(F.col("edges").isNotNull(), F.lit("stored")).otherwise(F.lit("fit")).alias("mode"))


def spec_to_frame(spark: SparkSession, spec_name: str, entries: list[BinEntry]) -> DataFrame:
    """A spec (e.g. fitted edges) as a spec-table DataFrame, ready to save."""
    data = [(spec_name, e.measure, e.group_value, e.source_column,
             [float(v) for v in e.edges] if e.edges is not None else None, list(e.labels))
            for e in entries]
    return spark.createDataFrame(data, SPEC_SCHEMA)


def save_bin_spec(df: DataFrame, path: str) -> None:
    """Save a spec table (one small file) to a new folder; reading it back gives the same spec."""
    df.coalesce(1).write.mode("errorifexists").parquet(path)
