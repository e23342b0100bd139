"""A corpus table with one row for each key, kept in hash buckets.

A batch of new rows rewrites only the buckets that its keys fall into. New bucket files go
to a folder of their own, and a small list, written last, says which folder holds
each bucket. A stopped merge therefore leaves the table as it was, and
readers never see half of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtable.operators.curate import LATEST_ORDER, latest_per_key
from voxtable.operators.layout import gathered
from voxtable.session import folder_names, materialize, unique_name

BUCKET = "__bucket"


class KeyedTable:
    """The table under ``path``; it is created by the first merge, with ``buckets`` buckets for good."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ("utt_id",),
                 order: Sequence[str] = LATEST_ORDER, buckets: int = 64):
        self.spark, self.path, self.keys, self.order, self.buckets = spark, path.rstrip("/"), list(keys), list(order), buckets

    def folders(self) -> dict[int, str]:
        """The folder of each bucket that holds rows, by the latest finished merge."""
        done = [v for v in self._versions() if "_SUCCESS" in folder_names(self.spark, f"{self.path}/versions/{v}")]
        if not done:
            return {}
        rows = self.spark.read.parquet(f"{self.path}/versions/{done[-1]}").collect()
        self.buckets = rows[0]["buckets"]
        return {r["bucket"]: r["folder"] for r in rows}

    def _versions(self) -> list[str]:
        return sorted(folder_names(self.spark, f"{self.path}/versions"))

    def read(self) -> DataFrame:
        """All rows; an error if nothing was merged yet."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"no merged table under {self.path!r}")
        return self._read(folders)

    def _read(self, folders: dict[int, str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{folder}/{BUCKET}={b}" for b, folder in sorted(folders.items())))

    def merge(self, batch: DataFrame) -> list[int]:
        """Add rows; per key the greatest by ``order`` wins. Returns the buckets that were rewritten.

        Merging a batch twice, or batches in another order, gives the same table. Two merges
        at once are an error for the one that ends last.
        """
        folders, versions = self.folders(), self._versions()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        new = materialize(latest_per_key(batch, self.keys, self.order), "merge-batch")
        touched = sorted(r[0] for r in new.select(bucket).distinct().collect())
        if not touched:
            return []
        held = {b: folders[b] for b in touched if b in folders}
        rows = new
        if held:
            rows = latest_per_key(self._read(held).select(*new.columns).union(new), self.keys, self.order)
        folder = unique_name("rows")
        gathered(rows.withColumn(BUCKET, bucket), [BUCKET]).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        listed = [(b, f, self.buckets) for b, f in sorted((folders | dict.fromkeys(touched, folder)).items())]
        version = int(versions[-1]) + 1 if versions else 0
        self.spark.createDataFrame(listed, "bucket int, folder string, buckets int").coalesce(1).write.parquet(f"{self.path}/versions/{version:08d}")
        return touched
