"""A keyed Parquet table written by upserts, one version folder per write.

Each write lands the changed rows of one micro-batch in its own folder
``version=<n>``, overwriting that folder if the batch is replayed, so a
replay leaves the table unchanged. Reading takes, per key, the row of the
highest version. Writes never rewrite earlier versions, so their cost is
proportional to the change, not to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


class UpsertTable:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION}={int(version)}"

    def seed(self, rows: DataFrame) -> None:
        """Write the initial contents as version 0."""
        rows.write.mode("overwrite").parquet(self._version_path(0))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch of changed rows (at most one per key) as version ``batch_id + 1``."""
        changes.write.mode("overwrite").parquet(self._version_path(batch_id + 1))

    def upsert_batches(self, changes: DataFrame, batch: str = "batch_id") -> None:
        """Write the changes of many batches at once, each as its own version; other versions stay.

        A batch goes to one file, and only a very large one to several.
        """
        (changes.withColumn(VERSION, F.col(batch) + 1).drop(batch).hint("rebalance", VERSION)
         .write.partitionBy(VERSION).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def read_batches(self, spark: SparkSession, batch: str = "batch_id") -> DataFrame:
        """What each batch wrote, with the number of the batch; the initial contents are no batch."""
        raw = spark.read.parquet(self.path).where(F.col(VERSION) > 0)
        return raw.select((F.col(VERSION) - 1).cast("long").alias(batch), *[c for c in raw.columns if c != VERSION])

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Current contents: per key, the row of its latest version.

        With ``before_batch``, the contents as they were before that batch's
        write, which makes a replayed batch see the same starting point.
        """
        raw = spark.read.parquet(self.path)
        if before_batch is not None:
            raw = raw.filter(F.col(VERSION) < before_batch + 1)
        values = [c for c in raw.columns if c not in self.keys and c != VERSION]
        latest = raw.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(VERSION)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
