"""Stored tables that stream jobs keep current, one version for each group of keys.

A table is split into buckets by a hash of its key. A batch writes the buckets
it touches as a new version and then adds one entry for each to the table's
manifest. Readers take each bucket's entry written last, so they see a batch wholly
or not at all, and a batch that is repeated after a failure starts from what
was there before it. Nothing is overwritten; older versions stay until the
folder's owner removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "batch long, written long, bucket int, version string"


@dataclass(frozen=True)
class BucketStore:
    """Tables under ``path`` that share one split into ``buckets``; size them so that a bucket fits a task."""

    spark: SparkSession
    path: str
    buckets: int = 32

    def bucket(self, *key: str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST)

    def holds(self, batch: int) -> bool:
        """Whether ``batch`` was written before."""
        return not self.manifest().where(F.col("batch") == batch).isEmpty()

    def versions(self, before: int | None = None) -> dict[int, str]:
        """The version of each bucket that was written last, by batches before ``before`` if given: at most ``buckets`` entries."""
        entries = self.manifest()
        if before is not None:
            entries = entries.where(F.col("batch") < before)
        return {r["bucket"]: r["version"] for r in entries.groupBy("bucket").agg(F.max_by("version", "written").alias("version")).collect()}

    def read(self, table: str, schema: str, versions: dict[int, str]) -> DataFrame:
        """The rows of ``table`` in the given versions of buckets."""
        if not versions:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path}/{table}/version={v}" for v in sorted(set(versions.values()))]
        rows = self.spark.read.schema(f"{schema}, version string, bucket int").option("basePath", f"{self.path}/{table}").parquet(*folders)
        current = F.concat_ws("/", "bucket", "version").isin([f"{b}/{v}" for b, v in versions.items()])
        return rows.where(current).drop("version", "bucket")

    def read_all(self, table: str, schema: str) -> DataFrame:
        """The rows that every batch wrote to ``table``, for tables to which batches only add."""
        last = self.manifest().groupBy("batch").agg(F.max_by("version", "written").alias("version")).collect()  # one row for each batch
        if not last:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, version string, bucket int").option("basePath", f"{self.path}/{table}")
        return rows.parquet(*(f"{self.path}/{table}/version={r['version']}" for r in last)).drop("version", "bucket")

    def new_version(self, batch: int) -> str:
        return f"{batch}-{uuid.uuid4().hex}"

    def write_table(self, name: str, version: str, rows: DataFrame) -> None:
        """Write ``rows``, with their column ``bucket``, as a version that readers do not see before it is published."""
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{name}/version={version}")

    def publish(self, batch: int, touched: list[int], version: str) -> None:
        """Make ``version`` the newest content of the buckets in ``touched``."""
        written = (self.manifest().agg(F.max("written")).first()[0] or 0) + 1
        entries = self.spark.createDataFrame([(batch, written, b, version) for b in touched], MANIFEST)
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def write(self, batch: int, touched: list[int], tables: dict[str, DataFrame]) -> None:
        """Make ``tables``, whose column ``bucket`` lies in ``touched``, the newest content of those buckets."""
        version = self.new_version(batch)
        for name, rows in tables.items():
            self.write_table(name, version, rows)
        self.publish(batch, touched, version)
