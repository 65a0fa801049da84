"""Tables kept in buckets of keys, so that a change rewrites the buckets it touches and no others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.bronze import published_versions

#: So many tasks can write one bucket; adaptive execution merges them for small tables.
PARTS = 32


class BucketedTable:
    """A table under ``root`` whose rows lie in buckets by a hash of ``keys``.

    A write brings new copies of some buckets.  Afterwards a small list, which is a single file, names the current
    copy of every bucket; so readers see a write whole or not at all, and the data they read is never replaced.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, keys: Sequence[Column], buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        self.part = F.pmod(F.xxhash64(*keys), F.lit(buckets * PARTS))  # all of a part lies in one bucket

    def versions(self) -> list[str]:
        """Names of complete writes, oldest first."""
        return published_versions(self.spark, f"{self.root}/lists")

    def copies(self, version: str | None) -> dict[int, str]:
        """Bucket -> the write that made its current copy, as of a version (one row for each bucket)."""
        if version is None:
            return {}
        listed = self.spark.read.schema("bucket int, copy string").parquet(f"{self.root}/lists/{version}")
        return {r["bucket"]: r["copy"] for r in listed.collect()}

    def read(self, version: str | None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows as of a version, of some buckets or of all; None stands for the time before the first write."""
        found = {b: copy for b, copy in self.copies(version).items() if buckets is None or b in buckets}
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/rows/{c}/bucket={b}" for b, c in sorted(found.items())])

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that rows belong to."""
        return [r[0] for r in rows.select(self.bucket).distinct().collect()]

    def write(self, rows: DataFrame, changed: Sequence[int], version: str, before: str | None) -> None:
        """Make ``rows`` the whole content of the ``changed`` buckets; the others stay as they were at ``before``."""
        placed = rows.withColumn("bucket", self.bucket).repartition(self.part)
        path = f"{self.root}/rows/{version}"
        placed.write.mode("overwrite").partitionBy("bucket").parquet(path)
        filled = self.spark.read.schema("bucket int").parquet(path).select("bucket").distinct().collect() if changed else []
        copies = {b: copy for b, copy in self.copies(before).items() if b not in changed}
        copies |= {r["bucket"]: version for r in filled}
        self.spark.createDataFrame(list(copies.items()), "bucket int, copy string").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/lists/{version}")
