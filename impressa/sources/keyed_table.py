"""A keyed table that merges rows by rewriting only the partitions they touch.

Rows live in partitions ``(hour, bucket)`` where the bucket is a hash of the
zone; a small manifest (one row per partition, at most 25 x ``buckets``)
says which version folder holds each partition.  A merge reads the touched
partitions, combines them with the incoming rows, writes them as a new
version and then writes a new manifest; readers follow the newest finished
manifest, so a failed merge never leaves a half-written table, untouched
partitions are never rewritten and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.session import attempt_path, latest_attempt

# Zone buckets per hour; size it so a partition holds a few hundred megabytes on a given cluster.
PARTITION_BUCKETS = 16


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, buckets: int = PARTITION_BUCKETS,
                 hour_col: str = "hour", zone_col: str = "zone_id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self.hour_col = hour_col
        self.zone_col = zone_col

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.zone_col)), F.lit(self.buckets)).cast("int")

    def _manifest(self) -> DataFrame | None:
        latest = latest_attempt(self.spark, f"{self.path}/manifests")
        return None if latest is None else self.spark.read.parquet(latest)

    def read(self, columns: list[str] | None = None) -> DataFrame | None:
        """The current content, or None before the first merge."""
        manifest = self._manifest()
        if manifest is None:
            return None
        parts = []
        # The manifest has one row per partition (a bounded table), so the versions it names are
        # listed on the driver and each version's partitions are picked by a broadcast semi-join.
        versions = sorted(r["version"] for r in manifest.select("version").distinct().collect())
        for version in versions:
            keys = manifest.where(F.col("version") == version).select("part_hour", "part_bucket")
            parts.append(self.spark.read.parquet(version).join(F.broadcast(keys), ["part_hour", "part_bucket"],
                                                               "left_semi"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out = out.drop("part_hour", "part_bucket")
        return out.select(*columns) if columns else out

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Upsert ``rows``: ``combine`` turns old and new rows of the touched partitions
        into the rows to keep.  Returns the whole current table."""
        tagged = rows.withColumn("part_hour", F.col(self.hour_col).cast("int")).withColumn("part_bucket",
                                                                                            self._bucket())
        touched = tagged.select("part_hour", "part_bucket").distinct()
        manifest = self._manifest()
        version = attempt_path(f"{self.path}/versions")
        if manifest is not None:
            current = self.read()
            current = (current.withColumn("part_hour", F.col(self.hour_col).cast("int"))
                       .withColumn("part_bucket", self._bucket())
                       .join(F.broadcast(touched), ["part_hour", "part_bucket"], "left_semi"))
            tagged = current.unionByName(tagged)
        combined = combine(tagged.drop("part_hour", "part_bucket"))
        # Rebalance on the partition columns: about one file per partition, and adaptive
        # execution splits a partition that a hot zone makes large.
        (combined.withColumn("part_hour", F.col(self.hour_col).cast("int")).withColumn("part_bucket", self._bucket())
         .hint("rebalance", "part_hour", "part_bucket")
         .write.partitionBy("part_hour", "part_bucket").parquet(version))
        written = touched.withColumn("version", F.lit(version))
        if manifest is not None:
            kept = manifest.join(touched, ["part_hour", "part_bucket"], "left_anti")
            written = kept.unionByName(written)
        written.coalesce(1).write.parquet(attempt_path(f"{self.path}/manifests", "m"))
        return self.read()
