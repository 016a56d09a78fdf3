"""A table with one row for each key that micro-batches update in place.

Rows lie in buckets by key. An update writes the buckets it touches anew, in a
folder of its own, and then a manifest that names the folder of every bucket. A
manifest is a single file, which appears as a whole: readers see the table before
an update or after it, never half of one. Each manifest carries its batch's number,
so a batch that is repeated after a restart changes nothing.

    path/rows/version=N/bucket=K/...     the rows of bucket K as batch N left them
    path/manifests/version=N/...         (bucket, rows_version) for every bucket

Older versions stay, for readers that have begun with them; whoever runs the
table may remove those that no recent manifest names. A table belongs to the
checkpoint of one stream, as another one would number its batches anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (rows of the touched buckets, changes) -> new rows of the touched buckets
Merge = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """Rows of ``schema``, bucketed by the hash of ``bucket_by`` (a column of the key)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket_by: str, buckets: int = 32) -> None:
        self.spark, self.path, self.schema = spark, path, schema
        self.bucket = F.pmod(F.xxhash64(bucket_by), F.lit(buckets)).cast("int")

    def _manifest(self) -> tuple[int, dict[int, int]]:
        """The latest version (-1 for none) and where each bucket's rows are."""
        try:
            manifests = self.spark.read.parquet(f"{self.path}/manifests")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return -1, {}
        version = manifests.agg(F.max("version")).first()[0]
        named = manifests.where((F.col("version") == version) & F.col("bucket").isNotNull()).collect()
        return version, {r.bucket: r.rows_version for r in named}

    def _read(self, buckets: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/rows/version={v}/bucket={b}" for b, v in sorted(buckets.items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths \
            else self.spark.createDataFrame([], self.schema)

    def rows(self) -> DataFrame:
        """The table as the latest complete update left it."""
        return self._read(self._manifest()[1])

    def update(self, changes: DataFrame, batch: int, merge: Merge) -> None:
        """Merge the changes of a batch. Only buckets that hold a changed key are read and written."""
        version, buckets = self._manifest()
        if batch <= version:
            return
        changes = changes.persist()
        try:
            touched = {r.bucket for r in changes.select(self.bucket.alias("bucket")).distinct().collect()}
            old = self._read({b: v for b, v in buckets.items() if b in touched})
            (merge(old, changes).withColumn("bucket", self.bucket).repartition("bucket")
             .write.partitionBy("bucket").mode("overwrite").parquet(f"{self.path}/rows/version={batch}"))
        finally:
            changes.unpersist()
        manifest = sorted((buckets | dict.fromkeys(touched, batch)).items()) or [(None, None)]
        (self.spark.createDataFrame(manifest, "bucket int, rows_version bigint").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/manifests/version={batch}"))


def summed(keys: list[str], **totals: Callable) -> Merge:
    """A merge that keeps one row for each key, each other column put together by an aggregate."""
    def merge(old: DataFrame, changes: DataFrame) -> DataFrame:
        return old.unionByName(changes).groupBy(*keys).agg(*[f(c).alias(c) for c, f in totals.items()])
    return merge
