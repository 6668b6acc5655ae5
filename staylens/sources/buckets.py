"""Collections kept in key buckets, of which a merge rewrites only those that it touches.

Documents are dealt to buckets by a hash of their key.  Each bucket is a folder of its own and is never changed once
written: a merge writes new folders for the buckets of incoming documents and lists them beside the untouched old ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.versions import upsert_documents
from staylens.sources.manifest import newest_parts, save_parts

#: Documents of one bucket, about, when a collection is first written.
BUCKET_ROWS = 500_000
LEAST_BUCKETS = 16


class BucketStore:
    """One state of a collection: the folder of each bucket that holds documents."""

    def __init__(self, spark: SparkSession, key: str, buckets: int, paths: dict[int, str], schema):
        self.spark, self.key, self.buckets, self.paths, self.schema = spark, key, buckets, paths, schema

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def read(self, which: set[int] | None = None) -> DataFrame:
        """All documents, or those of some buckets."""
        paths = [path for number, path in self.paths.items() if which is None or number in which]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def lookup(self, value) -> DataFrame:
        """The document with one key, read from its bucket alone."""
        number = self.spark.range(1).select(F.lit(value).cast(self.schema[self.key].dataType).alias(self.key)).select(self.bucket()).first()[0]
        return self.read({number}).filter(F.col(self.key) == F.lit(value))

    def merge(self, incoming: DataFrame, folder: str, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> BucketStore:
        """The collection with ``incoming`` documents merged in; changed buckets are written below ``folder``.

        ``combine`` makes one table of old and incoming documents; by default the latest ``loaded_at`` per key wins.
        """
        touched = {row[0] for row in incoming.select(self.bucket()).distinct().collect()}
        old = self.read(touched)
        merged = combine(old, incoming) if combine else upsert_documents(old, incoming, self.key, "loaded_at")
        written = _write(merged.select(self.schema.names), self.bucket(), folder) if touched else {}
        kept = {number: path for number, path in self.paths.items() if number not in touched}
        return BucketStore(self.spark, self.key, self.buckets, kept | written, self.schema).save(folder)

    def save(self, folder: str) -> BucketStore:
        save_parts(self.spark, folder, [(-self.buckets, ""), *self.paths.items()])
        return self


def _write(docs: DataFrame, bucket: Column, folder: str) -> dict[int, str]:
    path = f"{folder.rstrip('/')}/data-{uuid.uuid4().hex[:12]}"
    docs.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(path)
    stored = docs.sparkSession.read.parquet(path).select("bucket").distinct().collect()
    return {row[0]: f"{path}/bucket={row[0]}" for row in stored}


def write_buckets(docs: DataFrame, folder: str, key: str, buckets: int | None = None) -> BucketStore:
    """Store ``docs`` (one row per ``key``) as a collection in key buckets."""
    buckets = buckets or max(LEAST_BUCKETS, -(-docs.count() // BUCKET_ROWS))
    store = BucketStore(docs.sparkSession, key, buckets, {}, docs.schema)
    store.paths = _write(docs, store.bucket(), folder)
    return store.save(folder)


def open_buckets(spark: SparkSession, folder: str, key: str) -> BucketStore | None:
    """The newest state of the collection saved in ``folder``, or None."""
    parts = newest_parts(spark, folder)
    if parts is None:
        return None
    (buckets, _), *paths = parts
    schema = spark.read.parquet(paths[0][1]).schema if paths else None
    return BucketStore(spark, key, -buckets, dict(paths), schema) if schema else None
