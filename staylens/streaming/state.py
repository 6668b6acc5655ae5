"""Stored collections fed by a stream of changed documents, readable at any time.

A ``VersionStore`` records, per micro-batch, the latest version of every document in it
(``<root>/changes/batch_id=<n>``, overwritten when the batch is replayed, so every batch takes effect once).
The current collection is the latest version per key over the stored changes, so an older version that arrives late
changes nothing.  These files are the whole state of a stream: none of it is held in memory between batches.

After ``compact_every`` batches, and then each time their number has doubled, the whole current collection is
written as a snapshot (``<root>/snapshots/upto=<n>``, listed in a small manifest).  Reads start from the newest
snapshot and add only the change files after it.  So a read covers at most about as many batches as the snapshot
does, and all snapshots together cost no more than a few times the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.versions import latest_versions


class VersionStore:
    """Latest version per ``key`` by the ``order`` columns, stored as per-batch change files."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], order: list[str], schema: T.StructType,
                 compact_every: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order = order
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.compact_every = compact_every

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/snapshots/_manifest"

    def _read(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _changes(self) -> DataFrame:
        with_batch = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        df = self._read(self.changes_path, with_batch)
        return df if df is not None else self.spark.createDataFrame([], with_batch)

    def _snapshot_before(self, before_batch: int | None) -> int | None:
        manifest = self._read(self.manifest_path, T.StructType([T.StructField("upto", T.LongType())]))
        if manifest is None:
            return None
        if before_batch is not None:
            manifest = manifest.filter(F.col("upto") < F.lit(before_batch))
        return manifest.agg(F.max("upto")).first()[0]

    def current(self, before_batch: int | None = None, snapshot_before: int | None = None) -> DataFrame:
        """The current collection, optionally as it stood before batch ``before_batch``.

        ``snapshot_before`` limits which snapshots may be used (by default those before ``before_batch``).
        """
        changes = self._changes()
        if before_batch is not None:
            changes = changes.filter(F.col("batch_id") < F.lit(before_batch))
        upto = self._snapshot_before(snapshot_before if snapshot_before is not None else before_batch)
        rows = changes.select(*self.columns)
        if upto is not None:
            snapshot = self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/upto={upto}")
            rows = snapshot.unionByName(changes.filter(F.col("batch_id") > F.lit(upto)).select(*self.columns))
        return self._latest(rows)

    def _latest(self, rows: DataFrame) -> DataFrame:
        ordered = rows.withColumn("_version", F.struct(*self.order))
        others = [c for c in self.columns if c not in self.order]
        latest = latest_versions(ordered, self.key, "_version", ["_version", *others])
        return latest.select(*[F.col(f"_version.{c}").alias(c) if c in self.order else F.col(c) for c in self.columns])

    def _snapshot_due(self, batches: int) -> bool:
        """Whether ``batches`` is ``compact_every`` times a power of two."""
        if not self.compact_every or batches % self.compact_every:
            return False
        times = batches // self.compact_every
        return times & (times - 1) == 0

    def record(self, versions: DataFrame, batch_id: int) -> None:
        """Store the latest version per key of one batch of ``versions`` (replaying a batch rewrites the same files)."""
        self._latest(versions.select(*self.columns)).write.mode("overwrite").parquet(f"{self.changes_path}/batch_id={batch_id}")
        if self._snapshot_due(batch_id + 1):
            snapshot = f"{self.root}/snapshots/upto={batch_id}"
            # Built without the snapshot being (re)written, so a replayed batch can overwrite it.
            self.current(before_batch=batch_id + 1, snapshot_before=batch_id).write.mode("overwrite").parquet(snapshot)
            entry = self.spark.createDataFrame([(batch_id,)], "upto BIGINT").coalesce(1)
            entry.write.mode("append").parquet(self.manifest_path)
