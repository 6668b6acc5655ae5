"""Lists of stored parts: which folders make up the current state of a store.

A list is written whole each time and never changed, so a reader has either the old state or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_parts(spark: SparkSession, folder: str, parts: list[tuple[int, str]]) -> None:
    """Make ``parts`` (number, path) the newest list of ``folder``."""
    listed: DataFrame = spark.createDataFrame(parts, "number INT, path STRING").coalesce(1)
    listed.withColumn("saved", F.current_timestamp()).write.mode("append").parquet(f"{folder.rstrip('/')}/parts")


def newest_parts(spark: SparkSession, folder: str) -> list[tuple[int, str]] | None:
    """The newest list of ``folder`` by number, or None if it has none."""
    try:
        saved = spark.read.parquet(f"{folder.rstrip('/')}/parts")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    newest = saved.groupBy("saved").agg(F.array_sort(F.collect_list(F.struct("number", "path"))).alias("parts")).orderBy(F.desc("saved")).first()
    return [(part.number, part.path) for part in newest.parts] if newest else None
