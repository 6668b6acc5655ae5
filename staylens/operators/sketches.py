"""Approximate aggregates: mergeable sketches of frequent values, and distinct counts.

A sketch of frequent values keeps at most ``tracked`` counters, however many different values it has seen, and sketches of
smaller buckets merge into larger ones.  So months can be counted once, stored, and added up to years or quarters.  An
estimate is never below the true count, and above it by at most ``ERROR_FACTOR / tracked`` of the rows counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import top_k_per_group

TRACKED = 98_304
ERROR_FACTOR = 2.625


def value_sketches(df: DataFrame, bucket: str, field: str, tracked: int = TRACKED) -> DataFrame:
    """Per bucket: its rows (``doc_count``), those with a value (``value_count``) and the sketch of the values."""
    return df.groupBy(bucket).agg(
        F.count(F.lit(1)).alias("doc_count"), F.count(field).alias("value_count"),
        F.expr(f"approx_top_k_accumulate(`{field}`, {tracked}) FILTER (WHERE `{field}` IS NOT NULL)").alias("sketch"),
    )


def merge_sketches(sketches: DataFrame, bucket: Column, tracked: int = TRACKED) -> DataFrame:
    """The sketches of larger buckets, named by ``bucket``, as if their rows had been counted together."""
    return sketches.groupBy(bucket.alias("bucket")).agg(
        F.sum("doc_count").alias("doc_count"), F.sum("value_count").alias("value_count"),
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"),
    )


def top_sketched_values(sketches: DataFrame, field: str, size: int = 10, tracked: int = TRACKED) -> DataFrame:
    """Per ``bucket`` the most frequent values: bucket, <field>, room_count, error, rank.

    The true count lies between ``room_count`` and ``room_count + error``.  Values too rare to be told from noise, with at
    most twice the error, may be missing.
    """
    error = F.floor(F.col("value_count") * F.lit(ERROR_FACTOR / tracked))
    values = sketches.select("bucket", error.alias("error"), F.explode(F.expr(f"approx_top_k_estimate(sketch, {tracked})")).alias("v"))
    counts = values.select("bucket", F.col("v.item").alias(field), F.greatest(F.col("v.count") - F.col("error"), F.lit(0)).alias("room_count"), "error")
    return top_k_per_group(counts, ["bucket"], [F.desc("room_count"), F.col(field).cast("string").asc()], size)


def approx_distinct(df: DataFrame, keys: list[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``column`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias("approx_distinct"))
