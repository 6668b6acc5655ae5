"""Bucket aggregations: calendar histograms, top terms per bucket and their remainders.

Counts are exact.  Every count is a grouped aggregate with map-side partial aggregation, so a hot key
(one room holding a large share of the stays) costs one partial row per input partition.  Top terms per
bucket use a window with a group limit, which keeps only the best rows of each bucket per partition
before the shuffle; bucket totals come from a separate small aggregate so the limit stays in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.scalar import bucket_key, bucket_key_as_string, bucket_start
from staylens.operators.ranking import top_k_per_group
from staylens.session import materialize

_STEP = {"year": "INTERVAL 1 YEAR", "month": "INTERVAL 1 MONTH"}


def bucket_range(df: DataFrame, bucket_col: str, interval: str) -> DataFrame:
    """Every bucket start from the first to the last present in ``bucket_col`` (one row each).

    The size is bounded by the span of the dates, not by the number of rows.
    """
    bounds = df.agg(F.min(bucket_col).alias("_lo"), F.max(bucket_col).alias("_hi")).filter(F.col("_lo").isNotNull())
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr(_STEP[interval]))).alias(bucket_col))


def date_histogram(df: DataFrame, field: str, interval: str = "year", count_name: str = "doc_count") -> DataFrame:
    """Rows per UTC calendar bucket of a date column, empty buckets between first and last as 0.

    Null dates are skipped.  Output: ``bucket`` (date), ``key`` (epoch ms), ``key_as_string``, count.
    """
    counts = (
        df.filter(F.col(field).isNotNull())
        .groupBy(bucket_start(field, interval).alias("bucket"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    buckets = bucket_range(counts, "bucket", interval)
    filled = buckets.join(F.broadcast(counts), "bucket", "left")
    return filled.select(
        "bucket",
        bucket_key("bucket").alias("key"),
        bucket_key_as_string("bucket").alias("key_as_string"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
    )


def term_counts(df: DataFrame, parents: list[str], field: str, count_name: str = "room_count") -> DataFrame:
    """Rows per (parents, non-null ``field``) value."""
    return (
        df.filter(F.col(field).isNotNull())
        .groupBy(*parents, field)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def nested_terms(
    counts: DataFrame, parents: list[str], field: str, size: int = 10, count_name: str = "room_count",
    tiebreak: Column | None = None,
) -> DataFrame:
    """The ``size`` most frequent values of ``field`` within each parent bucket, with ``rank``.

    Ties go by ``tiebreak`` ascending (default: the value as text, so "20" precedes "3").
    """
    tb = tiebreak if tiebreak is not None else F.col(field).cast("string")
    return top_k_per_group(counts, parents, [F.col(count_name).desc(), tb.asc(), F.col(field).asc()], size)


def terms_remainder(counts: DataFrame, kept: DataFrame, parents: list[str], count_name: str = "room_count") -> DataFrame:
    """Per parent bucket: counted rows with a non-null value minus the rows under the kept values."""
    total = counts.groupBy(*parents).agg(F.sum(count_name).alias("_total"))
    kept_sum = kept.groupBy(*parents).agg(F.sum(count_name).alias("_kept"))
    return total.join(kept_sum, parents, "left").select(
        *parents, (F.col("_total") - F.coalesce(F.col("_kept"), F.lit(0))).cast("bigint").alias("sum_other_doc_count")
    )


def terms_top_n(df: DataFrame, field: str, size: int = 10, count_name: str = "room_count") -> DataFrame:
    """Most frequent values over the whole input with ``rank`` and the remainder on every row."""
    counts = term_counts(df.withColumn("_all", F.lit(0)), ["_all"], field, count_name)
    kept = nested_terms(counts, ["_all"], field, size, count_name)
    rest = terms_remainder(counts, kept, ["_all"], count_name)
    return kept.join(rest, "_all", "inner").drop("_all")


def value_count(df: DataFrame, field: str, name: str = "value_count") -> DataFrame:
    """Number of non-null values of ``field`` (not distinct); one row, 0 on empty input."""
    return df.agg(F.count(F.col(field)).cast("bigint").alias(name))


def total_hits(df: DataFrame, predicate: Column | None = None, name: str = "hits") -> DataFrame:
    """Number of rows matching ``predicate`` (all rows when None); one row, 0 when none match."""
    matched = df.filter(predicate) if predicate is not None else df
    return matched.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def histogram_with_top_terms(
    df: DataFrame, date_field: str, term_field: str, interval: str = "year", size: int = 10
) -> DataFrame:
    """Calendar buckets of ``date_field``, each with its ``size`` most frequent ``term_field`` values.

    One row per (bucket, rank); a bucket with no ranked value gives one row with null rank, value and count.
    Columns: key, key_as_string, doc_count, rank, <term_field>, room_count, sum_other_doc_count.
    """
    counts = (
        df.filter(F.col(date_field).isNotNull())
        .groupBy(bucket_start(date_field, interval).alias("bucket"), F.col(term_field))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_terms_report(materialize(counts), term_field, interval, size)


def top_terms_report(counts: DataFrame, term_field: str, interval: str = "year", size: int = 10) -> DataFrame:
    """The bucket report from counts ``(bucket, <term_field> or null, n)`` (rows with n = 0 are ignored)."""
    counts = counts.filter(F.col("n") > 0)
    per_bucket = counts.groupBy("bucket").agg(F.sum("n").cast("bigint").alias("doc_count"))
    buckets = bucket_range(per_bucket, "bucket", interval)
    hist = buckets.join(F.broadcast(per_bucket), "bucket", "left").select(
        "bucket", bucket_key("bucket").alias("key"), bucket_key_as_string("bucket").alias("key_as_string"),
        F.coalesce(F.col("doc_count"), F.lit(0)).cast("bigint").alias("doc_count"),
    )
    term = counts.filter(F.col(term_field).isNotNull()).withColumnRenamed("n", "room_count")
    kept = nested_terms(term, ["bucket"], term_field, size)
    rest = terms_remainder(term, kept, ["bucket"])
    return (
        hist.join(kept, "bucket", "left")
        .join(rest, "bucket", "left")
        .select(
            "key", "key_as_string", "doc_count",
            F.col("rank").cast("int").alias("rank"),
            F.col(term_field),
            F.col("room_count").cast("bigint").alias("room_count"),
            F.coalesce(F.col("sum_other_doc_count"), F.lit(0)).cast("bigint").alias("sum_other_doc_count"),
        )
    )
