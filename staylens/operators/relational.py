"""Relational operators: equi-joins, grouped counts, ordering, top-k, lookups and SQL over views.

Joins are left to the optimizer.  With adaptive execution on, a sort-merge join turns into a broadcast
join only when the measured size of a side is under the broadcast threshold, and skewed partitions (a
room holding a tenth of the stays) are split.  Where only counts per key are needed, callers aggregate
the large side first, so the join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.ranking import rank_small


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str, how: str = "inner") -> DataFrame:
    """Equi-join of a fact to a dimension on ``fact.fk = dim.pk``; the dimension key column is dropped."""
    return fact.join(dim, fact[fk] == dim[pk], how).drop(dim[pk])


def grouped_count(df: DataFrame, keys: list[str], column: str | None = None, name: str = "count") -> DataFrame:
    """``COUNT(column)`` (non-null values) or ``COUNT(*)`` per group."""
    counted = F.count(F.col(column)) if column else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.cast("bigint").alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The best ``k`` rows by ``order`` with ``rank`` 1..k; planned as a take-ordered (no full sort)."""
    return rank_small(df.orderBy(*order).limit(k), order, name)


def lookup_by_key(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (pushed to the scan when ``df`` is a table read)."""
    return df.filter(F.col(column) == F.lit(value))


def exclude_key(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` differs from ``value``."""
    return df.filter(F.col(column) != F.lit(value))


def project(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Select and rename: ``project(df, Room_id="room_id")``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def preview(df: DataFrame, n: int = 10, order: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows; pass ``order`` for a repeatable choice."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)
