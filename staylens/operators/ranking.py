"""Ranks and serial numbers over whole tables without a single-task window.

``number_rows`` gives consecutive numbers 1, 2, ... in a total order, optionally restarting per group:

1. range-partition on (group, order) and sort inside each partition, so partitions hold consecutive
   slices of the order;
2. tag each row with its partition and its position inside the partition, and save the tagged rows with
   ``checkpoint()`` in the shared checkpoint folder, so both later reads see the same slicing even after
   a lost executor or adaptive partition coalescing;
3. count rows per (partition, group) -- a table with at most partitions + groups rows -- and turn the
   counts into starting offsets with a window over that small table;
4. join the offsets back: number = offset + position - first position of the group in the partition.

Nothing gathers the rows of a whole group into one task, and a hot group is spread over many range
partitions.  Small results (top-k after a limit) can use a plain window instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import work_root

_PID = "_rank_pid"
_POS = "_rank_pos"


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str = "rank",
    group: list[str] | None = None,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: consecutive integers from ``start`` following ``order`` (within ``group``).

    ``order`` should be a total order (end it with a unique key) for repeatable numbers.  ``start`` may be a
    literal or a column of a one-row DataFrame already joined in.
    """
    group = list(group or [])
    spark = df.sparkSession
    work_root(spark)
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first"))
    w = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = _join_offsets(tagged, offsets, group)
    numbered = joined.withColumn(name, (start_col + F.col("_offset") + F.col(_POS) - F.col("_first")))
    return numbered.drop(_PID, _POS, "_offset", "_first")


def _join_offsets(tagged: DataFrame, offsets: DataFrame, group: list[str]) -> DataFrame:
    """Join on partition id and group columns, treating null group values as equal."""
    o = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in offsets.columns])
    if not group:
        o = F.broadcast(o)  # one row per partition, so the numbered rows stay where they are
    cond = tagged[_PID] == o[f"_o_{_PID}"]
    for g in group:
        cond = cond & tagged[g].eqNullSafe(o[f"_o_{g}"])
    out = tagged.join(o, cond, "inner")
    return out.select(*tagged.columns, F.col("_o__offset").alias("_offset"), F.col("_o__first").alias("_first"))


def rank_small(df: DataFrame, order: list[Column], name: str = "rank", group: list[str] | None = None) -> DataFrame:
    """``row_number`` for results already bounded in size (a top-k after a limit)."""
    w = Window.partitionBy(*(group or [])).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    Planned as a window with a group limit: each input partition first keeps its own best ``k`` rows per
    group, so only ``k`` rows per group and partition cross the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
