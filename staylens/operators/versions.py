"""Document versions: keep the latest stored version of each key.

A collection keeps every stored version of a document; the current collection is the latest version per
key.  The reduction is an aggregate of ``max(struct(order, other columns))`` per key: partial aggregation
collapses repeated versions and exact copies inside each input partition before the shuffle, so a key or
a group of copies holding a large share of the rows never reaches one task whole.  The struct also orders
by the remaining columns, so rows tied on ``order`` resolve the same way on every run and every retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | list[str], order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    ``columns`` limits the carried columns (the scan then reads only those); by default all columns are
    kept.  Output columns keep the input's order and types.  Rows whose ``order`` is null lose to any
    dated row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = columns if columns is not None else [c for c in df.columns]
    carried = [c for c in wanted if c not in keys and c != order]
    packed = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in carried])
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    out_cols = [c for c in wanted if c in keys or c == order or c in carried]
    return reduced.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in out_cols])


def upsert_documents(current: DataFrame, incoming: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """Merge ``incoming`` versions into ``current``: per key the newest version replaces the others whole.

    Columns missing on one side become null there; a field null in the winning version stays null.
    """
    merged = current.unionByName(incoming, allowMissingColumns=True)
    return latest_versions(merged, key, order, columns=merged.columns)
