"""Joins that stay balanced when one key holds a large share of the rows.

``frequent_keys`` estimates the hot keys of a table from a sample: keys holding at least ``min_share`` of
the sampled rows.  There can be at most ``1 / min_share`` of them, so the result has a proven bound and may
be broadcast.  The sample is counted once and stored, so both sides of a join see the same hot keys.  The estimate
only decides where work is spread; it never changes a join's result.

``salted_join`` joins a large side to a side with one row per key.  Rows of the large side whose key is hot
get a salt in ``[0, salts)`` from a hash of ``salt_by`` (deterministic, so a retried task sends every row
to the same place); the other side's rows for hot keys are repeated once per salt.  The join then runs on
(key, salt), so a hot key's rows are spread over ``salts`` tasks instead of one.  Rows without a key match nothing
and are spread in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize


def frequent_keys(df: DataFrame, key: str, fraction: float = 0.01, min_share: float = 0.001, seed: int = 7) -> DataFrame:
    """Keys holding at least ``min_share`` of a sample of ``df`` (one column ``key``, at most 1/min_share rows)."""
    sample = df.select(key).filter(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = materialize(sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = max(1.0, min_share * total)
    return counts.filter(F.col("_n") >= F.lit(threshold)).select(key)


def salted_join(
    big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner",
    hot: DataFrame | None = None, salt_by: list[str] | None = None, salts: int = 32,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key``, hot keys spread over ``salts`` tasks.

    ``small`` must have at most one row per key.  ``how`` is inner, left, left_semi or left_anti; the
    result has the columns the plain join would have (``small_key`` dropped for inner and left).
    """
    if hot is None:
        return _plain(big, small, big_key, small_key, how)
    hot_keys = F.broadcast(hot.select(F.col(hot.columns[0]).alias("_hot_key")).distinct().withColumn("_hot", F.lit(True)))
    salt_cols = salt_by or big.columns
    tagged = big.join(hot_keys, big[big_key] == hot_keys["_hot_key"], "left")
    tagged = tagged.withColumn(
        "_salt",
        F.when(F.col("_hot") | F.col(big_key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))).otherwise(F.lit(0)),
    ).drop("_hot_key", "_hot")
    spread = small.join(hot_keys, small[small_key] == hot_keys["_hot_key"], "left")
    spread = spread.withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
                  .otherwise(F.array(F.lit(0).cast("bigint")))),
    ).drop("_hot_key", "_hot")
    right = spread.select(*[F.col(c).alias(f"_r_{c}") for c in spread.columns])
    cond = (tagged[big_key] == right[f"_r_{small_key}"]) & (tagged["_salt"] == right["_r__salt"])
    joined = tagged.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_salt")
    keep = [F.col(c) for c in big.columns] + [
        F.col(f"_r_{c}").alias(c) for c in small.columns if c != small_key
    ]
    return joined.select(*keep)


def _plain(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str) -> DataFrame:
    joined = big.join(small, big[big_key] == small[small_key], how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(small[small_key])
