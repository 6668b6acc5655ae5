"""Result sinks: aggregation results saved as JSON records, read back with their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_result_json(df: DataFrame, path: str) -> str:
    """Write one JSON record per row (nested arrays and structs kept), overwriting ``path``."""
    df.write.mode("overwrite").json(path)
    return path


def read_result_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records back with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)
