"""Stored tables: one parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAY_COLUMNS = [
    "doc_id", "client_id", "card", "arriving_date", "staying_period", "services", "room_id", "loaded_at",
]
ROOM_COLUMNS = ["doc_id", "description", "day_price", "loaded_at"]
VECTOR_COLUMNS = ["id", "card", "arriving_date", "staying_period", "room_id", "services", "embedding"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` here lets the scan read only those columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """A short text that changes when the table's files do; only file names, sizes and times are read."""
    files = read_table(spark, root, name).select(*[f"_metadata.file_{x}" for x in ("path", "size", "modification_time")]).distinct()
    return files.agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0] or "0"


def stay_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stay_docs")


def room_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "room_docs")


def card_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_vectors")


def doc_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_files")
