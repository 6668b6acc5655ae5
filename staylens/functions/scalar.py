"""Scalar column expressions used across the collections, the star schema and the graph.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flatten_newlines(col: str | Column) -> Column:
    """Each newline becomes one space; other spaces are kept as they are (runs are not collapsed)."""
    return F.replace(_c(col), F.lit("\n"), F.lit(" "))


def cast_key(col: str | Column, to: str = "bigint") -> Column:
    """Cast a key: ``bigint`` for table keys, ``string`` for the decimal text used as a document id."""
    return _c(col).cast(to)


def parse_date(col: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; text that is not a real date in ``fmt`` gives null."""
    return F.try_to_date(_c(col), fmt)


def join_array(col: str | Column, sep: str = " ") -> Column:
    """Array of strings to one string joined by ``sep`` (an empty array gives "")."""
    return F.array_join(_c(col), sep)


def stringify_array(col: str | Column) -> Column:
    """Array of strings written as ``[a, b]``: stored order, comma and space between, ``[]`` when empty."""
    return F.concat(F.lit("["), F.array_join(_c(col), ", "), F.lit("]"))


def stay_cost(days: str | Column, price: str | Column) -> Column:
    """Nights times day price as a 64-bit integer (null if either is null)."""
    return _c(days).cast("bigint") * _c(price).cast("bigint")


def bucket_start(col: str | Column, interval: str = "year") -> Column:
    """First day of the UTC calendar bucket (``year`` or ``month``) holding a date."""
    return F.trunc(_c(col), interval)


def bucket_key(bucket: str | Column) -> Column:
    """Bucket start as epoch milliseconds at UTC midnight."""
    return F.unix_date(_c(bucket)).cast("bigint") * F.lit(MS_PER_DAY)


def bucket_key_as_string(bucket: str | Column) -> Column:
    """Bucket start as ISO text: ``yyyy-MM-ddT00:00:00.000Z``."""
    return F.date_format(_c(bucket), "yyyy-MM-dd'T'00:00:00.000'Z'")


def room_id_text(col: str | Column) -> Column:
    """Room id as decimal text, the order used when equally frequent rooms are ranked."""
    return _c(col).cast("string")
