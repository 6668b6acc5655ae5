"""The room and stay collections: current documents, validation and rewriting one collection.

A stored collection holds every stored version of a document (``loaded_at`` says when); the current
collection is the latest version per ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.validation import key_repeats, null_violations, rule_violations
from staylens.operators.versions import latest_versions
from staylens.sources import collections as store
from staylens.sources.tables import ROOM_COLUMNS, STAY_COLUMNS, read_table
from staylens.session import new_run_folder


def current_stays(stays: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest stored version of each stay; ``columns`` limits what is carried (and scanned)."""
    cols = columns or STAY_COLUMNS
    cols = ["doc_id", *[c for c in cols if c not in ("doc_id", "loaded_at")], "loaded_at"]
    return latest_versions(stays.select(*cols), "doc_id", "loaded_at", cols)


def current_rooms(rooms: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest stored version of each room."""
    cols = columns or ROOM_COLUMNS
    cols = ["doc_id", *[c for c in cols if c not in ("doc_id", "loaded_at")], "loaded_at"]
    return latest_versions(rooms.select(*cols), "doc_id", "loaded_at", cols)


def read_current_stays(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or STAY_COLUMNS
    needed = sorted(set(cols) | {"doc_id", "loaded_at"}, key=STAY_COLUMNS.index)
    return current_stays(read_table(spark, root, "stay_docs", needed), needed)


def read_current_rooms(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or ROOM_COLUMNS
    needed = sorted(set(cols) | {"doc_id", "loaded_at"}, key=ROOM_COLUMNS.index)
    return current_rooms(read_table(spark, root, "room_docs", needed), needed)


STAY_STAR_FIELDS = ["client_id", "card", "arriving_date", "staying_period", "services", "room_id"]


def validate_stay_collection(stays: DataFrame) -> DataFrame:
    """Every rule a stored stay row breaks against the fixed star-schema layout.

    Rules: ``null_<column>`` per null field, ``repeated_key`` when a doc_id has several rows (copies
    included), ``bad_nights`` when staying_period is below 1.  ``count`` = rows of the doc_id breaking it.
    """
    nulls = null_violations(stays, "doc_id", STAY_STAR_FIELDS)
    bad = rule_violations(stays, "doc_id", {"bad_nights": F.col("staying_period") < 1})
    repeats = key_repeats(stays, "doc_id", "repeated_key")
    return nulls.unionByName(bad).unionByName(repeats)


def recreate_room_collection(rooms: DataFrame, root: str) -> DataFrame:
    """Write the current rooms as the ``room`` collection under ``root``, replacing only that collection."""
    current = current_rooms(rooms, ["doc_id", "description", "day_price", "loaded_at"])
    docs = current.select(F.col("doc_id").cast("string").alias("_id"), "description", "day_price")
    return store.recreate_collection(docs, root, "room")


# ---- jobs over stored tables ------------------------------------------------------------------


def run_current_stays(spark: SparkSession, root: str) -> DataFrame:
    return read_current_stays(spark, root)


def run_current_rooms(spark: SparkSession, root: str) -> DataFrame:
    return read_current_rooms(spark, root)


def run_validate_stay_collection(spark: SparkSession, root: str) -> DataFrame:
    return validate_stay_collection(read_table(spark, root, "stay_docs"))


def run_recreate_room_collection(spark: SparkSession, root: str) -> DataFrame:
    """Recreate the room collection in a fresh collection root that also holds a stay collection.

    The stay collection is written first and read back afterwards, so the result shows it untouched.
    """
    out = new_run_folder(spark, "collections")
    stays = read_current_stays(spark, root)
    store.recreate_collection(stays.withColumn("_id", F.col("doc_id").cast("string")), out, "clients")
    rooms = read_table(spark, root, "room_docs")
    recreate_room_collection(rooms, out)
    return store.scan_collection(spark, out, "room")


# ---- SQL stating the same results (DuckDB dialect), used as an independent check ----------------

CURRENT_STAYS_SQL = """
SELECT doc_id, client_id, card, arriving_date, staying_period, services, room_id, loaded_at
FROM stay_docs
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC) = 1
"""

CURRENT_ROOMS_SQL = """
SELECT doc_id, description, day_price, loaded_at
FROM room_docs
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC) = 1
"""

VALIDATE_STAY_COLLECTION_SQL = """
WITH flags AS (
  SELECT doc_id, unnest([
    CASE WHEN client_id IS NULL THEN 'null_client_id' END,
    CASE WHEN card IS NULL THEN 'null_card' END,
    CASE WHEN arriving_date IS NULL THEN 'null_arriving_date' END,
    CASE WHEN staying_period IS NULL THEN 'null_staying_period' END,
    CASE WHEN services IS NULL THEN 'null_services' END,
    CASE WHEN room_id IS NULL THEN 'null_room_id' END,
    CASE WHEN staying_period < 1 THEN 'bad_nights' END]) AS rule
  FROM stay_docs
)
SELECT doc_id, rule, count(*) AS count FROM flags WHERE rule IS NOT NULL GROUP BY doc_id, rule
UNION ALL
SELECT doc_id, 'repeated_key' AS rule, count(*) AS count FROM stay_docs GROUP BY doc_id HAVING count(*) > 1
"""

# Current stays (cs) and current rooms (cr) as common table expressions for the SQL checks.
CURRENT_CTES = """
cs AS (SELECT * FROM stay_docs
       QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC) = 1),
cr AS (SELECT * FROM room_docs
       QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC) = 1)
"""
