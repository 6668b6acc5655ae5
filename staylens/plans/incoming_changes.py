"""What loading new document files would change in the stored collections, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.scalar import stringify_array
from staylens.plans.collections import read_current_rooms, read_current_stays
from staylens.plans.ingest import ROOM_FIELDS, STAY_FIELDS, accepted_documents, check_files, latest_documents
from staylens.session import materialize
from staylens.sources.tables import read_table


def field_changes(stored: DataFrame, incoming: DataFrame, fields: list[str]) -> DataFrame:
    """(doc_id, field, change, old_value, new_value) for every field in which an incoming document differs.

    Both tables have one row per ``doc_id``.  ``change`` is ``filled`` (stored null), ``wiped`` (incoming null) or
    ``changed``; a document not stored yet gives one row ``new`` without a field.
    """
    known = stored.join(incoming.select("doc_id"), "doc_id", "left_semi")
    old = known.select("doc_id", F.struct(*fields).alias("_old"))
    text = {f.name: stringify_array if isinstance(f.dataType, T.ArrayType) else lambda c: c.cast("string") for f in stored.schema}

    def entry(field: Column, change: Column, before: Column, after: Column) -> Column:
        return F.struct(field.alias("field"), change.alias("change"), before.alias("old_value"), after.alias("new_value"))

    found = []
    for name in fields:
        before, after = F.col(f"_old.{name}"), F.col(name)
        change = F.when(before.isNull(), "filled").when(after.isNull(), "wiped").otherwise("changed")
        found.append(F.when(~before.eqNullSafe(after), entry(F.lit(name), change, text[name](before), text[name](after))))
    nothing = F.lit(None).cast("string")
    new = F.array(entry(nothing, F.lit("new"), nothing, nothing))
    changes = F.when(F.col("_old").isNull(), new).otherwise(F.array_compact(F.array(*found)))
    return incoming.join(old, "doc_id", "left").select("doc_id", F.explode(changes).alias("_c")).select("doc_id", "_c.*")


def preview_incoming_changes(stays: DataFrame, rooms: DataFrame, files: DataFrame) -> DataFrame:
    """Changes that the accepted documents of ``files`` would make to the current stays and rooms; nothing is written."""
    docs = materialize(latest_documents(accepted_documents(check_files(files))).filter("doc_id is not null"))
    parts = [
        field_changes(stored, docs.filter(F.col("collection") == name).select("doc_id", *fields), fields)
        .select(F.lit(name).alias("collection"), "*")
        for name, stored, fields in (("room", rooms, ROOM_FIELDS), ("clients", stays, STAY_FIELDS))
    ]
    return parts[0].unionAll(parts[1])


def run_preview_incoming_changes(spark: SparkSession, root: str) -> DataFrame:
    return preview_incoming_changes(read_current_stays(spark, root), read_current_rooms(spark, root), read_table(spark, root, "doc_files"))
