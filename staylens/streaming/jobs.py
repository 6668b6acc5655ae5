"""Streaming jobs: collections and reports kept current while document versions arrive as files.

Each job reads a folder as a file stream (new files are picked up as they land) and merges every batch into a
stored collection of current versions (``state.VersionStore``).  A batch is reduced to its latest version per
document and stored under its batch id, so a replayed batch rewrites the same files, each micro-batch costs in
proportion to the batch, and memory does not grow with the collection.  An older version arriving late changes
nothing.  Progress is kept under ``checkpoint``: running a job again after a stop resumes with the files not yet
processed and never counts a file twice.  ``available_now`` processes what is there and stops; otherwise the
query keeps running and is returned.

* ``upsert_stays``: the current stay collection.
* ``arrivals_by_year``: the current arrival fields of every stay; the yearly report with top rooms is
  computed from them, so a changed stay moves out of its old year and room.
* ``room_popularity``: current stays and current rooms from two streams; a stay whose room arrives later
  counts once the room is there.
* ``ingest_documents``: raw document files parsed, checked and merged into the collections; the later
  file (by received_at, then file name, then position) wins even when it arrived first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.plans import ingest, reports, star
from staylens.streaming.state import VersionStore

ARRIVAL_FIELDS = ["doc_id", "arriving_date", "room_id", "loaded_at"]


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A parquet folder read as a stream of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _subschema(schema: T.StructType, names: list[str]) -> T.StructType:
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[n] for n in names])


def _ddl(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


# ---- current stays ------------------------------------------------------------------------------


def stays_store(spark: SparkSession, out: str, schema: T.StructType) -> VersionStore:
    return VersionStore(spark, f"{out}/stays", ["doc_id"], ["loaded_at"], schema)


def upsert_stays(spark: SparkSession, source: str, out: str, checkpoint: str, schema: T.StructType,
                 max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the current stay collection under ``out`` from stay versions landing in ``source``."""
    store = stays_store(spark, out, schema)
    return _run(file_stream(spark, source, schema, max_files), store.record, checkpoint, available_now)


def current_stays(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    return stays_store(spark, out, schema).current()


# ---- yearly arrivals with top rooms -------------------------------------------------------------


def arrivals_by_year(spark: SparkSession, source: str, out: str, checkpoint: str, schema: T.StructType,
                     max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the current arrival fields of every stay under ``out`` from stay versions in ``source``."""
    store = stays_store(spark, out, _subschema(schema, ARRIVAL_FIELDS))
    stream = file_stream(spark, source, schema, max_files).select(*ARRIVAL_FIELDS)
    return _run(stream, store.record, checkpoint, available_now)


def arrivals_report(spark: SparkSession, out: str, size: int = 10) -> DataFrame:
    """The yearly report with top rooms over the maintained current stays."""
    sub = _ddl(spark, "doc_id BIGINT, arriving_date DATE, room_id BIGINT, loaded_at TIMESTAMP")
    return reports.arrivals_by_year(stays_store(spark, out, sub).current(), size)


# ---- stays per existing room --------------------------------------------------------------------

VERSION_SCHEMA = "kind STRING, doc_id BIGINT, room_id BIGINT, description STRING, day_price INT, loaded_at TIMESTAMP"


def popularity_store(spark: SparkSession, out: str) -> VersionStore:
    """Stays and rooms in one store, told apart by ``kind``, so a batch is computed and written once."""
    return VersionStore(spark, f"{out}/versions", ["kind", "doc_id"], ["loaded_at"], _ddl(spark, VERSION_SCHEMA))


def room_popularity(spark: SparkSession, stay_source: str, room_source: str, out: str, checkpoint: str,
                    stay_schema: T.StructType, room_schema: T.StructType, max_files: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Keep current stays (room of each stay) and current rooms under ``out`` from two streams."""
    stays = file_stream(spark, stay_source, stay_schema, max_files).select(
        F.lit("stay").alias("kind"), "doc_id", "room_id", F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("int").alias("day_price"), "loaded_at",
    )
    rooms = file_stream(spark, room_source, room_schema, max_files).select(
        F.lit("room").alias("kind"), "doc_id", F.lit(None).cast("bigint").alias("room_id"), "description",
        "day_price", "loaded_at",
    )
    return _run(stays.unionByName(rooms), popularity_store(spark, out).record, checkpoint, available_now)


def room_popularity_report(spark: SparkSession, out: str) -> DataFrame:
    """Stays per existing room, ranked by stays then room id, from the maintained current versions."""
    current = popularity_store(spark, out).current()
    stays = current.filter("kind = 'stay'").select("doc_id", "room_id", "loaded_at")
    rooms = current.filter("kind = 'room'").select("doc_id", "description", "day_price", "loaded_at")
    return star.room_popularity(stays, rooms)


# ---- document files -----------------------------------------------------------------------------

DOCUMENT_ORDER = ["received_at", "file_name", "pos"]
DOCUMENT_STATE_COLUMNS = ["collection", "doc_id", *DOCUMENT_ORDER, *ingest.FIELD_KINDS]


def documents_store(spark: SparkSession, out: str, schema: T.StructType) -> VersionStore:
    return VersionStore(spark, f"{out}/documents", ["collection", "doc_id"], DOCUMENT_ORDER, schema)


def ingest_documents(spark: SparkSession, source: str, out: str, checkpoint: str, file_schema: T.StructType,
                     max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse, check and merge document files landing in ``source``.

    Every file is parsed once.  A batch first writes its quarantine (``out/quarantine``), then the latest accepted
    document per (collection, id) to the changes (``out/documents``); a replayed batch rewrites both.
    """
    checked = ingest.check_files(file_stream(spark, source, file_schema, max_files))
    store = documents_store(spark, out, ingest.accepted_documents(checked).select(*DOCUMENT_STATE_COLUMNS).schema)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ingest.quarantine(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            store.record(ingest.accepted_documents(batch), batch_id)
        finally:
            batch.unpersist()

    return _run(checked, keep, f"{checkpoint}/documents", available_now)


def ingested_documents(spark: SparkSession, out: str) -> DataFrame:
    """The current documents kept by ``ingest_documents``."""
    sample = spark.read.parquet(f"{out}/documents/changes")
    schema = T.StructType([f for f in sample.schema.fields if f.name != "batch_id"])
    return documents_store(spark, out, schema).current().select(*ingest.DOCUMENT_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").drop("batch_id")
