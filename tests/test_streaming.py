"""Streams over files landing in turns end where the batch computations end, across a restart."""

import datetime as dt

from staylens.operators.versions import latest_versions
from staylens.plans import reports, star
from staylens.streaming import jobs
from staylens.streaming.state import VersionStore

SCHEMA = "doc_id BIGINT, arriving_date DATE, room_id BIGINT, loaded_at TIMESTAMP"


def _rows():
    t, d = dt.datetime, dt.date
    return [
        [(1, d(2023, 5, 1), 10, t(2024, 1, 1)), (2, d(2023, 6, 1), 20, t(2024, 1, 1)), (4, None, 10, t(2024, 1, 1))],
        [(1, d(2024, 5, 1), 11, t(2024, 3, 1)), (1, d(2024, 5, 1), 11, t(2024, 3, 1)), (3, d(2025, 1, 1), None, t(2024, 1, 1))],
        [(1, d(2022, 1, 1), 12, t(2024, 2, 1)), (2, d(2023, 6, 1), None, t(2024, 5, 1)), (5, d(2023, 7, 1), 20, t(2024, 1, 1))],
    ]


def test_streams_match_batch_after_restart(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    everything = []
    for turn, rows in enumerate(_rows()):
        everything += rows
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        if turn != 1:  # the job is stopped while the second file lands, and started again
            jobs.upsert_stays(spark, landing, out, str(tmp_path / "ck-upsert"), schema, max_files=1)
            jobs.arrivals_by_year(spark, landing, str(tmp_path / "arr"), str(tmp_path / "ck-arr"), schema, max_files=1)
    batch = spark.createDataFrame(everything, schema)
    want = sorted(latest_versions(batch, "doc_id", "loaded_at").collect())
    got = sorted(jobs.current_stays(spark, out, schema).collect())
    assert got == want
    report = sorted(tuple(r) for r in jobs.arrivals_report(spark, str(tmp_path / "arr")).collect())
    expected = sorted(tuple(r) for r in reports.arrivals_by_year(latest_versions(batch, "doc_id", "loaded_at")).collect())
    assert report == expected


def test_room_popularity_streams_match_batch_after_restart(spark, tmp_path):
    t = dt.datetime
    stay_schema = spark.createDataFrame([], SCHEMA).schema
    room_schema = spark.createDataFrame([], "doc_id BIGINT, description STRING, day_price INT, loaded_at TIMESTAMP").schema
    turns = [[], [(10, "Люкс\nвид", 100, t(2024, 1, 1)), (20, "b", 5, t(2024, 1, 1))], [(10, "Люкс\nсад", 120, t(2024, 2, 1)), (12, None, None, t(2024, 1, 1))]]
    stays, rooms = str(tmp_path / "stays"), str(tmp_path / "rooms")
    for turn, (stay_rows, room_rows) in enumerate(zip(_rows(), turns)):  # the first stays come before any room
        spark.createDataFrame(stay_rows, stay_schema).coalesce(1).write.mode("append").parquet(stays)
        spark.createDataFrame(room_rows, room_schema).coalesce(1).write.mode("append").parquet(rooms)
        if turn != 1:
            jobs.room_popularity(spark, stays, rooms, str(tmp_path / "out"), str(tmp_path / "ck"), stay_schema, room_schema, max_files=1)
    every_stay = spark.createDataFrame([r for rows in _rows() for r in rows], stay_schema)
    every_room = spark.createDataFrame([r for rows in turns for r in rows], room_schema)
    batch = star.room_popularity(latest_versions(every_stay, "doc_id", "loaded_at"), latest_versions(every_room, "doc_id", "loaded_at"))
    got = sorted(tuple(r) for r in jobs.room_popularity_report(spark, str(tmp_path / "out")).collect())
    assert got == sorted(tuple(r) for r in batch.collect()) and got


def test_version_store_snapshots_and_replays(spark, tmp_path):
    schema = spark.createDataFrame([], "doc_id BIGINT, v STRING, loaded_at TIMESTAMP").schema
    store = VersionStore(spark, str(tmp_path / "s"), ["doc_id"], ["loaded_at"], schema, compact_every=2)
    t = dt.datetime
    batches = [[(1, "a", t(2024, 1, 1))], [(2, "b", t(2024, 1, 1))], [(1, "c", t(2024, 2, 1))], [(3, "d", t(2024, 1, 1))]]
    for b, rows in enumerate(batches):
        store.record(spark.createDataFrame(rows, schema), b)
        if b == 1:
            store.record(spark.createDataFrame(rows, schema), b)  # a replay of the same batch
    assert {r.doc_id: r.v for r in store.current().collect()} == {1: "c", 2: "b", 3: "d"}
    assert {r.doc_id: r.v for r in store.current(before_batch=2).collect()} == {1: "a", 2: "b"}


def test_version_store_snapshots_grow_apart(spark, tmp_path):
    schema = spark.createDataFrame([], "doc_id BIGINT, loaded_at TIMESTAMP").schema
    store = VersionStore(spark, str(tmp_path / "s"), ["doc_id"], ["loaded_at"], schema, compact_every=1)
    for b in range(7):
        store.record(spark.createDataFrame([(b, dt.datetime(2024, 1, 1))], schema), b)
    assert sorted(path.name for path in (tmp_path / "s" / "snapshots").glob("upto=*")) == ["upto=0", "upto=1", "upto=3"]
    assert sorted(r.doc_id for r in store.current().collect()) == list(range(7))


def test_streams_keep_their_state_in_the_stored_collection_only(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.createDataFrame(_rows()[0], schema).write.parquet(str(tmp_path / "landing"))
    jobs.arrivals_by_year(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck"), schema)
    assert (tmp_path / "ck" / "commits").exists() and not (tmp_path / "ck" / "state").exists()
    assert jobs.stays_store(spark, str(tmp_path / "out"), schema).current().count() == 3


def test_document_files_are_parsed_by_one_stream(spark, tmp_path):
    files = spark.createDataFrame([  # made up for this test
        ("a.json", '[{"index": "room", "id": 1, "body": {"day_price": 5}}, {"index": "bar", "id": 2, "body": {}}]', dt.datetime(2024, 1, 2)),
        ("b.json", "no json", dt.datetime(2024, 1, 1)),
    ], "file_name STRING, content STRING, received_at TIMESTAMP")
    files.write.parquet(str(tmp_path / "landing"))
    jobs.ingest_documents(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck"), files.schema)
    assert [path.name for path in (tmp_path / "ck").iterdir()] == ["documents"]
    assert [(r.collection, r.doc_id, r.day_price) for r in jobs.ingested_documents(spark, str(tmp_path / "out")).collect()] == [("room", 1, 5)]
    assert sorted(r.reason for r in jobs.quarantined(spark, str(tmp_path / "out")).collect()) == ["bad_file", "bad_index"]
