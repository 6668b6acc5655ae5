"""Merges into a bucketed collection change only the buckets of incoming documents."""

import datetime as dt

from staylens.sources import buckets

SCHEMA = "doc_id BIGINT, text STRING, loaded_at TIMESTAMP"


def docs(spark, rows):
    return spark.createDataFrame([(k, text, dt.datetime(2024, 1, day)) for k, text, day in rows], SCHEMA)


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    first = buckets.write_buckets(docs(spark, [(k, "old", 2) for k in range(500)]), str(tmp_path / "a"), "doc_id", 40)
    changed = [(k, "new", 3) for k in range(5)] + [(7, "late", 1), (1000, "added", 1), (1001, None, 1)]
    second = first.merge(docs(spark, changed), str(tmp_path / "b"))
    moved = {k for k in second.paths if second.paths[k] != first.paths.get(k)}
    assert len(first.paths) == 40 and 1 <= len(moved) <= len(changed)
    want = {k: "old" for k in range(500)}
    assert {r.doc_id: r.text for r in first.read().collect()} == want  # readers of the old state are not disturbed
    want |= {k: "new" for k in range(5)} | {1000: "added", 1001: None}
    assert {r.doc_id: r.text for r in second.read().collect()} == want
    assert {r.doc_id: r.text for r in buckets.open_buckets(spark, str(tmp_path / "b"), "doc_id").read().collect()} == want
    assert [r.text for r in second.lookup(3).collect()] == ["new"] and second.lookup(-1).count() == 0
    same = second.merge(docs(spark, []), str(tmp_path / "c"))
    assert same.paths == second.paths


def test_missing_collection(spark, tmp_path):
    assert buckets.open_buckets(spark, str(tmp_path), "doc_id") is None
