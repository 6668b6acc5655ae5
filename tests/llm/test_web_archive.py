"""Archives are read back record by record and must return the pages that were written."""

import gzip
import hashlib
import os

from staylens.llm import web_archive

LONG = "<p>copied text</p>" * 100
ROWS = [
    (1, "http://a.example/1", LONG, "x"), (2, "http://b.example/ü ?q=1\r\nWARC-Type: x", LONG, "x"), (3, None, LONG, "x"),
    (3, None, LONG, "x"), (4, "http://a.example/4", "short", "x"), (5, "http://a.example/5", "short", "x"), (6, "u", None, "x"),
    (7, "", "", None), (None, "http://a.example/n", LONG, "x"), (8, "http://a.example/8", "é\r\n\r\nWARC/1.1" * 50_000, "x"),
]


def archived(spark, tmp_path, rows=ROWS):
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, digest STRING")
    return web_archive.write_archives(pages, str(tmp_path / "archive"))


def test_round_trip(spark, tmp_path):
    index = archived(spark, tmp_path)
    got = [r.asDict() for r in web_archive.read_records(index, str(tmp_path / "archive")).collect()]
    texts = {str(i) if i else None: (html or "").encode() for i, _, html, _ in ROWS}
    assert len(got) == len(ROWS) == index.count()
    for r in got:
        text = texts[r["id"]]
        assert r["payload_bytes"] == len(text) and r["digest"] == hashlib.sha1(text).hexdigest()
        revisit = r["id"] in ("1", "2")
        assert (r["record_type"], r["refers_to"]) == (("revisit", "3") if revisit else ("response", None))
        assert r["payload"] == (None if revisit else text)
    assert sorted(r["url"] or "-" for r in got) == sorted(url or "-" for _, url, _, _ in ROWS)


def test_files_are_valid_gzip_and_hold_all_records(spark, tmp_path):
    archived(spark, tmp_path)
    folder = tmp_path / "archive"
    whole = b"".join(gzip.decompress((folder / f).read_bytes()) for f in os.listdir(folder) if f.endswith(".warc.gz"))
    assert whole.count(b"WARC/1.1\r\nWARC-Type: ") == len(ROWS)


def test_chosen_records_only(spark, tmp_path):
    index = archived(spark, tmp_path)
    got = web_archive.read_records(index.filter("id in ('2', '8')"), str(tmp_path / "archive")).collect()
    assert sorted(r.id for r in got) == ["2", "8"]
    assert archived(spark, tmp_path / "empty", []).count() == 0


def test_neighbouring_ranges_are_read_together():
    gap, most = web_archive.GAP_BYTES, web_archive.READ_BYTES
    ranges = [(0, 10), (10, 5), (20, 5), (30 + gap, 5), (40 + gap, most), (50 + gap + most, 1)]
    assert list(web_archive.merge_ranges(ranges)) == [(0, 25, 3), (30 + gap, 5, 1), (40 + gap, most, 1), (50 + gap + most, 1, 1)]
    assert list(web_archive.merge_ranges([])) == []
