"""Web archives (WARC) with an index, and reads of chosen records by byte range.

Pages are written as compressed WARC records, and for each record an index row says in which file it lies, where, how
long it is, and what it holds.  The index comes first in every read: records are chosen by filtering it, and only
their byte ranges are fetched, neighbouring ones together.

A payload of at least ``least`` bytes that several pages share is stored once.  The page with the largest id keeps it;
the others become revisit records that name it.

Tasks write their files under names of their own.  The index lists the files of the tasks that finished, so a lost
executor or a second attempt leaves at most a file that no index row names.  The folder must be one that pyarrow opens
from every executor, such as ``file:`` (shared), ``hdfs:``, ``s3:`` or ``gs:``.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.skew import salted_join
from staylens.session import materialize, new_run_folder
from staylens.sources.tables import read_table

LEAST_SHARED = 1000
#: A file is closed once it has this many bytes.
FILE_BYTES = 1 << 30
#: Unwanted bytes between two records that are read rather than skipped, and the most bytes of one read.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
#: Digests held by at least this share of the copies are spread over several tasks.
HOT_SHARE = 0.001
INDEX = "id string, url string, digest string, payload_bytes long, record_type string, refers_to string, file string, offset long, length long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def _name(page: str | None, digest: str) -> str:
    """Record id: the payload and the page.  Exact repeats of a page share it."""
    return f"<urn:page:{digest}:{quote(page or '', safe='')}>"


def warc_record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC record; with ``refers_to`` a revisit, which has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page, digest)}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%:/?#[]@!$&()*+,;=~' + chr(39))}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_name(refers_to, digest)}"]
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packed.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packed.flush()


def parse_record(data: bytes) -> dict:
    """Record id, type, target and payload of one compressed record; a revisit has no payload."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
    return {
        "record_type": kind, "payload": payload if kind == "response" else None, "payload_bytes": size,
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to and unquote(refers_to[1:-1].rsplit(":", 1)[1]),
    }


def mark_copies(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Add ``refers_to`` to rows (id, url, payload, digest): the page that keeps the payload, null if it is the page itself."""
    shared = pages.filter(F.octet_length("payload") >= least).groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("copies"))
    shared = materialize(shared.filter("copies > 1 and keeper is not null"))
    total = shared.agg(F.sum("copies")).first()[0] or 0
    hot = shared.filter(F.col("copies") >= max(1.0, HOT_SHARE * total)).select("digest")
    keepers = shared.select(F.col("digest").alias("shared"), "keeper")
    marked = salted_join(pages, keepers, "digest", "shared", "left", hot, ["id", "url"])
    return marked.withColumn("refers_to", F.when(F.col("id") < F.col("keeper"), F.col("keeper"))).drop("keeper")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least: int = LEAST_SHARED) -> DataFrame:
    """Write every page as a record under ``folder`` and return the stored index, one row per record.

    A null text counts as empty.  A page without an id or url is written without one, and always with its payload.
    Repeated rows are written each; those of a keeper all hold the payload.  An empty table gives an empty index.
    Other columns are ignored.
    """
    target = folder.rstrip("/")
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    marked = mark_copies(rows.withColumn("digest", F.sha1("payload")), least)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(target)
        out, name, at = None, "", 0
        for batch in batches:
            places = []
            for page, url, body, digest, keeper in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= FILE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                record = warc_record(page, url, body, digest, keeper, date)
                out.write(record)
                kind = "response" if keeper is None else "revisit"
                places.append((page, url, digest, len(body), kind, keeper, name, at, len(record)))
                at += len(record)
            columns = list(zip(*places)) or [[]] * 9
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], INDEX.replace(",", "").split()[::2])
        if out:
            out.close()

    _open(target)[0].create_dir(_open(target)[1], recursive=True)
    texts = marked.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    texts.mapInArrow(write, INDEX).write.parquet(f"{target}/index")
    return pages.sparkSession.read.parquet(f"{target}/index")


def merge_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """(offset, bytes, records) of the reads that fetch sorted (offset, length) ranges of one file."""
    begin = end = count = 0
    for offset, length in ranges:
        if count and (offset - end > GAP_BYTES or offset + length - begin > READ_BYTES):
            yield begin, end - begin, count
            count = 0
        if not count:
            begin = end = offset
        end, count = max(end, offset + length), count + 1
    if count:
        yield begin, end - begin, count


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name: ``id``, ``url``, ``record_type``, ``payload_bytes``, ``digest``,
    ``refers_to`` and ``payload`` (null for revisits).

    Filter the index first; nothing else is read.
    """
    target = folder.rstrip("/")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(target)
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            first = 0
            while first < len(rows):
                name, last = rows[first][2], first
                while last < len(rows) and rows[last][2] == name:
                    last += 1
                with store.open_input_file(f"{path}/{name}") as file:
                    for begin, size, count in merge_ranges([row[3:] for row in rows[first:last]]):
                        data = file.read_at(size, begin)
                        found = [
                            {"id": page, "url": url} | parse_record(data[offset - begin:offset - begin + length])
                            for page, url, _, offset, length in rows[first:first + count]
                        ]
                        yield pa.RecordBatch.from_pylist(found, schema)
                        first += count

    names = "id url record_type payload_bytes digest refers_to payload".split()
    schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])
    near = index.select("id", "url", "file", "offset", "length").repartition("file", F.floor(F.col("offset") / (16 * READ_BYTES)))
    return near.sortWithinPartitions("file", "offset").mapInArrow(
        read, "id string, url string, record_type string, payload_bytes long, digest string, refers_to string, payload binary")


def run_archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every stored page and describe the records as read back from the archives."""
    folder = new_run_folder(spark, "archives")
    index = write_archives(read_table(spark, root, "pages", ["page_id", "url", "html"]), folder)
    return read_records(index, folder).select(
        F.col("id").cast("long").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))
