"""A stored full-text index of one text column: searched by term, kept current in small segments.

An index is a list of segments, each a pair of tables:

* ``postings`` (term, key, tf): how often each term stands in each text, in the order of the terms, so a search reads
  only the row groups that its few terms fall in;
* ``entries`` (key, digest, terms): every text of the segment with a digest of it and its number of distinct terms.

An update analyses only texts whose digest changed and writes them as one more segment.  The latest segment that has a
key counts; what older segments say about it is skipped in searches.  When there are more than ``MOST_SEGMENTS``, their
postings are merged into one segment, without analysing any text again.  Segments are never changed once written, so an
index that is being searched stays as it is while a newer one is written beside it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.text import RUSSIAN_STOP_WORDS
from staylens.operators.text_index import analyze, query_terms, term_frequencies
from staylens.session import materialize
from staylens.sources.manifest import newest_parts, save_parts

MOST_SEGMENTS = 8
#: Row groups are small, since a search wants few of their rows.
ROW_GROUP_BYTES = 8 << 20


class SearchIndex:
    """The segments of one index, oldest first."""

    def __init__(self, spark: SparkSession, segments: list[str]):
        self.spark = spark
        self.segments = segments

    def _read(self, table: str, first: int = 0) -> DataFrame:
        parts = [self.spark.read.parquet(f"{path}/{table}").withColumn("_segment", F.lit(k)) for k, path in enumerate(self.segments) if k >= first]
        return reduce(DataFrame.unionByName, parts)

    def _current(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those that a later segment replaces.  Only segments after the first one can replace any."""
        if len(self.segments) > 1:
            newest = self._read("entries", 1).groupBy("key").agg(F.max("_segment").alias("_newest"))
            rows = rows.join(newest, "key", "left").filter(F.col("_newest").isNull() | (F.col("_segment") == F.col("_newest"))).drop("_newest")
        return rows.drop("_segment")

    def entries(self) -> DataFrame:
        """(key, digest, terms) of every indexed text; ``digest`` is null for a null text."""
        return self._current(self._read("entries"))

    def postings(self, terms: list[str] | None = None) -> DataFrame:
        """(term, key, tf) of all terms, or of ``terms``, which are looked up."""
        rows = self._read("postings")
        return self._current(rows if terms is None else rows.filter(F.col("term").isin(terms)))

    def search(self, query: str, stop_words=RUSSIAN_STOP_WORDS) -> DataFrame:
        """(key, matched): texts that share a term with ``query``, and how many of its distinct terms they hold."""
        terms = [row.term for row in query_terms(self.spark, query, stop_words).collect()]
        return self.postings(terms).groupBy("key").agg(F.count(F.lit(1)).alias("matched"))

    def changed(self, texts: DataFrame) -> DataFrame:
        """Those of ``texts`` (key, text) that the index does not hold as they are."""
        known = self.entries().select("key", F.col("digest").alias("_digest"), F.lit(True).alias("_known"))
        both = texts.join(known, "key", "left")
        return both.filter(F.col("_known").isNull() | ~F.md5("text").eqNullSafe(F.col("_digest"))).select("key", "text")

    def update(self, texts: DataFrame, folder: str) -> SearchIndex:
        """The index with ``texts`` (key, text; one row per key) added or replaced, stored under ``folder``.

        To take a text out, give its key with a null text.
        """
        return self.with_segment(write_segment(self.changed(texts), folder), folder)

    def with_segment(self, path: str, folder: str) -> SearchIndex:
        """The index with one more segment, saved in ``folder``."""
        newer = SearchIndex(self.spark, [*self.segments, path])
        if len(newer.segments) > MOST_SEGMENTS:
            newer = newer.merge(folder)
        return newer.save(folder)

    def merge(self, folder: str) -> SearchIndex:
        """The same index as one segment."""
        path = f"{folder.rstrip('/')}/segment-{uuid.uuid4().hex[:12]}"
        _store(self.postings(), self.entries(), path)
        return SearchIndex(self.spark, [path])

    def save(self, folder: str) -> SearchIndex:
        """List the segments in ``folder`` as its newest index."""
        save_parts(self.spark, folder, list(enumerate(self.segments)))
        return self


def _store(postings: DataFrame, entries: DataFrame, path: str) -> None:
    ordered = postings.select("term", "key", "tf").repartitionByRange("term", "key").sortWithinPartitions("term", "key")
    ordered.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/postings")
    entries.select("key", "digest", "terms").write.parquet(f"{path}/entries")


def write_segment(texts: DataFrame, folder: str, stop_words=RUSSIAN_STOP_WORDS) -> str:
    """Analyse ``texts`` (key, text) and store them as one segment under ``folder``; returns its path."""
    path = f"{folder.rstrip('/')}/segment-{uuid.uuid4().hex[:12]}"
    texts = materialize(texts)
    found = materialize(term_frequencies(analyze(texts, "key", "text", stop_words), "key"))
    sizes = found.groupBy("key").agg(F.count(F.lit(1)).alias("terms"))
    entries = texts.select("key", F.md5("text").alias("digest")).join(sizes, "key", "left").fillna(0, ["terms"])
    _store(found, entries, path)
    return path


def build_index(texts: DataFrame, folder: str) -> SearchIndex:
    """Index all ``texts`` (key, text; one row per key) under ``folder``."""
    return SearchIndex(texts.sparkSession, [write_segment(texts, folder)]).save(folder)


def open_index(spark: SparkSession, folder: str) -> SearchIndex | None:
    """The newest index saved in ``folder``, or None."""
    parts = newest_parts(spark, folder)
    return SearchIndex(spark, [path for _, path in parts]) if parts else None
