"""Keep the search indexes of the collections in step with incoming document files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.search_index import SearchIndex, write_segment
from staylens.plans.ingest import accepted_documents, check_files, latest_documents
from staylens.plans.search import field_texts, table_index
from staylens.session import materialize, new_run_folder
from staylens.sources.tables import read_table

INDEXED_FIELDS = {"description": "room", "card": "clients", "services": "clients"}


def update_index(index: SearchIndex, texts: DataFrame, folder: str) -> tuple[SearchIndex, DataFrame]:
    """``index`` with new or changed ``texts`` (key, text), and how many texts hold each term before and after.

    Only texts that the index does not hold as they are get analysed.  The second result has ``term``, ``docs_before``,
    ``docs_after``, ``added`` (texts that hold the term only now) and ``removed`` (those that held it only before).
    """
    spark = texts.sparkSession
    segment = write_segment(index.changed(texts), folder)
    keys = spark.read.parquet(f"{segment}/entries").select("key")
    old = index.postings()
    gone = old.join(keys, "key", "left_semi").select("term", "key", F.lit(-1).alias("change"))
    new = spark.read.parquet(f"{segment}/postings").select("term", "key", F.lit(1).alias("change"))
    changes = gone.unionAll(new).groupBy("term", "key").agg(F.sum("change").alias("change")).groupBy("term").agg(
        F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("removed"))
    before = old.groupBy("term").agg(F.count("*").alias("docs_before"))
    counts = before.join(changes, "term", "full").fillna(0)
    after = (F.col("docs_before") + F.col("added") - F.col("removed")).alias("docs_after")
    return index.with_segment(segment, folder), counts.select("term", "docs_before", after, "added", "removed")


def update_search_index(indexes: dict[str, SearchIndex], files: DataFrame, out: str) -> tuple[dict[str, SearchIndex], DataFrame]:
    """Bring the index of every field up to date with document ``files``; newer segments go below ``out``.

    Returns the new indexes and the change per ``collection``, ``field`` and ``term``.
    """
    docs = materialize(latest_documents(accepted_documents(check_files(files))))
    newer, reports = {}, []
    for field, index in indexes.items():
        name = INDEXED_FIELDS[field]
        texts = field_texts(docs.filter(F.col("collection") == name), field)
        newer[field], counts = update_index(index, texts, f"{out}/{field}")
        reports.append(counts.select(F.lit(name).alias("collection"), F.lit(field).alias("field"), "*"))
    return newer, reduce(DataFrame.unionAll, reports)


def run_update_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Update the indexes of the stored rooms and stays from the stored files; the change per term."""
    indexes = {field: table_index(spark, root, field) for field in INDEXED_FIELDS}
    return update_search_index(indexes, read_table(spark, root, "doc_files"), new_run_folder(spark, "search-index"))[1]
