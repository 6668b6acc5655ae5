"""Guest identities and the synced vector table against plain Python versions."""

import re

import numpy as np
import pytest


def test_a_term_of_every_document_is_written_by_several_tasks(spark, tmp_path):
    from staylens.operators.text_index import write_postings

    postings = spark.range(1000).selectExpr("'отель' AS term", "id AS doc_id", "1L AS tf", "1000L AS df")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = spark.read.parquet(write_postings(postings, str(tmp_path / "p"), split_rows=100))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(stored.inputFiles()) > 3 and stored.exceptAll(postings).count() == 0 and stored.count() == 1000
