"""Smaller operators: counts, hits, SQL over views, JSON folders, vectors, scalar conversions, graph pieces."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from staylens.functions import scalar
from staylens.operators import buckets, relational
from staylens.sources.results import read_result_json, write_result_json


def test_counts_hits_and_sql_views(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "k INT, v STRING")
    assert buckets.value_count(df, "v").first()[0] == 2
    assert buckets.value_count(df.filter("false"), "v").first()[0] == 0
    assert buckets.total_hits(df, F.col("v") == "a").first()[0] == 2
    assert buckets.total_hits(df, F.col("v") == "zz").first()[0] == 0
    assert {tuple(r) for r in relational.grouped_count(df, ["v"], "k").collect()} == {("a", 2), (None, 1)}
    top = {r.v: (r.rank, r.room_count, r.sum_other_doc_count) for r in buckets.terms_top_n(df, "v", 5).collect()}
    assert top == {"a": (1, 2, 0)}
    out = relational.sql_over_views(spark, "SELECT count(*) AS n FROM things WHERE v = 'a'", things=df)
    assert out.first().n == 2
    assert relational.exclude_key(df, "k", 2).count() == 2
    assert [r.k for r in relational.preview(df, 2, [F.col("k").desc()]).collect()] == [3, 2]


def test_scalar_conversions(spark):
    df = spark.createDataFrame([("a\nb  c", "2024-03-07", "2024-3-7", ["x", "y"], 5, 2_000_000_000)],
                               "t STRING, d1 STRING, d2 STRING, s ARRAY<STRING>, n INT, p INT")
    r = df.select(
        scalar.flatten_newlines("t").alias("f"), scalar.parse_date("d1").alias("d1"), scalar.parse_date("d2").alias("d2"),
        scalar.join_array("s").alias("j"), scalar.stringify_array("s").alias("st"),
        scalar.stay_cost("n", "p").alias("c"), scalar.cast_key(F.col("n"), "string").alias("k"),
        scalar.bucket_key(F.lit(dt.date(2023, 1, 1))).alias("bk"),
        scalar.bucket_key_as_string(F.lit(dt.date(2023, 1, 1))).alias("bs"),
    ).first()
    assert r.f == "a b  c" and r.d1 == dt.date(2024, 3, 7) and r.d2 is None
    assert r.j == "x y" and r.st == "[x, y]" and r.c == 10_000_000_000 and r.k == "5"
    assert r.bk == 1672531200000 and r.bs == "2023-01-01T00:00:00.000Z"


def test_result_json_round_trip(spark, tmp_path):
    schema = "key BIGINT, buckets ARRAY<STRUCT<key: STRING, doc_count: BIGINT>>"
    df = spark.createDataFrame([(1, [("3", 2), ("20", 1)]), (2, [])], schema)
    path = write_result_json(df, str(tmp_path / "r"))
    back = read_result_json(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
