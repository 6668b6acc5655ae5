"""Generic operators on small rows built here, including nulls, ties, copies and hot keys."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staylens.operators import buckets, ranking, versions
from staylens.operators.sketches import TRACKED, approx_distinct
from staylens.plans import reports, star
from staylens.plans.collections import read_current_stays


def test_latest_versions_hot_key_copies_and_idempotence(spark):
    t = dt.datetime
    rows = [(1, "a", t(2024, 1, 1))] * 500 + [(1, "b", t(2024, 2, 1)), (2, None, t(2024, 1, 1)), (2, "c", None)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, v STRING, loaded_at TIMESTAMP").repartition(7)
    once = versions.latest_versions(df, "doc_id", "loaded_at")
    got = {r.doc_id: r.v for r in once.collect()}
    assert got == {1: "b", 2: None}
    again = versions.latest_versions(once, "doc_id", "loaded_at")
    assert sorted(once.collect()) == sorted(again.collect())


def test_number_rows_is_consecutive_per_group(spark):
    rows = [(g, i % 7, i) for g in ("x", "y", None) for i in range(300)]
    df = spark.createDataFrame(rows, "g STRING, score INT, id INT")
    out = ranking.number_rows(df, [F.col("score").desc(), F.col("id").asc()], group=["g"], partitions=5).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.rank, -r.score, r.id))
    for g, items in by_group.items():
        items.sort()
        assert [x[0] for x in items] == list(range(1, 301))
        assert [x[1:] for x in items] == sorted(x[1:] for x in items)


def test_number_rows_start_offset(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    got = sorted(r.n for r in ranking.number_rows(df, [F.col("k").asc()], name="n", start=101, partitions=4).collect())
    assert got == list(range(101, 151))


def test_histogram_fills_empty_years_and_skips_null_dates(spark):
    rows = [(dt.date(2020, 12, 31), 1), (dt.date(2021, 1, 1), 2), (dt.date(2023, 6, 1), 3), (None, 4)]
    df = spark.createDataFrame(rows, "d DATE, room BIGINT")
    hist = {r.key_as_string: r.doc_count for r in buckets.date_histogram(df, "d", "year").collect()}
    assert hist == {"2020-01-01T00:00:00.000Z": 1, "2021-01-01T00:00:00.000Z": 1,
                    "2022-01-01T00:00:00.000Z": 0, "2023-01-01T00:00:00.000Z": 1}
    assert buckets.date_histogram(df.filter("false"), "d").count() == 0


def test_top_rooms_rank_by_text_and_remainder(spark):
    rows = [(dt.date(2023, 1, 1), r) for r in [3, 20, 1, 1] + list(range(100, 112))] + [(dt.date(2023, 2, 1), None)]
    df = spark.createDataFrame(rows, "arriving_date DATE, room_id BIGINT")
    out = reports.arrivals_by_year(df).orderBy("rank").collect()
    assert [r.room_id for r in out][:3] == [1, 100, 101]
    assert out[0].doc_count == 17
    assert sum(r.room_count for r in out) + out[0].sum_other_doc_count == 16
    # "20" sorts before "3" as text: among the single-stay rooms 20 comes before 3.
    singles = [r.room_id for r in reports.arrivals_by_year(df, size=20).orderBy("rank").collect()]
    assert singles.index(20) < singles.index(3)


def test_bucket_counts_add_up_on_real_rows(spark, sf001):
    stays = read_current_stays(spark, sf001, ["arriving_date", "room_id"])
    out = reports.arrivals_by_year(stays).collect()
    per_year = {}
    for r in out:
        per_year.setdefault(r.key, [0, r.sum_other_doc_count, r.doc_count])
        per_year[r.key][0] += r.room_count or 0
    null_room = {r[0]: r[1] for r in stays.filter("room_id is null and arriving_date is not null")
                 .groupBy(F.trunc("arriving_date", "year")).count().collect()}
    for key, (kept, rest, total) in per_year.items():
        d = dt.datetime.fromtimestamp(key / 1000, dt.timezone.utc).date()
        assert kept + rest + null_room.get(d, 0) == total


def test_services_text_and_room_class(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "doc_id BIGINT, services ARRAY<STRING>")
    got = {r[0]: r[1] for r in df.select("doc_id", F.concat(F.lit("["), F.array_join("services", ", "), F.lit("]"))).collect()}
    assert got == {1: "[a, b]", 2: "[]"}
    rooms = spark.createDataFrame([(1, "  ЛЮКС с видом\nвторая"), (2, "Люкс"), (3, None)], "doc_id BIGINT, description STRING")
    classes = {r.doc_id: r.c for r in rooms.select("doc_id", star.room_class(F.col("description")).alias("c")).collect()}
    assert classes == {1: "люкс", 2: "люкс", 3: None}


@pytest.mark.parametrize("tracked", [1000, TRACKED])
def test_stored_monthly_sketches_merge_into_years_within_the_error(spark, data_dir, tmp_path, tracked):
    stays = read_current_stays(spark, os.path.join(data_dir, "sf0.1"), ["arriving_date", "room_id"]).filter("arriving_date is not null")
    reports.monthly_room_sketches(stays, tracked).write.parquet(str(tmp_path / "months"))
    approx = reports.approx_top_rooms_per_year(spark.read.parquet(str(tmp_path / "months")), 10, tracked).collect()
    exact = {}
    for r in stays.groupBy(F.year("arriving_date").alias("year"), "room_id").count().collect():
        exact.setdefault(r.year, {})[r.room_id] = r["count"]
    assert {r.key for r in approx} == {dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000 for y in exact}
    for r in approx:
        rooms = dict(exact[dt.datetime.fromtimestamp(r.key / 1000, dt.timezone.utc).year])
        assert r.doc_count == sum(rooms.values())
        rooms.pop(None, None)
        tenth = sorted(rooms.values())[-10]
        assert 0 <= rooms[r.room_id] - r.room_count <= r.error <= r.doc_count_error_upper_bound
        assert rooms[r.room_id] >= tenth - r.doc_count_error_upper_bound
        assert r.sum_other_doc_count == sum(rooms.values()) - sum(k.room_count for k in approx if k.key == r.key)
        assert (r.error == 0) == (tracked == TRACKED)


def test_sketched_years_without_rooms(spark):
    stays = spark.createDataFrame([(1, dt.date(2022, 5, 1), None), (2, dt.date(2024, 5, 1), 7), (3, None, 7)], "doc_id BIGINT, arriving_date DATE, room_id BIGINT")
    got = [tuple(r)[1:] for r in reports.approx_top_rooms_per_year(reports.monthly_room_sketches(stays)).orderBy("key").collect()]
    assert got == [(1, None, None, None, None, 0, 0), (0, None, None, None, None, 0, 0), (1, 1, 7, 1, 0, 0, 0)]
    assert reports.approx_top_rooms_per_year(reports.monthly_room_sketches(stays.limit(0))).count() == 0


def test_approx_distinct_within_five_percent(spark, data_dir):
    stays = read_current_stays(spark, os.path.join(data_dir, "sf0.1"), ["client_id", "arriving_date"])
    approx = {r.year: r.guests for r in reports.approx_distinct_guests_per_year(stays).collect()}
    exact = {r[0]: r[1] for r in stays.filter("client_id is not null and arriving_date is not null")
             .groupBy(F.year("arriving_date")).agg(F.countDistinct("client_id")).collect()}
    assert approx.keys() == exact.keys()
    for y in exact:
        assert abs(approx[y] - exact[y]) <= 0.05 * exact[y]
    assert approx_distinct(stays, [], "client_id").first()[0] > 0


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from staylens.operators.skew import frequent_keys, salted_join

    # A third of the rows share one key; some keys are null or unknown.
    rows = [(i, 7 if i % 3 == 0 else (None if i % 17 == 0 else i % 50)) for i in range(3000)]
    big = spark.createDataFrame(rows, "id BIGINT, room_id BIGINT")
    small = spark.createDataFrame([(k, k * 10) for k in range(0, 40)], "doc_id BIGINT, price BIGINT")
    hot = frequent_keys(big, "room_id", fraction=0.5, min_share=0.2)
    assert [r.room_id for r in hot.collect()] == [7]
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = sorted(tuple(r) for r in salted_join(big, small, "room_id", "doc_id", how, hot, ["id"], 8).collect())
        plain = sorted(tuple(r) for r in salted_join(big, small, "room_id", "doc_id", how).collect())
        assert salted == plain, how
    plan = salted_join(big, small, "room_id", "doc_id", "inner", hot, ["id"], 8)._jdf.queryExecution().toString()
    assert "_salt" in plan


def test_numbering_leaves_rows_in_their_partitions(spark):
    numbered = ranking.number_rows(spark.range(50), [F.col("id").desc()], partitions=4)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.id: r.rank for r in numbered.collect()} == {i: 50 - i for i in range(50)}
