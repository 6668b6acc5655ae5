"""Properties: results do not depend on partitioning; version reduction and numbering match plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.operators.ranking import number_rows
from staylens.operators.versions import latest_versions
from staylens.plans import reports, star
from staylens.plans.collections import current_rooms, current_stays, read_current_rooms
from staylens.sources.tables import read_table


def test_results_survive_repartitioning(spark, sf001):
    stays = read_table(spark, sf001, "stay_docs")
    rooms = read_table(spark, sf001, "room_docs")
    results = []
    for n in (1, 13):
        cs, cr = current_stays(stays.repartition(n)), current_rooms(rooms.repartition(n))
        results.append((
            sorted(tuple(r) for r in star.room_popularity(cs.select("doc_id", "room_id", "loaded_at"), cr).collect()),
            sorted(tuple(r) for r in reports.arrivals_by_year(cs).collect()),
        ))
    assert results[0] == results[1]
    assert read_current_rooms(spark, sf001).count() == rooms.select("doc_id").distinct().count()


versions = st.lists(
    st.tuples(st.integers(1, 5), st.sampled_from(["a", "b", None]), st.integers(0, 3)), min_size=1, max_size=30
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=versions)
def test_latest_versions_match_plain_python(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k, v, base + dt.timedelta(days=t)) for k, v, t in rows]
    df = spark.createDataFrame(data, "doc_id BIGINT, v STRING, loaded_at TIMESTAMP")
    got = {r.doc_id: (r.loaded_at, r.v) for r in latest_versions(df, "doc_id", "loaded_at").collect()}
    want = {}
    for k, v, t in data:
        cand = (t, v)
        best = want.get(k)
        if best is None or (cand[0], cand[1] is not None, cand[1] or "") > (best[0], best[1] is not None, best[1] or ""):
            want[k] = cand
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scores=st.lists(st.integers(0, 4), min_size=1, max_size=60), parts=st.integers(1, 6))
def test_number_rows_matches_sorted_order(spark, scores, parts):
    df = spark.createDataFrame(list(enumerate(scores)), "id INT, score INT")
    got = {r.id: r.rank for r in number_rows(df, [F.col("score").desc(), F.col("id").asc()], partitions=parts).collect()}
    order = sorted(range(len(scores)), key=lambda i: (-scores[i], i))
    assert got == {i: n + 1 for n, i in enumerate(order)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(0, 30), min_size=1, max_size=300), share=st.sampled_from([0.05, 0.1, 0.25, 0.5]))
def test_frequent_keys_stay_within_their_bound(spark, keys, share):
    from staylens.operators.skew import frequent_keys

    df = spark.createDataFrame([(k,) for k in keys], "k INT")
    found = {r.k for r in frequent_keys(df, "k", fraction=1.0, min_share=share).collect()}
    assert len(found) <= int(1 / share)
    counts = {k: keys.count(k) for k in set(keys)}
    assert found == {k for k, n in counts.items() if n >= max(1.0, share * len(keys))}
