"""The stored index answers like a fresh analysis, before and after updates."""

from collections import Counter
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from plain_text import split_words, stem
from staylens.functions.text import RUSSIAN_STOP_WORDS
from staylens.operators import search_index
from staylens.plans import search
from staylens.plans.collections import read_current_rooms, read_current_stays

TEXTS = "key BIGINT, text STRING"
FIRST = [(1, "Люкс с видом на сад"), (2, "Полулюкс, балкон"), (3, None), (4, ""), (5, "Люксы и балконы " * 2000)]


@lru_cache(None)
def plain_stem(word):
    return stem(word)


def plain_terms(text):
    return Counter(plain_stem(w) for w in split_words(text or "") if w.replace("ё", "е") not in RUSSIAN_STOP_WORDS)


def contents(index):
    return {(r.term, r.key): r.tf for r in index.postings().collect()}


def expected(texts):
    return {(term, key): n for key, text in texts.items() for term, n in plain_terms(text).items()}


def test_updates_equal_a_fresh_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search_index, "MOST_SEGMENTS", 3)
    texts, folder = dict(FIRST), str(tmp_path)
    index = search_index.build_index(spark.createDataFrame(FIRST, TEXTS), folder)
    updates = [{1: "Люкс без балкона", 6: "новый номер"}, {6: None, 2: "Полулюкс, балкон"}, {1: "Сад", 3: "люкс"}, {5: ""}]
    sizes = []
    for changed in updates:
        older, before = index, contents(index)
        index = index.update(spark.createDataFrame(list(changed.items()), TEXTS), folder)
        texts |= changed
        sizes.append(len(index.segments))
        assert contents(index) == expected(texts)
        assert contents(older) == before  # searches that run meanwhile are not disturbed
    assert sizes == [2, 3, 1, 2]
    assert contents(search_index.open_index(spark, folder)) == expected(texts)
    assert {r.key: r.terms for r in index.entries().collect()} == {key: len(plain_terms(text)) for key, text in texts.items()}
    assert sorted(tuple(r) for r in index.search("ЛЮКСЫ, сад!").collect()) == [(1, 1), (3, 1)]
    assert index.search("и в на").count() == 0
    assert search_index.open_index(spark, str(tmp_path / "none")) is None


def test_only_changed_texts_are_analysed(spark, tmp_path):
    index = search_index.build_index(spark.createDataFrame(FIRST, TEXTS), str(tmp_path))
    newer = index.update(spark.createDataFrame([*FIRST[:4], (5, "другое"), (7, "седьмой")], TEXTS), str(tmp_path))
    assert sorted(r.key for r in spark.read.parquet(f"{newer.segments[-1]}/entries").collect()) == [5, 7]


def test_terms_are_looked_up_in_few_row_groups(spark, tmp_path, monkeypatch):
    import pyarrow.parquet as pq

    monkeypatch.setattr(search_index, "ROW_GROUP_BYTES", 1 << 12)
    index = search_index.build_index(spark.range(20_000).selectExpr("id AS key", "concat('w', id % 5000, ' x') AS text"), str(tmp_path))
    found = index.postings(["w77"])
    assert found.count() == 4
    plan = found._jdf.queryExecution().toString()
    assert "PushedFilters: [In(term, [w77])]" in plan or "EqualTo(term,w77)" in plan
    groups = [pq.ParquetFile(f).metadata.row_group(k).column(0).statistics
              for f in tmp_path.glob("segment-*/postings/*.parquet") for k in range(pq.ParquetFile(f).metadata.num_row_groups)]
    assert len(groups) > 4 and sum(s.min <= "w77" <= s.max for s in groups) <= 2


@pytest.mark.parametrize("query", ["люкс", "wi-fi балкон", "и"])
def test_searches_by_index_equal_direct_analysis(spark, sf001, query):
    rooms, stays = read_current_rooms(spark, sf001, ["description", "day_price"]), read_current_stays(spark, sf001)
    index = search.table_index(spark, sf001, "description")
    assert search.table_index(spark, sf001, "description").segments == index.segments  # built once
    for job, tables in ((search.search_rooms, [rooms]), (search.count_matching_rooms, [rooms]), (search.matching_room_arrivals_by_year, [stays, rooms])):
        direct, looked_up = job(*tables, query), job(*tables, query, index=index)
        assert sorted(looked_up.collect()) == sorted(direct.collect())


def test_stays_are_analysed_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "ROWS_PER_TASK", 4)
    rows = spark.range(400).selectExpr("id AS doc_id", "concat('гость ', id, ' гости') AS card", "array('spa', 'spa') AS services", "timestamp'2024-01-01' AS loaded_at")
    rows.write.parquet(str(tmp_path / "stay_docs.parquet"))
    found = search.run_analyze_stay_text(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    rows = found.collect()
    assert Counter((r.field, r.tf) for r in rows) == {("card", 2): 400, ("card", 1): 400, ("services", 2): 400}
    assert max(Counter(r.task for r in rows).values()) < 60
