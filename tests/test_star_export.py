"""The star schema export: finding damaged files, and facts and rejects from one pass."""

import datetime as dt

from staylens.plans import star
from staylens.plans.collections import read_current_stays


def _report(tables, paths):
    return [tuple(r) for r in star.compare_export(tables, paths).collect()]


def test_fingerprint_tells_columns_and_nulls_apart(spark):
    def of(*rows):
        return star.fingerprint(spark.createDataFrame(list(rows), "a STRING, b STRING"))

    assert of(("x", None), ("y", "z")) == of(("y", "z"), ("x", None))
    assert len({of(("x", None)), of((None, "x")), of(("x", "")), of(("x", None), ("x", None)), of()}) == 5


def test_facts_and_rejects_come_from_one_pass(spark, sf001, tmp_path):
    stays = read_current_stays(spark, sf001)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    facts = star.write_stay_fact(stays.mapInArrow(count, stays.schema), str(tmp_path / "fact"))
    assert sorted(facts.collect()) == sorted(star.stay_fact(stays).collect())
    rejects = spark.read.parquet(str(tmp_path / "fact/rejects"))
    assert sorted(rejects.collect()) == sorted(star.stay_rejects(stays).collect()) != []
    assert seen.value == stays.count()


def test_no_stays_give_an_empty_fact_table(spark, tmp_path):
    row = (1, 1, "a", dt.date(2024, 1, 1), 1, ["spa"], 1)
    stays = spark.createDataFrame([row], "doc_id BIGINT, client_id BIGINT, card STRING, arriving_date DATE, staying_period INT, services ARRAY<STRING>, room_id BIGINT")
    assert star.write_stay_fact(stays.filter("doc_id > 1"), str(tmp_path / "none")).collect() == []
    assert star.write_stay_fact(stays, str(tmp_path / "one")).count() == 1
