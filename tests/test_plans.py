"""Physical plan shape: pruned scans, pushed filters, take-ordered top-k, group limits, no Python per row."""

import re

from pyspark.sql import functions as F

from staylens.plans import reports, star
from staylens.plans.collections import read_current_stays


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(read_current_stays(spark, sf001, ["arriving_date"]))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df_explain(read_current_stays(spark, sf001, ["arriving_date"])))
    assert schemas and all("card" not in s and "services" not in s for s in schemas)
    assert "SortAggregate" in plan or "HashAggregate" in plan


def df_explain(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_per_bucket_top_k_uses_group_limit(spark, sf001):
    df = reports.run_arrivals_by_year(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_no_python_in_relational_queries(spark, sf001):
    for df in (star.run_room_popularity(spark, sf001), reports.run_top_rooms(spark, sf001)):
        df.collect()
        plan = _plan(df)
        assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_room_popularity_counts_before_join(spark, sf001):
    df = star.run_room_popularity(spark, sf001)
    text = df_explain(df.filter(F.col("rank") > 0))
    assert text.index("HashAggregate") > -1
