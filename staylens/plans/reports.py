"""Reports over current stays: arrival histograms, top rooms per bucket, hit counts, guest and service tallies.

Each report reads only the stay columns it needs; the version reduction carries just those columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.buckets import (
    bucket_range,
    date_histogram,
    histogram_with_top_terms,
    nested_terms,
    term_counts,
    terms_remainder,
    total_hits,
)
from staylens.functions.scalar import bucket_key
from staylens.operators.sketches import TRACKED, merge_sketches, top_sketched_values, value_sketches
from staylens.plans.collections import CURRENT_CTES, read_current_stays
from staylens.session import materialize, new_run_folder
from staylens.sources.results import write_result_json, read_result_json

BUCKETS_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("doc_count", T.LongType())])
)


def arrival_histogram(stays: DataFrame, interval: str = "year") -> DataFrame:
    """Current stays per UTC calendar year (or month), empty buckets between first and last as 0."""
    return date_histogram(stays, "arriving_date", interval).select("key", "key_as_string", "doc_count")


def arrivals_by_year(stays: DataFrame, size: int = 10, interval: str = "year") -> DataFrame:
    """Arrivals per calendar bucket with its ``size`` most frequent rooms and the arrivals in the rest.

    Rooms are ranked by stays, ties by room id as decimal text ascending.  A bucket with no ranked room
    gives one row with null rank, room_id and room_count.
    """
    return histogram_with_top_terms(stays, "arriving_date", "room_id", interval, size).select(
        "key", "key_as_string", "doc_count", "rank", "room_id", "room_count", "sum_other_doc_count"
    )


def nest_buckets(flat: DataFrame) -> DataFrame:
    """Fold the ranked rows of each year into one record holding an array of room buckets in rank order."""
    bucket = F.struct(F.col("rank").alias("rank"), F.col("room_id").cast("string").alias("key"),
                      F.col("room_count").alias("doc_count"))
    grouped = flat.groupBy("key", "key_as_string", "doc_count", "sum_other_doc_count").agg(
        F.sort_array(F.collect_list(F.when(F.col("rank").isNotNull(), bucket))).alias("_b")
    )
    return grouped.select(
        "key", "key_as_string", "doc_count", "sum_other_doc_count",
        F.transform("_b", lambda b: F.struct(b["key"].alias("key"), b["doc_count"].alias("doc_count")))
        .cast(BUCKETS_SCHEMA).alias("buckets"),
    )


def top_rooms(stays: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` rooms with most stays, ties by room id as text, and the stays in all other rooms."""
    counts = materialize(term_counts(stays.withColumn("_all", F.lit(0)), ["_all"], "room_id"))
    kept = nested_terms(counts, ["_all"], "room_id", size)
    rest = terms_remainder(counts, kept, ["_all"])
    return kept.join(rest, "_all").select(
        F.col("rank").cast("int").alias("rank"), "room_id",
        F.col("room_count").cast("bigint").alias("room_count"), "sum_other_doc_count",
    )


def count_stays_in_period(stays: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Number of stays arriving between two dates, both inclusive (the stays themselves are not returned)."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    pred = (F.col("arriving_date") >= F.lit(lo)) & (F.col("arriving_date") <= F.lit(hi))
    return total_hits(stays, pred, "hits")


def guest_visit_counts(stays: DataFrame) -> DataFrame:
    """Per guest: stays, nights, distinct rooms, first and last arrival."""
    return (
        stays.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.coalesce(F.sum("staying_period"), F.lit(0)).cast("bigint").alias("nights"),
            F.countDistinct("room_id").alias("rooms"),
            F.min("arriving_date").alias("first_arrival"),
            F.max("arriving_date").alias("last_arrival"),
        )
    )


def normalize_service(col) -> F.Column:
    """Service name trimmed of edge white space and lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def service_counts_per_year(stays: DataFrame) -> DataFrame:
    """Stays per (arrival year, service), a service counted once per stay whatever its spelling."""
    per_stay = stays.filter(F.col("arriving_date").isNotNull() & F.col("services").isNotNull()).select(
        F.year("arriving_date").alias("year"),
        F.explode(F.array_distinct(F.transform("services", normalize_service))).alias("service"),
    )
    return (
        per_stay.filter(F.col("service").isNotNull() & (F.col("service") != ""))
        .groupBy("year", "service")
        .agg(F.count(F.lit(1)).alias("stays"))
    )


def monthly_room_sketches(stays: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """Arrivals per calendar month with a sketch of their rooms, small enough to keep and to merge into longer periods."""
    dated = stays.filter("arriving_date is not null").select(F.trunc("arriving_date", "month").alias("month"), "room_id")
    return value_sketches(dated, "month", "room_id", tracked)


def approx_top_rooms_per_year(months: DataFrame, size: int = 10, tracked: int = TRACKED) -> DataFrame:
    """Yearly arrivals with their most-booked rooms, merged from monthly sketches (see ``monthly_room_sketches``).

    Yearly totals are exact.  A room has between ``room_count`` and ``room_count + error`` stays.
    """
    per_year = materialize(merge_sketches(months, F.trunc("month", "year"), tracked))
    kept = materialize(top_sketched_values(per_year, "room_id", size, tracked))
    kept_sum = kept.groupBy("bucket").agg(F.sum("room_count").alias("_kept"), F.max("error").alias("_bound"))
    out = bucket_range(per_year, "bucket", "year").join(per_year.drop("sketch"), "bucket", "left") \
        .join(kept, "bucket", "left").join(kept_sum, "bucket", "left")
    whole = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("doc_count", "value_count", "_kept", "_bound")}
    return out.select(
        bucket_key("bucket").alias("key"), whole["doc_count"].alias("doc_count"), F.col("rank").cast("int"), "room_id",
        F.col("room_count").cast("bigint"), F.col("error").cast("bigint"), whole["_bound"].alias("doc_count_error_upper_bound"),
        (whole["value_count"] - whole["_kept"]).alias("sum_other_doc_count"),
    )


def approx_distinct_guests_per_year(stays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Stays (exact) and distinct guests (HyperLogLog++) per arrival year."""
    known = stays.filter(F.col("arriving_date").isNotNull() & F.col("client_id").isNotNull())
    return known.groupBy(F.year("arriving_date").alias("year")).agg(
        F.count(F.lit(1)).alias("stays"), F.approx_count_distinct("client_id", rsd).cast("bigint").alias("guests")
    )


def late_stored_stays(stays: DataFrame) -> DataFrame:
    """Per arrival year: current stays stored after their arrival day, and how late (in days) they were."""
    # The UTC day of the load instant, whatever the session time zone.
    loaded_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    delay = F.datediff(loaded_day, F.col("arriving_date"))
    late = stays.filter(F.col("arriving_date").isNotNull()).withColumn("_delay", delay).filter(F.col("_delay") > 0)
    return late.groupBy(F.year("arriving_date").alias("year")).agg(
        F.count(F.lit(1)).alias("late_stays"), F.avg("_delay").alias("avg_delay_days"),
        F.max("_delay").alias("max_delay_days"),
    )


# ---- jobs over stored tables ------------------------------------------------------------------

_DATE_ROOM = ["doc_id", "arriving_date", "room_id", "loaded_at"]


def run_arrival_histogram(spark: SparkSession, root: str) -> DataFrame:
    return arrival_histogram(read_current_stays(spark, root, ["arriving_date"]), "year")


def run_arrival_histogram_monthly(spark: SparkSession, root: str) -> DataFrame:
    return arrival_histogram(read_current_stays(spark, root, ["arriving_date"]), "month")


def run_arrivals_by_year(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_year(read_current_stays(spark, root, _DATE_ROOM), 10, "year")


def run_top_rooms_per_month(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_year(read_current_stays(spark, root, _DATE_ROOM), 10, "month")


def run_arrivals_by_year_nested(spark: SparkSession, root: str) -> DataFrame:
    """Nested yearly buckets, written as JSON (one record per year) and read back."""
    nested = nest_buckets(arrivals_by_year(read_current_stays(spark, root, _DATE_ROOM), 10, "year"))
    path = new_run_folder(spark, "arrivals_by_year_nested")
    write_result_json(nested, path)
    return read_result_json(spark, path, nested.schema)


def run_top_rooms(spark: SparkSession, root: str) -> DataFrame:
    return top_rooms(read_current_stays(spark, root, ["room_id"]), 10)


def run_count_stays_in_period(spark: SparkSession, root: str) -> DataFrame:
    return count_stays_in_period(read_current_stays(spark, root, ["arriving_date"]))


def run_guest_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    cols = ["client_id", "arriving_date", "staying_period", "room_id"]
    return guest_visit_counts(read_current_stays(spark, root, cols))


def run_approx_top_rooms_per_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_rooms_per_year(monthly_room_sketches(read_current_stays(spark, root, _DATE_ROOM)))


def run_approx_distinct_guests_per_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_guests_per_year(read_current_stays(spark, root, ["client_id", "arriving_date"]))


def run_late_stored_stays(spark: SparkSession, root: str) -> DataFrame:
    return late_stored_stays(read_current_stays(spark, root, ["arriving_date"]))


def run_service_counts_per_year(spark: SparkSession, root: str) -> DataFrame:
    return service_counts_per_year(read_current_stays(spark, root, ["arriving_date", "services"]))



# ---- SQL stating the same results (DuckDB dialect), used as an independent check ----------------

_HISTOGRAM_SQL = """
WITH {ctes},
c AS (SELECT date_trunc('{unit}', arriving_date)::DATE AS b, count(*) AS n
      FROM cs WHERE arriving_date IS NOT NULL GROUP BY 1),
r AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 1 {unit}))::DATE AS b FROM c)
SELECT epoch_ms(r.b::TIMESTAMP) AS key, strftime(r.b, '%Y-%m-%dT00:00:00.000Z') AS key_as_string,
       coalesce(c.n, 0)::BIGINT AS doc_count
FROM r LEFT JOIN c USING (b)
"""

_TOP_ROOMS_PER_BUCKET_SQL = """
WITH {ctes},
d AS (SELECT date_trunc('{unit}', arriving_date)::DATE AS b, room_id FROM cs WHERE arriving_date IS NOT NULL),
h AS (SELECT b, count(*) AS n FROM d GROUP BY b),
r AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 1 {unit}))::DATE AS b FROM h),
rc AS (SELECT b, room_id, count(*) AS room_count FROM d WHERE room_id IS NOT NULL GROUP BY b, room_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY b ORDER BY room_count DESC, CAST(room_id AS VARCHAR)) AS rank
           FROM rc),
kept AS (SELECT * FROM ranked WHERE rank <= 10),
tot AS (SELECT b, sum(room_count) AS t FROM rc GROUP BY b),
ks AS (SELECT b, sum(room_count) AS k FROM kept GROUP BY b)
SELECT epoch_ms(r.b::TIMESTAMP) AS key, strftime(r.b, '%Y-%m-%dT00:00:00.000Z') AS key_as_string,
       coalesce(h.n, 0)::BIGINT AS doc_count, kept.rank::INT AS rank, kept.room_id,
       kept.room_count::BIGINT AS room_count,
       (coalesce(tot.t, 0) - coalesce(ks.k, 0))::BIGINT AS sum_other_doc_count
FROM r LEFT JOIN h USING (b) LEFT JOIN kept USING (b) LEFT JOIN tot USING (b) LEFT JOIN ks USING (b)
"""

ARRIVAL_HISTOGRAM_SQL = _HISTOGRAM_SQL.format(ctes=CURRENT_CTES, unit="year")
ARRIVAL_HISTOGRAM_MONTHLY_SQL = _HISTOGRAM_SQL.format(ctes=CURRENT_CTES, unit="month")
ARRIVALS_BY_YEAR_SQL = _TOP_ROOMS_PER_BUCKET_SQL.format(ctes=CURRENT_CTES, unit="year")
TOP_ROOMS_PER_MONTH_SQL = _TOP_ROOMS_PER_BUCKET_SQL.format(ctes=CURRENT_CTES, unit="month")

TOP_ROOMS_SQL = f"""
WITH {CURRENT_CTES},
rc AS (SELECT room_id, count(*) AS room_count FROM cs WHERE room_id IS NOT NULL GROUP BY room_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY room_count DESC, CAST(room_id AS VARCHAR)) AS rank FROM rc)
SELECT rank::INT AS rank, room_id, room_count::BIGINT AS room_count,
       ((SELECT sum(room_count) FROM rc) - (SELECT sum(room_count) FROM ranked WHERE rank <= 10))::BIGINT
         AS sum_other_doc_count
FROM ranked WHERE rank <= 10
"""

COUNT_STAYS_IN_PERIOD_SQL = f"""
WITH {CURRENT_CTES}
SELECT count(*)::BIGINT AS hits FROM cs
WHERE arriving_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

GUEST_VISIT_COUNTS_SQL = f"""
WITH {CURRENT_CTES}
SELECT client_id, count(*)::BIGINT AS stays, coalesce(sum(staying_period), 0)::BIGINT AS nights,
       count(DISTINCT room_id)::BIGINT AS rooms, min(arriving_date) AS first_arrival,
       max(arriving_date) AS last_arrival
FROM cs WHERE client_id IS NOT NULL GROUP BY client_id
"""

SERVICE_COUNTS_PER_YEAR_SQL = f"""
WITH {CURRENT_CTES},
s AS (SELECT DISTINCT doc_id, year(arriving_date) AS y, lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS svc
      FROM (SELECT doc_id, arriving_date, unnest(services) AS x FROM cs
            WHERE arriving_date IS NOT NULL AND services IS NOT NULL))
SELECT y::INT AS year, svc AS service, count(*)::BIGINT AS stays
FROM s WHERE svc IS NOT NULL AND svc <> '' GROUP BY 1, 2
"""

LATE_STORED_STAYS_SQL = f"""
WITH {CURRENT_CTES},
l AS (SELECT arriving_date, date_diff('day', arriving_date, (loaded_at AT TIME ZONE 'UTC')::DATE) AS d
      FROM cs WHERE arriving_date IS NOT NULL)
SELECT year(arriving_date)::INT AS year, count(*)::BIGINT AS late_stays, avg(d)::DOUBLE AS avg_delay_days,
       max(d)::INT AS max_delay_days
FROM l WHERE d > 0 GROUP BY 1
"""
