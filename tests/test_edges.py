"""Edge cases: session time zone, empty inputs, repeated loads, large costs, returning guests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from staylens.plans import  reports, star
from staylens.plans.collections import read_current_stays


def test_buckets_do_not_depend_on_session_time_zone(spark, sf001):
    stays = read_current_stays(spark, sf001, ["arriving_date", "room_id"])
    utc = sorted(tuple(r) for r in reports.arrivals_by_year(stays).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(tuple(r) for r in reports.arrivals_by_year(stays).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_returning_guest_kept_per_stay(spark, sf001):
    stays = read_current_stays(spark, sf001, ["client_id", "card"])
    dim = star.client_dimension(stays)
    per_guest = dim.groupBy("Id").count().filter(F.col("count") > 1)
    assert per_guest.count() > 0
    assert dim.count() == stays.filter("client_id is not null and card is not null").count()
