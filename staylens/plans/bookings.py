"""Reports on when rooms are booked and at what price.

Stays are first summed per room and day.  A room then has at most one row per calendar day, however many stays it
holds, so the windows over a room's days stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.plans.collections import CURRENT_CTES, current_rooms, current_stays, read_current_stays
from staylens.plans.star import room_class, room_occupancy_by_month
from staylens.session import materialize
from staylens.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def _utc_day(time: str, rounding=F.floor) -> Column:
    """UTC day of a timestamp; with ``F.ceil`` the first day that begins at or after it."""
    return F.date_from_unix_date(rounding(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int"))


def revenue_at_arrival_price(stays: DataFrame, room_versions: DataFrame) -> DataFrame:
    """Monthly revenue at the room price in force on the arrival day, and at the current price.

    ``stays`` are current stays, ``room_versions`` all stored versions of the rooms.  A stay before the first version
    of its room pays that version's price.  Stays without arrival, nights or either price do not count.
    """
    version = F.struct("loaded_at", "day_price")
    prices = room_versions.filter("loaded_at is not null").groupBy(
        F.col("doc_id").alias("room_id"), _utc_day("loaded_at", F.ceil).alias("day")
    ).agg(F.max(version).alias("_last"), F.min(version).alias("_first"))
    booked = stays.filter("room_id is not null and arriving_date is not null and staying_period is not null").groupBy(
        "room_id", F.col("arriving_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("stays"), F.sum("staying_period").alias("nights"))
    room = Window.partitionBy("room_id")
    until_now = room.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = booked.join(prices, ["room_id", "day"], "full")
    priced = days.select(
        "day", "stays", "nights",
        F.coalesce(F.max("_last").over(until_now), F.min("_first").over(room))["day_price"].alias("then"),
        F.max("_last").over(room)["day_price"].alias("now"),
    ).filter("stays is not null and then is not null and now is not null")
    return priced.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("stays").alias("stays"), F.sum("nights").alias("nights"),
        F.sum(F.col("nights") * F.col("then")).alias("revenue"), F.sum(F.col("nights") * F.col("now")).alias("revenue_now"),
    )


def double_booked_periods(stays: DataFrame) -> DataFrame:
    """Longest runs of nights on which two or more current stays hold the same room.

    Arrivals and departures per room and day give the number of stays in the room from each such day to the next.
    """
    held = stays.filter("room_id is not null and arriving_date is not null and staying_period >= 1")
    moves = held.select("room_id", F.explode(F.array(
        F.struct(F.col("arriving_date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("arriving_date", F.col("staying_period")).alias("day"), F.lit(-1).alias("step")),
    )).alias("_m"))
    days = moves.groupBy("room_id", F.col("_m.day").alias("day")).agg(
        F.sum("_m.step").alias("change"), F.count_if(F.col("_m.step") == 1).alias("arrivals"))
    room = Window.partitionBy("room_id").orderBy("day")
    spans = days.select("room_id", "day", "arrivals", F.lead("day").over(room).alias("next_day"), F.sum("change").over(room).alias("guests"))
    begins = (F.col("guests") >= 2) & (F.coalesce(F.lag("guests").over(room), F.lit(0)) < 2)
    periods = spans.withColumn("begins", begins).withColumn("period", F.count_if("begins").over(room)).filter("guests >= 2")
    return periods.groupBy("room_id", "period").agg(
        F.min("day").alias("first_night"), F.date_sub(F.max("next_day"), 1).alias("last_night"),
        F.datediff(F.max("next_day"), F.min("day")).cast("bigint").alias("nights"),
        F.sum(F.when(F.col("begins"), F.col("guests")).otherwise(F.col("arrivals"))).alias("stays"), F.max("guests").alias("peak"),
    ).drop("period")


def room_class_occupancy_weighted(stays: DataFrame, room_versions: DataFrame) -> DataFrame:
    """Occupancy per room class and month against the days on which the rooms of the class existed.

    A room exists from the day its first version was stored.  Every class has a row for every month from the first to
    the last with a booked night.
    """
    since = room_versions.groupBy("doc_id").agg(_utc_day(F.min("loaded_at")).alias("since"))
    rooms = current_rooms(room_versions, ["description"]).select("doc_id", F.nullif(room_class(F.col("description")), F.lit("")).alias("room_class"))
    rooms = materialize(rooms.join(since, "doc_id"))
    nights = room_occupancy_by_month(stays, rooms).join(rooms, F.col("room_id") == F.col("doc_id"))
    booked = materialize(nights.groupBy("room_class", "month").agg(F.sum("nights").alias("nights")))
    span = booked.agg(F.min("month").alias("low"), F.max("month").alias("high")).first()
    months = F.sequence(F.lit(span.low).cast("date"), F.lit(span.high).cast("date"), F.expr("interval 1 month"))
    left = F.greatest(F.lit(0), F.datediff(F.last_day("month"), F.greatest("since", "month")) + 1)
    existed = rooms.groupBy("room_class", "since").agg(F.count(F.lit(1)).alias("rooms")) \
        .select("*", F.explode(months).alias("month")) \
        .groupBy("room_class", "month").agg(F.sum(F.col("rooms") * left).alias("room_days"))
    same = existed["room_class"].eqNullSafe(booked["room_class"]) & (existed["month"] == booked["month"])
    count = F.coalesce(booked["nights"], F.lit(0))
    return existed.join(booked, same, "left").select(
        existed["room_class"], existed["month"], count.alias("nights"), "room_days",
        F.when(F.col("room_days") > 0, count / F.col("room_days")).alias("occupancy"),
    )


# ---- jobs over stored tables ------------------------------------------------------------------


def run_revenue_at_arrival_price(spark: SparkSession, root: str) -> DataFrame:
    stays = read_current_stays(spark, root, ["arriving_date", "staying_period", "room_id"])
    return revenue_at_arrival_price(stays, read_table(spark, root, "room_docs", ["doc_id", "day_price", "loaded_at"]))


def run_double_booked_periods(spark: SparkSession, root: str) -> DataFrame:
    return double_booked_periods(read_current_stays(spark, root, ["arriving_date", "staying_period", "room_id"]))


def run_room_class_occupancy_weighted(spark: SparkSession, root: str) -> DataFrame:
    stays = current_stays(read_table(spark, root, "annex_stays"), ["arriving_date", "staying_period", "room_id"])
    return room_class_occupancy_weighted(stays, read_table(spark, root, "annex_rooms"))


# ---- SQL stating the same results (DuckDB dialect), used as an independent check ----------------

REVENUE_AT_ARRIVAL_PRICE_SQL = f"""
WITH {CURRENT_CTES},
p AS (SELECT arriving_date, staying_period, cr.day_price AS now,
             coalesce((SELECT max(struct_pack(t := v.loaded_at, p := v.day_price)) FROM room_docs v
                       WHERE v.doc_id = cs.room_id AND v.loaded_at <= cs.arriving_date::TIMESTAMPTZ),
                      (SELECT min(struct_pack(t := v.loaded_at, p := v.day_price)) FROM room_docs v
                       WHERE v.doc_id = cs.room_id)).p AS arrival
      FROM cs JOIN cr ON cs.room_id = cr.doc_id)
SELECT date_trunc('month', arriving_date)::DATE AS month, count(*) AS stays, sum(staying_period)::BIGINT AS nights,
       sum(staying_period * arrival)::BIGINT AS revenue, sum(staying_period * now)::BIGINT AS revenue_now
FROM p WHERE arriving_date IS NOT NULL AND staying_period IS NOT NULL AND arrival IS NOT NULL AND now IS NOT NULL
GROUP BY 1
"""

DOUBLE_BOOKED_PERIODS_SQL = f"""
WITH {CURRENT_CTES},
n AS (SELECT doc_id, room_id, (arriving_date + i::INT)::DATE AS night FROM cs, range(staying_period) AS t(i)
      WHERE room_id IS NOT NULL AND arriving_date IS NOT NULL),
d AS (SELECT room_id, night, count(*) AS held FROM n GROUP BY ALL HAVING held >= 2),
g AS (SELECT *, night - (row_number() OVER (PARTITION BY room_id ORDER BY night))::INT AS run FROM d)
SELECT g.room_id, min(g.night) AS first_night, max(g.night) AS last_night, count(DISTINCT g.night) AS nights,
       count(DISTINCT n.doc_id) AS stays, max(held) AS peak
FROM g JOIN n ON g.room_id = n.room_id AND g.night = n.night GROUP BY g.room_id, run
"""

ROOM_CLASS_OCCUPANCY_WEIGHTED_SQL = """
WITH cs AS (SELECT * FROM annex_stays QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC) = 1),
r AS (SELECT doc_id, min(loaded_at) OVER (PARTITION BY doc_id)::DATE AS since,
             nullif(lower(regexp_extract(split_part(description, chr(10), 1), '(\\S+)', 1)), '') AS room_class
      FROM annex_rooms QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC) = 1),
n AS (SELECT r.room_class, date_trunc('month', arriving_date + i::INT)::DATE AS month, count(*) AS nights
      FROM cs JOIN r ON cs.room_id = r.doc_id, range(staying_period) AS t(i) WHERE arriving_date IS NOT NULL GROUP BY ALL),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM n),
e AS (SELECT room_class, month, sum(greatest(0, last_day(month) - greatest(since, month) + 1))::BIGINT AS room_days
      FROM r, m GROUP BY ALL)
SELECT e.room_class, e.month, coalesce(n.nights, 0) AS nights, room_days, coalesce(n.nights, 0) / nullif(room_days, 0) AS occupancy
FROM e LEFT JOIN n ON e.room_class IS NOT DISTINCT FROM n.room_class AND e.month = n.month
"""
