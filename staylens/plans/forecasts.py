"""Expected arrivals per room class and month.

Stays are counted per room, class and month first; everything after that works on one row per class and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.plans.collections import read_current_rooms, read_current_stays
from staylens.plans.star import room_class
from staylens.session import materialize

#: Arrivals that the season of the whole house counts for beside a class's own arrivals in a month.
HOUSE_WEIGHT = 100.0


def monthly_arrivals(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Arrivals per class of room and month, for stays in a current room; rooms without a class share the class null."""
    per_room = stays.filter("room_id is not null and arriving_date is not null") \
        .groupBy("room_id", F.trunc("arriving_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    classes = rooms.select(F.col("doc_id").alias("room_id"), F.nullif(room_class(F.col("description")), F.lit("")).alias("room_class"))
    return per_room.join(classes, "room_id").groupBy("room_class", "month").agg(F.sum("n").alias("arrivals"))


def next_year(arrivals: DataFrame, classes: DataFrame, first: dt.date, start: dt.date) -> DataFrame:
    """Forecast of the twelve months from ``start``, learned from the months from ``first`` until then.

    A class's mean arrivals in the same month of earlier years are drawn towards its share of the house's season, the
    more so the fewer arrivals it has (posterior mean of a Poisson rate), then scaled by the house's growth.
    """
    known = (start.year - first.year) * 12 + start.month - first.month
    past = arrivals.filter(F.col("month") < F.lit(start))
    ago = F.round(F.months_between(F.lit(start), "month")).cast("int")
    total, latest = past.agg(F.coalesce(F.sum("arrivals"), F.lit(0)), F.coalesce(F.sum(F.when(ago <= 12, F.col("arrivals"))), F.lit(0))).first()
    growth = latest * known / (12 * total) if known >= 24 and total else 1.0
    own = past.groupBy(F.col("room_class").alias("_class"), F.pmod(-ago, F.lit(12)).alias("_slot")).agg(F.sum("arrivals").alias("own"))
    grid = classes.select("room_class", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("slot"))
    filled = grid.join(own, F.col("room_class").eqNullSafe(F.col("_class")) & (F.col("slot") == F.col("_slot")), "left") \
        .select("room_class", "slot", F.coalesce("own", F.lit(0)).alias("own"))
    years = F.floor((F.lit(known) + F.col("slot")) / 12)
    share = F.sum("own").over(Window.partitionBy("room_class")) / F.lit(max(total, 1))
    season = F.when(years > 0, F.sum("own").over(Window.partitionBy("slot")) / years).otherwise(F.lit(total / max(known, 1)))
    rated = filled.select("room_class", "slot", "own", years.alias("years"), (share * season).alias("expected"))
    rate = F.when(F.col("expected") > 0, (F.col("own") + HOUSE_WEIGHT) / (F.col("years") + HOUSE_WEIGHT / F.col("expected")))
    return rated.select("room_class", F.add_months(F.lit(start), F.col("slot")).alias("month"),
                        (F.coalesce(rate, F.lit(0.0)) * growth).alias("forecast"))


def forecast_arrivals(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Forecast of the last twelve months with arrivals, beside what happened, and of the twelve months after them.

    Forecasts of the past year know only the arrivals before it.  ``arrivals`` is null for months to come.
    """
    counts = materialize(monthly_arrivals(stays, rooms))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return counts.select("room_class", "month", "arrivals", F.lit(0.0).alias("forecast"))
    classes = counts.select("room_class").distinct()
    following = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1)
    year_before = following.replace(year=following.year - 1)
    both = next_year(counts, classes, first, year_before).unionAll(next_year(counts, classes, first, following))
    seen = counts.select(F.col("room_class").alias("_class"), F.col("month").alias("_month"), "arrivals")
    happened = F.when(F.col("month") <= F.lit(last), F.coalesce("arrivals", F.lit(0)))
    return both.join(seen, F.col("room_class").eqNullSafe(F.col("_class")) & (F.col("month") == F.col("_month")), "left") \
        .select("room_class", "month", happened.alias("arrivals"), "forecast")


def run_forecast_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return forecast_arrivals(read_current_stays(spark, root, ["arriving_date", "room_id"]), read_current_rooms(spark, root, ["description"]))
