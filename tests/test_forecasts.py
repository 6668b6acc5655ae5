"""Forecasts against what happened, and their layout."""

import datetime as dt
import math
import os

import pytest

from staylens.plans import forecasts
from staylens.plans.collections import read_current_rooms, read_current_stays


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_year_before(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    stays, rooms = read_current_stays(spark, root), read_current_rooms(spark, root)
    counts = {(r.room_class, r.month): r.arrivals for r in forecasts.monthly_arrivals(stays, rooms).collect()}
    last = max(month for _, month in counts)
    rows = forecasts.forecast_arrivals(stays, rooms).collect()
    assert len({(r.room_class, r.month) for r in rows}) == len(rows) == 24 * len({c for c, _ in counts})
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    past = [r for r in rows if r.month <= last]
    assert all(r.arrivals == counts.get((r.room_class, r.month), 0) for r in past)
    assert all(r.arrivals is None for r in rows if r.month > last) and len(past) * 2 == len(rows)
    repeated = sum(abs(r.arrivals - counts.get((r.room_class, r.month.replace(year=r.month.year - 1)), 0)) for r in past)
    assert sum(abs(r.arrivals - r.forecast) for r in past) <= repeated


def _forecast(spark, months):
    stays = [(i, month, 1) for i, month in enumerate(m for m, n in months for _ in range(n))]
    rooms = spark.createDataFrame([(1, None)], "doc_id BIGINT, description STRING")
    return forecasts.forecast_arrivals(spark.createDataFrame(stays, "doc_id BIGINT, arriving_date DATE, room_id BIGINT"), rooms).collect()


def test_short_and_empty_histories(spark):
    assert _forecast(spark, []) == []
    rows = _forecast(spark, [(dt.date(2024, 12, 3), 6), (dt.date(2025, 1, 31), 2)])
    assert len(rows) == 24 and {r.forecast for r in rows if r.month <= dt.date(2025, 1, 1)} == {0.0}
    assert {r.month: r.forecast for r in rows}[dt.date(2025, 6, 1)] == pytest.approx(4.0, rel=0.1)


def test_growth_is_carried_on(spark):
    rows = _forecast(spark, [(dt.date(y, m, 1), 20 * (y - 2020)) for y in (2021, 2022, 2023) for m in range(1, 13)])
    assert all(r.forecast == pytest.approx(60, rel=0.05) for r in rows if r.month.year == 2024)
