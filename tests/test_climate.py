"""Percentiles, unusual days, hourly series and city versions against plain computations on made-up rows."""

import datetime as dt
import random
import re
import statistics
from decimal import Decimal as D

import pytest

from builders import CITIES, EXAMPLE, dim, raw
from skyledger import schemas
from skyledger.operators import climate, weather
from skyledger.plans import update_cities
from skyledger.sources.warehouse import Warehouse


def test_percentiles_lie_within_a_hundredth_in_rank(spark):
    pick = random.Random(1)
    hours = [(1 + n % 3, dt.date(2024 + n % 2, 1 + n % 5, 1 + n % 28), D(round(pick.gauss(n % 3 * 10, 5), 1))) for n in range(30_000)]
    hours += [(1, dt.date(2025, 12, 1), None), (2, dt.date(2025, 12, 1), D(4))]
    df = spark.createDataFrame(hours, "city_id long, observed_date date, temperature_c decimal(18,6)")
    cities = dim(spark, [(*row[:2], "XX", *row[3:]) for row in CITIES])  # one country for all
    found = climate.climate_percentiles(climate.temperature_summaries(df), cities).collect()
    assert len(found) == 5 * 4 + 2
    for row in found:
        own = [float(t) for city, day, t in hours if day.month == row.month and row.city_id in (None, city) and t is not None]
        assert row.n_hours == len(own)
        for share, value in ((0.05, row.p05_c), (0.5, row.p50_c), (0.95, row.p95_c)):
            assert sum(t <= value for t in own) >= (share - 0.01) * len(own)
            assert sum(t >= value for t in own) >= (0.99 - share) * len(own)


def test_unusual_days_match_a_search_of_the_calendar(spark):
    pick, start = random.Random(3), dt.date(2023, 6, 1)
    days = [start + dt.timedelta(n) for n in range(1000) if n % 7]
    values = [(city, day, "pm10", round(pick.gauss(20, 3) + 30 * (pick.random() < 0.03), 1)) for city in (1, 2) for day in days]
    values += [(3, day, "o3", 5.0) for day in days] + [(4, day, "o3", float(n)) for n, day in enumerate(days[:9])]
    place = lambda day: dt.date(2001, day.month, 28 if (day.month, day.day) == (2, 29) else day.day).timetuple().tm_yday
    expected = set()
    for city, day, measure, value in values:
        near = [v for c, d, m, v in values if (c, m) == (city, measure)
                and min((place(d) - place(day)) % 365, (place(day) - place(d)) % 365) <= 15]
        usual = statistics.median(near)
        spread = statistics.median([abs(v - usual) for v in near])
        if len(near) >= 10 and spread > 0 and abs(value - usual) / (1.4826 * spread) > 3.5:
            expected.add((city, day, measure, value, round(usual, 6), round((value - usual) / (1.4826 * spread), 6)))
    df = spark.createDataFrame(values, "city_id long, date date, measure string, value double")
    found = {(*r[:4], round(r.usual, 6), round(r.score, 6)) for r in climate.unusual_days(df).collect()}
    assert found == expected and len(found) > 20


def test_unusual_days_compute_medians_once_in_even_shares(spark):
    df = spark.createDataFrame([], "city_id long, date date, measure string, value double")
    plan = climate.unusual_days(df.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    # A filter that repeats the distances would sort all values near a day again for each of them.
    assert not re.search(r"Filter .*(transform|sort_array)", plan)
    assert "RepartitionByExpression [city_id" in plan


def test_unusual_days_shuffle_values_without_their_calendar_day(spark):
    df = spark.createDataFrame([], "city_id long, date date, measure string, value double")
    plan = climate.unusual_days(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "dayofyear" in plan and "dayofyear" not in plan[plan.index("RepartitionByExpression"):]


def test_unusual_days_take_null_keys_and_dates_as_groups_and_count_repeated_rows(spark):
    days = [dt.date(2025, 3, 1 + n) for n in range(12)]
    steady = lambda city, measure, dates: [(city, date, measure, 10.0 + n % 3) for n, date in enumerate(dates)]
    rows = steady(None, "o3", days) + [(None, days[0], "o3", 90.0)] * 2 + [(None, days[0], "o3", None)]
    rows += steady(1, None, days) + [(1, days[5], None, 80.0)] + steady(2, "o3", [None] * 12) + [(2, None, "o3", 70.0)]
    rows += steady(3, "o3", days[:8]) + [(3, days[0], "o3", 60.0), (3, days[0], "o3", None)]  # nine values
    df = spark.createDataFrame(rows, "city_id long, date date, measure string, value double")
    found = climate.unusual_days(df).collect()
    assert sorted((tuple(row[:4]) for row in found), key=lambda row: row[3]) == [
        (2, None, "o3", 70.0), (1, days[5], None, 80.0), *[(None, days[0], "o3", 90.0)] * 2]
    assert {row.usual for row in found} == {11.0}


def test_short_gaps_are_filled_on_a_straight_line(spark):
    at = lambda hour: dt.datetime(2025, 11, 1) + dt.timedelta(hours=hour)
    rows = [(1, at(6), D(10), None), (1, at(9), D(16), D(50)), (1, at(9), D(18), None), (1, at(15), D(17), D(56)),
            (1, at(22), D(1), None), (2, at(0), None, None)]
    df = spark.createDataFrame(rows, "city_id long, ts_local timestamp, temperature_c decimal(18,6), humidity_pct decimal(18,6)")
    found = {(r.measure[0], int((r.ts - at(0)).total_seconds() / 3600)): (pytest.approx(r.value), r.filled)
             for r in climate.continuous_hours(df).collect()}
    assert found == {
        ("t", 6): (10, False), ("t", 7): (10 + 7 / 3, True), ("t", 8): (10 + 14 / 3, True), ("t", 9): (17, False),
        **{("t", hour): (17, True) for hour in range(10, 15)}, ("t", 15): (17, False), ("t", 22): (1, False),
        ("h", 9): (50, False), **{("h", hour): (50 + hour - 9, True) for hour in range(10, 15)}, ("h", 15): (56, False)}


def test_changed_details_start_a_new_version(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("dim_city", dim(spark))
    batch = [(2, "Harrowgate", "DE", D(1), D(2), None, None), (1, "Harrowgate", "DE", None, D("13.405"), "Europe/Paris", None),
             (3, "Kesh Tal", "NP", None, None, None, False), (4, "Unknown", "NP", D(1), D(1), None, None)]
    batch = spark.createDataFrame(batch, schemas.CITY_BATCH)
    days = raw(spark, [EXAMPLE], city_id=2).unionByName(raw(spark, [EXAMPLE], city_id=1))  # November 9 and 10
    facts, first, second = weather.fct_weather_daily(days), dt.date(2025, 11, 10), dt.date(2025, 12, 1)
    for _ in range(2):
        history = update_cities.update_cities(wh, batch, first)
        found = {(r.city_id, r.version): (r.valid_from, r.valid_to, r.timezone, r.weather_days)
                 for r in update_cities.with_weather_days(history, facts).collect()}
        assert found == {(1, 1): (None, None, "America/Chicago", 2), (2, 1): (None, first, "Europe/Berlin", 1),
                         (2, 2): (first, None, "Europe/Paris", 1), (3, 1): (None, None, "Asia/Kathmandu", 0)}
        assert {r.city_id: r.timezone for r in wh.read("dim_city").collect()}[2] == "Europe/Paris"
    inactive = spark.createDataFrame([(1, "Harrowgate", "DE", None, None, None, False)], schemas.CITY_BATCH)
    later = update_cities.update_cities(wh, inactive, second).where("city_id = 2").orderBy("version").collect()
    assert [(r.valid_from, r.valid_to, r.active) for r in later] == [
        (None, first, True), (first, second, True), (second, None, False)]
