import datetime as dt
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from builders import NOON, aq_rows, dim, raw
from skyledger.operators import reports
from skyledger.plans import models

D = Decimal


def day(n, month=11):
    return dt.date(2025, month, n)


def air(spark, values):
    return aq_rows(spark, [(NOON, 1, date, code, None if v is None else D(v), "µg/m³", "open-meteo")
                           for date, code, v in values])


def rain(spark, millimetres):
    """One payload with an hour for each date."""
    return raw(spark, [{"hourly": {"time": [f"{date}T05:00" for date in millimetres],
                                   "temperature_2m": [2] * len(millimetres),
                                   "precipitation": list(millimetres.values())}}])


def test_an_episode_ends_at_the_limit_at_nulls_and_at_gaps(spark):
    values = [(day(30, 10), "pm25", 16), (day(31, 10), "pm25", 20), (day(1), "pm25", 17), (day(2), "pm25", 15),
              (day(3), "pm25", 18), (day(4), "pm25", None), (day(5), "pm25", 19), (day(7), "pm25", 30),
              (day(7), "o3", 101)]
    weather = rain(spark, {day(31, 10): 0.5, day(1): 0.25, day(2): 9, day(7): None})
    found = reports.pollution_episodes(weather, air(spark, values), dim(spark)).orderBy("parameter", "start_date")
    assert list(map(tuple, found.collect())) == [
        (1, "o3", day(7), day(7), 1, D(101), None),
        (1, "pm25", day(30, 10), day(1), 3, D(20), D("0.75")), (1, "pm25", day(3), day(3), 1, D(18), None),
        (1, "pm25", day(5), day(5), 1, D(19), None), (1, "pm25", day(7), day(7), 1, D(30), None)]
    assert reports.pollution_episodes(weather, air(spark, values), dim(spark), {"pm25": 25.5}).count() == 1


def test_monthly_report_counts_overlapping_rain_once(spark):
    weather = rain(spark, {day(1): 0.6, day(2): 1.5}).unionByName(rain(spark, {day(1): 0.6, day(2): 1.5}))
    values = [(day(1), "pm25", 4), (day(2), "pm25", 5), (day(3), "so2", 9), (day(1, 12), "so2", 9)]
    found = reports.monthly_city_report(weather, air(spark, values), dim(spark)).orderBy("month")
    name = ("Brenmoor Vale", "US")
    assert list(map(tuple, found.collect())) == [
        (1, day(1), *name, 2, 2.0, D(2), D(2), None, D("2.1"), 1, 2, 4.5, None, None, None),
        (1, day(1, 12), *name, 0, None, None, None, None, None, 0, 0, None, None, None, None)]


def test_forecasts_are_compared_with_the_latest_measurement(spark):
    def fetch(hour, minute, temperature):  # loaded on November 10; 12:00 in Chicago is 18:00 UTC
        payload = {"hourly": {"time": ["2025-11-10T12:00"], "temperature_2m": [temperature]}}
        return raw(spark, [payload], ingest_ts=dt.datetime(2025, 11, 10, hour, minute))

    forecasts = fetch(15, 30, 7).unionByName(fetch(15, 45, 1)).unionByName(fetch(15, 45, 1))
    measured = fetch(18, 0, 9).unionByName(fetch(20, 0, 4)).unionByName(fetch(20, 0, 3))
    assert reports.forecast_accuracy(forecasts, dim(spark)).count() == 0
    found = reports.forecast_accuracy(forecasts.unionByName(measured), dim(spark)).collect()
    assert list(map(tuple, found)) == [(1, 3, 2, 0.0, 3.0)]


def test_forecast_errors_of_all_weeks_add_up(spark):
    def fetch(date, hour, temperature, city_id=1, loaded=True):  # 23:00 in Chicago is 05:00 UTC of the next day
        payload = {"hourly": {"time": [f"{date}T23:00", None], "temperature_2m": [temperature, 5]}}
        at = dt.datetime(date.year, date.month, date.day) + dt.timedelta(hours=hour)
        return raw(spark, [payload], city_id=city_id, ingest_ts=at if loaded else None)

    rows = [fetch(day(9), 26, 1), fetch(day(9), 30, 2), fetch(day(10), 26, 8), fetch(day(10), 29, 5),  # Sunday and Monday
            fetch(day(17), 26, 7), fetch(day(17), 26, 7), fetch(day(17), 40, 4), fetch(day(17), 20, 4),
            fetch(day(18), 26, 9), fetch(day(18), 30, None), fetch(day(18), 30, 2, loaded=False),  # never measured
            fetch(day(17), 26, 7, city_id=9), fetch(day(17), 40, 4, city_id=9), fetch(day(17), 40, 4, city_id=None)]
    found = reports.forecast_accuracy(reduce(DataFrame.unionByName, rows), dim(spark)).orderBy("lead_hours").collect()
    assert list(map(tuple, found)) == [(1, 3, 3, pytest.approx(5 / 3), pytest.approx(7 / 3)), (1, 9, 1, 0.0, 0.0)]


def test_an_export_takes_the_place_of_the_earlier_one(spark, scratch):
    marts = [spark.createDataFrame([(n, day(1))], "city_id bigint, date date") for n in (1, 2, 2)]
    for mart in marts:
        assert models.export_daily_mart(mart, scratch).collect() == mart.collect()
        assert spark.read.parquet(f"{scratch}/daily_mart").collect() == mart.collect()
    assert spark.read.parquet(f"{scratch}/_earlier/*").count() == 2
