"""Pollutant forecasts on made-up series."""

import datetime as dt
import math
import random
from decimal import Decimal as D

import pytest

from builders import CITIES, EXAMPLE, NOON, aq_rows, dim, raw
from skyledger.operators import outlook

FIRST, START, LAST = dt.date(2025, 6, 1), dt.date(2025, 11, 1), dt.date(2025, 11, 20)


def measured_days(seed=2):
    """pm10 swings around each city's own level, o3 moves in rare steps; city 1 has no values."""
    pick, rows = random.Random(seed), []
    for city, level in ((2, 20), (3, 60)):
        step = 50
        for n in range((LAST - FIRST).days + 1):
            step += 20 * (pick.random() < 0.02)
            for code, value in (("PM10", level + pick.gauss(0, 5)), ("o3", step)):
                rows.append((NOON, city, FIRST + dt.timedelta(n), code, D(str(round(value, 3))), "µg/m³", "test"))
    return rows


def forecasts(spark, rows, payloads):
    known = outlook.known_the_day_before(aq_rows(spark, rows), payloads, dim(spark)).cache()
    return outlook.forecast_air_quality(known, START)


def test_rows_and_errors(spark):
    made = forecasts(spark, measured_days(), raw(spark, [EXAMPLE], city_id=2))
    rows = {(r.city_id, r.date, r.parameter): r for r in made.collect()}
    ahead = LAST + dt.timedelta(1)
    days = [START + dt.timedelta(n) for n in range(20)]
    assert set(rows) == ({(city, day, code) for city in (2, 3) for day in days for code in ("pm10", "o3")}
                         | {(city, ahead, code) for city in (1, 2) for code in ("pm25", "pm10", "o3", "no2")})
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows.values())
    assert rows[1, ahead, "pm10"].forecast == pytest.approx(40, abs=2)  # no history: the mean of all
    assert rows[1, ahead, "no2"].forecast == 0  # never measured anywhere
    errors = {r.parameter: r for r in outlook.forecast_errors(made).collect()}
    assert errors["pm10"].forecast_error < 0.9 * errors["pm10"].repeated_error
    assert errors["o3"].forecast_error <= errors["o3"].repeated_error  # steps are best repeated


def test_later_data_changes_no_forecast(spark):
    cut = dt.date(2025, 11, 11)  # the example payload was loaded on this day
    rows = measured_days()
    changed = [(*r[:4], r[4] * 3 if r[2] >= cut else r[4], *r[5:]) for r in rows]
    hot = {"hourly": {**EXAMPLE["hourly"], "temperature_2m": [40.0, 41.0, 42.0]}}
    before = forecasts(spark, rows, raw(spark, [EXAMPLE], city_id=2))
    after = forecasts(spark, changed, raw(spark, [hot], city_id=2))
    earlier = lambda df: {(r.city_id, r.date, r.parameter, r.forecast) for r in df.collect() if r.date <= cut}
    assert earlier(before) == earlier(after) and len(earlier(before)) == 44


def test_no_air_quality(spark):
    assert forecasts(spark, [], raw(spark, [EXAMPLE])).collect() == []


def test_weather_counts_once_all_of_it_is_past(spark):
    seen = outlook.weather_seen(raw(spark, [EXAMPLE], city_id=CITIES[0][0])).collect()
    assert [(r.date, round(r.seen.temperature_c, 3), round(r.seen.rain_mm, 3)) for r in seen] == [
        (dt.date(2025, 11, 12), 1.333, 0.167)]
