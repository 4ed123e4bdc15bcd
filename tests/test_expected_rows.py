"""Small operators against rows written out by hand."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from builders import NOON, aq_responses, aq_rows, dim, raw, weather_responses
from skyledger.operators import air_quality, timezones, weather
from skyledger.plans import ingest
from skyledger.sources.tables import scan_sources
from skyledger.sources.warehouse import Warehouse

D = Decimal
SAT, SUN = dt.date(2025, 11, 1), dt.date(2025, 11, 2)
RUN = dt.date(2025, 11, 3)
CLOCK = dt.datetime(2025, 11, 3, 6)

# Made up: a null label between two days, one short and one long array, and an hour that is repeated in Chicago.
PAYLOAD = {"hourly": {"time": ["2025-11-01T22:00", None, "2025-11-02T01:00", "2025-11-02T01:00"],
                      "temperature_2m": [4, 5, 6, 9], "relative_humidity_2m": [50, 60, 70],
                      "precipitation": [0.1, 0.2, 0.3, 0.4, 0.5]}}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_scan_sources(spark, scratch):
    raw(spark, [PAYLOAD] * 3).write.parquet(f"{scratch}/weather_raw.parquet")
    dim(spark).write.parquet(f"{scratch}/dim_city.parquet")
    aq_rows(spark, []).write.parquet(f"{scratch}/air_quality.parquet")
    assert rows(scan_sources(spark, scratch)) == [
        ("core", "dim_city", 3), ("raw", "air_quality", 0), ("raw", "weather_hourly", 3)]


def test_align_parallel_arrays_and_drop_missing_times(spark):
    aligned = [(NOON, 1, 1, "2025-11-01T22:00", D(4), D(50), D("0.1")),
               (NOON, 1, 2, None, D(5), D(60), D("0.2")),
               (NOON, 1, 3, "2025-11-02T01:00", D(6), D(70), D("0.3")),
               (NOON, 1, 4, "2025-11-02T01:00", D(9), None, D("0.4"))]
    stored = raw(spark, [PAYLOAD])
    assert list(map(tuple, weather.align_parallel_arrays(stored).orderBy("position").collect())) == aligned
    assert list(map(tuple, weather.drop_missing_times(stored).orderBy("position").collect())) == [
        aligned[0], aligned[2], aligned[3]]


def test_parse_observed_time(spark):
    assert rows(weather.parse_observed_time(raw(spark, [PAYLOAD, PAYLOAD]))) == [
        ("2025-11-01T22:00", dt.datetime(2025, 11, 1, 22), SAT), ("2025-11-02T01:00", dt.datetime(2025, 11, 2, 1), SUN)]


def test_daily_measures(spark):
    stored = raw(spark, [PAYLOAD])
    assert rows(weather.daily_means(stored)) == [(1, SAT, 4.0, 50.0), (1, SUN, 7.5, 70.0)]
    assert rows(weather.daily_extremes(stored)) == [(1, SAT, D(4), D(4)), (1, SUN, D(6), D(9))]
    assert rows(weather.daily_precipitation(stored)) == [(1, SAT, D("0.1")), (1, SUN, D("0.7"))]


def test_daily_extremes_latest_forgets_earlier_payloads(spark):
    label = ["2025-11-01T22:00"]
    early = raw(spark, [{"hourly": {"time": label, "temperature_2m": [30]}}], ingest_ts=dt.datetime(2025, 11, 1))
    late = raw(spark, [{"hourly": {"time": label, "temperature_2m": [None]}}], ingest_ts=dt.datetime(2025, 11, 2))
    assert rows(weather.daily_extremes_latest(early)) == [(1, SAT, D(30), D(30))]
    assert rows(weather.daily_extremes_latest(early.unionByName(late))) == [(1, SAT, None, None)]


def test_join_weather_city_keeps_inactive_and_drops_unknown_cities(spark):
    one = {"hourly": {"time": ["2025-11-01T22:00"], "temperature_2m": [4]}}
    stored = raw(spark, [one], city_id=3).unionByName(raw(spark, [one], city_id=9))
    assert rows(timezones.join_weather_city(stored, dim(spark))) == [
        (3, "Kesh Tal", "NP", "Asia/Kathmandu", dt.datetime(2025, 11, 1, 22), SAT, D(4), None, None)]


def test_wall_clocks_and_clock_changes(spark):
    # Clocks in Chicago go back on November 2 at 02:00: 01:00 occurs twice, and standard time is UTC-6.
    stored = raw(spark, [PAYLOAD])
    repeated = ("America/Chicago", dt.datetime(2025, 11, 2, 1), dt.datetime(2025, 11, 2, 7))
    assert rows(timezones.wall_clock_instants(stored, dim(spark))) == [
        ("America/Chicago", dt.datetime(2025, 11, 1, 22), dt.datetime(2025, 11, 2, 3)), repeated]
    assert rows(timezones.clock_change_hours(stored, dim(spark)).select("timezone", "wall_clock", "kind", "instant")) \
        == [(*repeated[:2], "repeated", repeated[2])]


def test_a_stray_date_leaves_the_instants_as_they_are(spark):
    stored = raw(spark, [PAYLOAD])
    stray = stored.withColumn("date_from", F.lit("0001-01-01").cast("date")).withColumn(
        "date_to", F.lit("9999-01-01").cast("date"))
    assert timezones.offsets_for_join(stray, dim(spark)) is None
    assert rows(timezones.core_weather_hourly(stray, dim(spark))) == rows(timezones.core_weather_hourly(
        stored, dim(spark)))


def test_unpivot_pollutants(spark):
    responses = aq_responses(spark, [(1, SAT, 200, {"hourly": {"pm2_5": [1, None], "ozone": []}}), (2, SAT, 404, {})])
    assert rows(air_quality.unpivot_pollutants(responses)) == [
        (1, SAT, "no2", [], "µg/m³"), (1, SAT, "o3", [], "µg/m³"), (1, SAT, "pm10", [], "µg/m³"),
        (1, SAT, "pm25", [1.0, None], "µg/m³")]


def test_payload_date_bounds(spark):
    responses = weather_responses(spark, [(1, RUN, 200, PAYLOAD), (2, RUN, 200, {}), (3, RUN, 500, PAYLOAD)])
    assert rows(weather.response_date_bounds(responses)) == [(1, RUN, SAT, SUN), (2, RUN, RUN, RUN)]


def test_append_raw_weather_leaves_out_failures_and_inactive_cities(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("dim_city", dim(spark))
    wh.init_tables()
    wh.append("weather_raw", raw(spark, [{}]))
    responses = weather_responses(spark, [(1, RUN, 200, PAYLOAD), (2, RUN, 500, PAYLOAD), (3, RUN, 200, PAYLOAD),
                                          (1, SUN, 200, PAYLOAD)])
    assert rows(ingest.append_raw_weather(wh, responses, RUN, CLOCK)) == [
        (NOON, 1, dt.date(2025, 11, 9), dt.date(2025, 11, 10), "{}"), (CLOCK, 1, SAT, SUN, json.dumps(PAYLOAD))]
