import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import EXAMPLE, NOON, raw
from skyledger import schemas
from skyledger.functions import spread
from skyledger.operators import weather

D = Decimal


def by_date(rows):
    return {r["date"]: r for r in rows}


def test_example_hourly_rows_and_daily_stats(spark):
    hourly = weather.stg_weather_hourly(raw(spark, [EXAMPLE]))
    assert hourly.columns == weather.HOURLY_COLUMNS
    assert hourly.count() == 3
    daily = by_date(weather.stg_weather_observations(raw(spark, [EXAMPLE])).collect())
    nov9, nov10 = daily[dt.date(2025, 11, 9)], daily[dt.date(2025, 11, 10)]
    assert (nov9.avg_temp_c, nov9.min_temp_c, nov9.max_temp_c) == (1.0, D("1.000000"), D("1.000000"))
    assert nov9.avg_humidity_pct == 80.0 and nov9.precipitation_mm == D("0")
    assert nov10.avg_temp_c == 1.5 and nov10.min_temp_c == D("-2") and nov10.max_temp_c == D("5")
    assert nov10.avg_humidity_pct == 60.0 and nov10.precipitation_mm == D("0.5")


def test_observed_time_is_wall_clock_not_shifted(spark):
    row = weather.stg_weather_hourly(raw(spark, [EXAMPLE])).orderBy("observed_ts_utc").first()
    assert row.observed_ts_utc == dt.datetime(2025, 11, 9, 23, 0)
    assert row.observed_date == dt.date(2025, 11, 9)


def test_appending_twice_doubles_rainfall_and_latest_counts_once(spark):
    twice = raw(spark, [EXAMPLE, EXAMPLE])
    assert weather.stg_weather_hourly(twice).count() == 6
    daily = by_date(weather.stg_weather_observations(twice).collect())
    assert daily[dt.date(2025, 11, 10)].avg_temp_c == 1.5
    assert daily[dt.date(2025, 11, 10)].precipitation_mm == D("1.0")
    latest = by_date(weather.weather_observations_latest(twice).collect())
    assert latest[dt.date(2025, 11, 10)].precipitation_mm == D("0.5")


def test_latest_keeps_newest_ingest_and_null_ranks_lowest(spark):
    old = {"hourly": {"time": ["2025-11-10T01:00"], "temperature_2m": [1], "precipitation": [1]}}
    new = {"hourly": {"time": ["2025-11-10T01:00"], "temperature_2m": [2], "precipitation": [2]}}
    rows = (raw(spark, [old], ingest_ts=None)
            .unionByName(raw(spark, [new], ingest_ts=dt.datetime(2025, 11, 10, 6)))
            .unionByName(raw(spark, [old], ingest_ts=dt.datetime(2025, 11, 10, 5))))
    got = weather.stg_weather_hourly_latest(rows).collect()
    assert [r.temperature_c for r in got] == [D("2")]
    only_null = raw(spark, [old, new], ingest_ts=None)
    assert sorted(r.temperature_c for r in weather.stg_weather_hourly_latest(only_null).collect()) == [D(1), D(2)]


def test_latest_keeps_a_label_repeated_inside_one_payload(spark):
    # Two 01:00 labels, as at a clock change set back.
    p = {"hourly": {"time": ["2025-11-02T01:00", "2025-11-02T01:00"], "temperature_2m": [3, 4]}}
    got = weather.stg_weather_hourly_latest(raw(spark, [p, p])).collect()
    assert sorted(r.temperature_c for r in got) == [D(3), D(4)]


@pytest.mark.parametrize("most", [1, 100])
def test_only_rows_equal_in_every_column_are_copies(spark, monkeypatch, most):
    monkeypatch.setattr(spread, "PAYLOADS_PER_TASK", most)
    day = dt.date(2025, 11, 9)
    rows = [(None, 1, None, day, "{}"), (None, 1, day, None, "{}"), (None, 1, day, None, None), (None, 1, day, None, ""),
            (None, None, None, None, None), (NOON, 1, day, day, "{}"), (NOON, 2, day, day, "{}"), (NOON, 2, day, day, "{ }")]
    found = spread.distinct_rows(spark.createDataFrame(rows * 3, schemas.WEATHER_RAW), tasks=4).collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == set(rows)
    assert spread.distinct_rows(spark.createDataFrame([], schemas.WEATHER_RAW), tasks=4).count() == 0


def test_short_long_and_missing_arrays(spark):
    p = {"hourly": {"time": ["2025-11-10T00:00", "2025-11-10T01:00"], "temperature_2m": [1.5],
                    "relative_humidity_2m": [10, 20, 30]}}
    rows = weather.stg_weather_hourly(raw(spark, [p])).orderBy("observed_ts_utc").collect()
    assert [r.temperature_c for r in rows] == [D("1.5"), None]
    assert [r.humidity_pct for r in rows] == [D(10), D(20)]
    assert [r.precipitation_mm for r in rows] == [None, None]
    daily = weather.stg_weather_observations(raw(spark, [p])).first()
    assert daily.precipitation_mm is None


def test_empty_payloads_give_no_rows(spark):
    payloads = [{}, {"hourly": None}, {"hourly": {"time": []}}, {"hourly": {}}, {"latitude": 1.0}]
    assert weather.stg_weather_hourly(raw(spark, payloads)).count() == 0
    assert weather.unnest_time(raw(spark, payloads)).count() == 0


def test_null_label_dropped_without_shifting_and_positions_are_one_based(spark):
    p = {"hourly": {"time": ["2025-11-10T00:00", None, "2025-11-10T02:00"], "temperature_2m": [1, 2, 3]}}
    unnested = weather.unnest_time(raw(spark, [p])).orderBy("position").collect()
    assert [(r.position, r.ts_text) for r in unnested] == [(1, "2025-11-10T00:00"), (2, None), (3, "2025-11-10T02:00")]
    hourly = weather.stg_weather_hourly(raw(spark, [p])).orderBy("observed_ts_utc").collect()
    assert [r.temperature_c for r in hourly] == [D(1), D(3)]


def test_quoted_numbers_spaces_and_null_measures(spark):
    text = '{"hourly": {"time": ["2025-11-10T00:00", "2025-11-10T01:00"], "temperature_2m": ["2.5", null]}}'
    rows = weather.stg_weather_hourly(raw(spark, [text])).orderBy("observed_ts_utc").collect()
    assert [r.temperature_c for r in rows] == [D("2.5"), None]


def test_bad_time_text_raises(spark):
    p = {"hourly": {"time": ["soon"], "temperature_2m": [1]}}
    with pytest.raises(Exception):
        weather.stg_weather_hourly(raw(spark, [p])).collect()


def test_bad_measure_text_raises(spark):
    p = {"hourly": {"time": ["2025-11-10T00:00"], "temperature_2m": ["x"]}}
    with pytest.raises(Exception):
        weather.stg_weather_hourly(raw(spark, [p])).collect()


def test_date_bounds_ignore_label_order_and_fall_back(spark):
    reversed_times = dict(EXAMPLE["hourly"], time=list(reversed(EXAMPLE["hourly"]["time"])))
    bodies = [({"hourly": reversed_times}), ({}), ({"hourly": {"time": [None]}})]
    df = raw(spark, bodies).withColumn("run_date", F.lit(dt.date(2025, 11, 11)))
    times = F.from_json("payload", "hourly struct<time: array<string>>").getField("hourly").getField("time")
    lo, hi = weather.payload_date_bounds(times, F.col("run_date"))
    got = [tuple(r) for r in df.select(lo, hi).collect()]
    assert got == [(dt.date(2025, 11, 9), dt.date(2025, 11, 10)),
                   (dt.date(2025, 11, 11), dt.date(2025, 11, 11)),
                   (dt.date(2025, 11, 11), dt.date(2025, 11, 11))]


def test_overlap_report_counts_rows_labels_and_payloads(spark):
    twice = raw(spark, [EXAMPLE, EXAMPLE])
    got = {r.date: r for r in weather.overlap_hours_report(twice).collect()}
    nov10 = got[dt.date(2025, 11, 10)]
    assert (nov10.n_rows, nov10.n_labels, nov10.n_payloads) == (4, 2, 1)


def test_results_do_not_depend_on_partitioning(spark):
    rows = raw(spark, [EXAMPLE] * 3)
    one = sorted(map(tuple, weather.stg_weather_observations(rows.coalesce(1)).collect()))
    many = sorted(map(tuple, weather.stg_weather_observations(rows.repartition(5)).collect()))
    assert one == many
