"""Physical plans of the models: JVM-only expressions, no needless shuffles, broadcast dimensions."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from builders import EXAMPLE, aq_rows, dim, raw
from skyledger.functions import spread
from skyledger.operators import air_quality as aq
from skyledger.operators import marts, reports, timezones, weather
from skyledger.plans import city_days, entrypoints


@pytest.fixture()
def stored(spark, scratch):
    raw(spark, [EXAMPLE] * 8).repartition(8).write.parquet(f"{scratch}/w")
    aq_rows(spark, [(dt.datetime(2025, 11, 11), 1, dt.date(2025, 11, 10), "pm25", Decimal(5), "u", "manual")]) \
        .write.parquet(f"{scratch}/a")
    dim(spark).write.parquet(f"{scratch}/d")
    return tuple(spark.read.parquet(f"{scratch}/{n}") for n in "wad")


def physical(df, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def no_python(plan):
    return not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def payload_scans(plan):
    return len(re.findall(r"FileScan parquet \[[^\]]*payload", plan))


def test_registered_reports_unpack_payloads_once(spark, data_dir):
    for query in (entrypoints.core_weather_hourly, entrypoints.hourly_completeness, entrypoints.mart_city_daily_stats):
        plan = physical(query(spark, f"{data_dir}/sf0.001"), spark)
        assert payload_scans(plan) == 1 and plan.count("posexplode") == 1, query.__name__


def test_hourly_unpack_has_no_shuffle(spark, data_dir):
    plan = physical(entrypoints.stg_weather_hourly(spark, f"{data_dir}/sf0.001"), spark)
    assert "Exchange" not in plan and no_python(plan)
    assert "Generate posexplode" in plan


def test_daily_rollup_is_one_partially_aggregated_shuffle(spark, stored):
    w, _, _ = stored
    plan = physical(weather.stg_weather_observations(w), spark)
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan and no_python(plan)


def test_staging_and_core_broadcast_the_city_dimension(spark, stored):
    w, a, d = stored
    stg = physical(aq.stg_aq_measurements(a, d), spark)
    assert "BroadcastHashJoin" in stg and "Exchange hashpartitioning" not in stg and no_python(stg)
    core = physical(timezones.core_weather_hourly(w, d), spark)
    assert core.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in core and no_python(core)


def test_scans_read_only_needed_columns(spark, stored):
    w, a, d = stored
    plan = physical(marts.mart_city_daily_stats(w, a, d), spark)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<city_id:bigint,payload:string>" in schemas
    assert not any("ingest_ts" in s or "source" in s for s in schemas)
    assert no_python(plan)


def test_latest_payload_parses_once(spark, stored):
    w, _, _ = stored
    plan = physical(weather.weather_observations_latest(w), spark)
    assert payload_scans(plan) == 1


# Reports that aggregate single hours, which take far more memory than the payloads they come from.
HOURLY_REPORTS = [
    "monthly_city_report",
    "stg_weather_hourly_latest",
    "weather_observations_latest",
    "continuous_hourly_weather",
    "daily_extremes_latest",
    "forecast_accuracy",
    "pollution_episodes",
    "overlap_hours_report",
    "forecast_revision",
    "hourly_completeness",
]


@pytest.mark.parametrize("name", HOURLY_REPORTS)
def test_payloads_are_dealt_out_before_their_hours_are_aggregated(spark, stored, name, scratch):
    for table, df in zip(("weather_raw", "air_quality", "dim_city"), stored):
        df.write.parquet(f"{scratch}/in/{table}.parquet")
    plan = physical(getattr(entrypoints, name)(spark, f"{scratch}/in"), spark)
    below = plan[plan.index("Generate posexplode"):]
    assert re.search(r"Exchange hashpartitioning\(_row.*REPARTITION_BY_NUM", below) and payload_scans(plan) == 1


@pytest.mark.parametrize("table", [city_days.WARNINGS, city_days.TEMPERATURES], ids=lambda table: table.name)
def test_city_days_are_computed_from_even_shares_of_payloads(spark, stored, table):
    plan = physical(table.compute(table.hourly(stored[0])), spark)
    assert re.search(r"Exchange hashpartitioning\(_row.*REPARTITION_BY_NUM", plan[plan.index("Generate posexplode"):])


@pytest.mark.parametrize("most, shuffles", [(8, 1), (7, 2)])
def test_payloads_are_shuffled_twice_only_if_one_has_many_copies(spark, stored, monkeypatch, most, shuffles):
    monkeypatch.setattr(spread, "PAYLOADS_PER_TASK", most)  # all eight stored payloads are equal
    hours = weather.distinct_hourly(stored[0], tasks=4)
    assert physical(hours, spark).count("Exchange hashpartitioning") == shuffles and hours.count() == 3


@pytest.fixture()
def sixteen_tasks(monkeypatch):
    """The eight stored payloads count as work for sixteen tasks, twice as many as the session shuffles to."""
    monkeypatch.setattr(spread, "PAYLOADS_PER_TASK", 0.5)


def tasks_of_hours(plan):
    """The number of tasks that the hours are first shuffled to."""
    return int(re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan[:plan.index("Generate posexplode")])[-1])


# Reports on the latest payloads, whose memory per task must not grow with the table.
GROWING_REPORTS = [
    "monthly_city_report",
    "stg_weather_hourly_latest",
    "weather_observations_latest",
    "continuous_hourly_weather",
    "daily_extremes_latest",
    "forecast_accuracy",
    "pollution_episodes",
]


@pytest.mark.parametrize("name", GROWING_REPORTS)
def test_hours_are_shuffled_to_more_tasks_for_more_payloads(spark, stored, name, scratch, sixteen_tasks):
    for table, df in zip(("weather_raw", "air_quality", "dim_city"), stored):
        df.write.parquet(f"{scratch}/in/{table}.parquet")
    plan = physical(getattr(entrypoints, name)(spark, f"{scratch}/in"), spark)
    assert tasks_of_hours(plan) == 16


@pytest.mark.parametrize("name", ["continuous_hourly_weather", "forecast_accuracy"])
def test_no_later_shuffle_of_hours_has_fewer_tasks(spark, stored, name, scratch, sixteen_tasks):
    for table, df in zip(("weather_raw", "air_quality", "dim_city"), stored):
        df.write.parquet(f"{scratch}/in/{table}.parquet")
    plan = physical(getattr(entrypoints, name)(spark, f"{scratch}/in"), spark)
    above = plan[:plan.index("Generate posexplode")]
    assert set(re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", above)) == {"16"}


def test_hours_of_a_city_with_many_forecasts_are_shared_by_tasks(spark, stored):
    w, _, d = stored
    plan = physical(reports.forecast_accuracy(w, d), spark)
    assert re.search(r"Exchange hashpartitioning\(city_id#\d+L, week#", plan[plan.index("Window"):])
    assert not re.search(r"Exchange hashpartitioning\(city_id#\d+L, \d+\)", plan)


@pytest.mark.parametrize("table", [city_days.WARNINGS, city_days.TEMPERATURES], ids=lambda table: table.name)
def test_city_days_are_computed_in_more_tasks_for_more_payloads(spark, stored, table, sixteen_tasks):
    assert tasks_of_hours(physical(table.compute(table.hourly(stored[0])), spark)) == 16
