import datetime as dt
from decimal import Decimal

from builders import aq_responses, aq_rows, dim, raw, EXAMPLE
from skyledger.operators import air_quality as aq
from skyledger.operators import marts

D = Decimal
DAY = dt.date(2025, 11, 10)
TS = dt.datetime(2025, 11, 11, 6)


def means(spark, body):
    rows = aq.daily_batch(aq_responses(spark, [(1, DAY, 200, body)])).collect()
    return {r.parameter: r.value for r in rows}


def test_example_batch(spark):
    body = {"hourly": {"pm2_5": [10.0, None, 11.0, 11.0], "pm10": [0.0, 0.0], "ozone": [None, None]}}
    assert means(spark, body) == {"pm25": D("10.667"), "pm10": D("0")}
    rows = aq.daily_batch(aq_responses(spark, [(1, DAY, 200, body)])).collect()
    assert {r.unit for r in rows} == {"µg/m³"} and {r.date for r in rows} == {DAY}


def test_nan_and_null_are_dropped(spark):
    text = '{"hourly": {"pm2_5": [1.0, NaN, null, 2.0]}}'
    got = aq.series_mean(aq_responses(spark, [(1, DAY, 200, text)])).filter("parameter = 'pm25'").first()
    assert got.mean_value == 1.5
    valid = aq.drop_invalid_readings(aq_responses(spark, [(1, DAY, 200, text)])).filter("parameter = 'pm25'").first()
    assert valid.valid_readings == [1.0, 2.0]


def test_ties_round_to_even_on_the_exact_mean(spark):
    assert means(spark, {"hourly": {"pm2_5": [0.125, 0.0]}})["pm25"] == D("0.062")
    assert means(spark, {"hourly": {"pm2_5": [0.0125]}})["pm25"] == D("0.012")
    assert means(spark, {"hourly": {"pm2_5": [2.0005]}})["pm25"] == D("2.000")


def test_missing_null_and_empty_series(spark):
    bodies = [{"hourly": {"pm2_5": None}}, {"hourly": {}}, {}, {"hourly": None}]
    rows = aq_responses(spark, [(i, DAY, 200, b) for i, b in enumerate(bodies, start=1)])
    series = aq.json_series_or_empty(rows).collect()
    assert len(series) == 16 and all(r.readings == [] for r in series)
    assert aq.daily_batch(rows).count() == 0


def test_error_responses_are_not_read(spark):
    rows = aq_responses(spark, [(1, DAY, 500, {"error": True}), (2, DAY, 200, {"hourly": {"pm10": [4]}})])
    assert [(r.city_id, r.parameter) for r in aq.daily_batch(rows).collect()] == [(2, "pm10")]


def stored(spark):
    return aq_rows(spark, [
        (TS, 1, DAY, "PM25", D("12"), "µg/m³", "manual"),
        (TS, 1, DAY, "pm25", D("8"), "µg/m³", "open-meteo"),
        (TS, 2, DAY, "so2", D("3"), "µg/m³", "open-meteo"),
        (TS, 99, DAY, "pm10", D("3"), "µg/m³", "open-meteo"),
    ])


def test_staging_lower_cases_without_trimming_and_drops_unknown_cities(spark):
    rows = aq.stg_aq_measurements(stored(spark), dim(spark)).collect()
    assert sorted((r.city_id, r.parameter) for r in rows) == [(1, "pm25"), (1, "pm25"), (2, "so2")]
    assert aq.lower_parameter(aq_rows(spark, [(TS, 1, DAY, " PM25\t", D(1), None, "manual")])).first().lowered == " pm25\t"


def test_pivot_takes_the_larger_and_keeps_unknown_only_days(spark):
    wide = {r.city_id: r for r in aq.pivot_pollutants(aq.stg_aq_measurements(stored(spark), dim(spark))).collect()}
    assert wide[1].pm25 == D("12") and wide[1].pm10 is None
    assert (wide[2].pm25, wide[2].pm10, wide[2].o3, wide[2].no2) == (None, None, None, None)


def test_case_collision_report(spark):
    got = aq.case_collision_report(stored(spark), dim(spark)).collect()
    assert [(r.city_id, r.parameter, r.n_codes, r.kept_value) for r in got] == [(1, "pm25", 2, D("12"))]


def test_mart_keeps_days_of_either_feed(spark):
    weather_rows = raw(spark, [EXAMPLE])  # city 1, Nov 9 and Nov 10
    air = aq_rows(spark, [(TS, 1, DAY, "pm25", D("5"), "µg/m³", "open-meteo"),
                          (TS, 1, dt.date(2025, 11, 12), "o3", D("7"), "µg/m³", "open-meteo")])
    mart = {r.date: r for r in marts.mart_city_daily_stats(weather_rows, air, dim(spark)).collect()}
    assert sorted(mart) == [dt.date(2025, 11, 9), DAY, dt.date(2025, 11, 12)]
    assert mart[DAY].pm25 == D("5") and mart[DAY].avg_temp_c == 1.5
    assert mart[dt.date(2025, 11, 9)].pm25 is None
    assert mart[dt.date(2025, 11, 12)].avg_temp_c is None and mart[dt.date(2025, 11, 12)].o3 == D("7")
    flags = {r.date: (r.has_weather, r.has_air) for r in
             marts.full_join_city_day(weather_rows, air, dim(spark)).collect()}
    assert flags == {dt.date(2025, 11, 9): (True, False), DAY: (True, True), dt.date(2025, 11, 12): (False, True)}


def test_mart_join_reuses_the_aggregate_partitioning(spark, scratch):
    raw(spark, [EXAMPLE]).write.parquet(f"{scratch}/w")
    aq_rows(spark, [(TS, 1, DAY, "pm25", D("5"), "µg/m³", "open-meteo")]).write.parquet(f"{scratch}/a")
    dim(spark).write.parquet(f"{scratch}/d")
    weather_rows, air, cities = (spark.read.parquet(f"{scratch}/{n}") for n in "wad")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = marts.mart_city_daily_stats(weather_rows, air, cities)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange below each aggregate, none added for the join; the small dimension is broadcast.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
