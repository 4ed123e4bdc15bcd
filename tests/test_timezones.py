import datetime as dt

from pyspark.sql import functions as F

from builders import dim, raw
from skyledger.functions.time import clock_change_kind, wall_clock_to_instant
from skyledger.operators import timezones

CASES = [
    ("America/Chicago", dt.datetime(2025, 11, 10, 13, 0), dt.datetime(2025, 11, 10, 19, 0), None),
    ("Asia/Kathmandu", dt.datetime(2025, 11, 10, 0, 0), dt.datetime(2025, 11, 9, 18, 15), None),
    ("America/Chicago", dt.datetime(2025, 11, 2, 1, 30), dt.datetime(2025, 11, 2, 7, 30), "repeated"),
    ("America/Chicago", dt.datetime(2025, 11, 2, 1, 0), dt.datetime(2025, 11, 2, 7, 0), "repeated"),
    ("America/Chicago", dt.datetime(2025, 11, 2, 0, 30), dt.datetime(2025, 11, 2, 5, 30), None),
    ("America/Chicago", dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 8, 30), "skipped"),
    ("America/Chicago", dt.datetime(2025, 3, 9, 2, 0), dt.datetime(2025, 3, 9, 8, 0), "skipped"),
    ("Europe/Berlin", dt.datetime(2025, 10, 26, 2, 30), dt.datetime(2025, 10, 26, 1, 30), "repeated"),
    ("Australia/Sydney", dt.datetime(2025, 4, 6, 2, 30), dt.datetime(2025, 4, 5, 16, 30), "repeated"),
    ("Australia/Sydney", dt.datetime(2025, 10, 5, 2, 30), dt.datetime(2025, 10, 4, 16, 30), "skipped"),
    ("Australia/Lord_Howe", dt.datetime(2025, 4, 6, 1, 45), dt.datetime(2025, 4, 5, 15, 15), "repeated"),
]


def test_standard_time_rule(spark):
    df = spark.createDataFrame([(z, t) for z, t, _, _ in CASES], "zone string, t timestamp_ntz")
    got = df.select(wall_clock_to_instant(F.col("t"), F.col("zone")).alias("i"),
                    clock_change_kind(F.col("t"), F.col("zone")).alias("k")).collect()
    assert [(r.i, r.k) for r in got] == [(i, k) for _, _, i, k in CASES]


def test_core_model_keeps_wall_clock_and_adds_instant(spark):
    p = {"hourly": {"time": ["2025-11-10T13:00"], "temperature_2m": [1]}}
    rows = raw(spark, [p], city_id=1).unionByName(raw(spark, [p], city_id=3)).unionByName(raw(spark, [p], city_id=99))
    got = {r.city_id: r for r in timezones.core_weather_hourly(rows, dim(spark)).collect()}
    assert sorted(got) == [1, 3]
    assert got[1].observed_ts_utc == dt.datetime(2025, 11, 10, 13, 0)
    assert got[1].ts_local == dt.datetime(2025, 11, 10, 19, 0)
    assert got[3].ts_local == dt.datetime(2025, 11, 10, 7, 15)


def test_instant_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("America/Chicago", dt.datetime(2025, 11, 2, 1, 30))], "zone string, t timestamp_ntz")
    expr = F.unix_seconds(wall_clock_to_instant(F.col("t"), F.col("zone")))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = df.select(expr).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == df.select(expr).first()[0] == int(dt.datetime(2025, 11, 2, 7, 30, tzinfo=dt.timezone.utc).timestamp())


def test_clock_changes_are_sought_once_per_zone_and_label(spark):
    days = raw(spark, [{"hourly": {"time": ["2025-11-02T01:00", "2025-11-02T03:00"]}}])
    found = timezones.clock_change_hours(days.repartition(2), dim(spark))
    assert [(r.timezone, r.wall_clock, r.kind) for r in found.collect()] == [
        ("America/Chicago", dt.datetime(2025, 11, 2, 1), "repeated")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "convert_timezone" in plan and "convert_timezone" not in plan[plan.index("Aggregate"):]
