"""Properties on the stored tables: idempotent loads and mart keys."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import air_quality as aq
from skyledger.operators import marts, weather
from skyledger.plans import ingest
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse


def test_repeating_an_upsert_changes_only_ingest_ts(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    wh = Warehouse(spark, scratch)
    wh.import_tables(folder, ("dim_city", "air_quality"))
    batch = aq.daily_batch(Tables(spark, folder).aq_response)
    ingest.upsert_air_quality(wh, batch, dt.datetime(2025, 12, 31, 6))
    first = {(r.city_id, r.date, r.parameter): r for r in wh.read("air_quality").collect()}
    ingest.upsert_air_quality(wh, batch, dt.datetime(2026, 1, 1, 6))
    second = {(r.city_id, r.date, r.parameter): r for r in wh.read("air_quality").collect()}
    assert first.keys() == second.keys()
    changed_ts = 0
    for key, a in first.items():
        b = second[key]
        assert (a.value, a.unit, a.source) == (b.value, b.unit, b.source)
        changed_ts += a.ingest_ts != b.ingest_ts
    assert changed_ts == batch.count()


def test_mart_keys_are_the_union_of_both_feeds(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    mart_keys = marts.mart_city_daily_stats(t.weather_raw, t.air_quality, t.dim_city).select("city_id", "date")
    weather_keys = weather.stg_weather_observations(t.weather_raw).select("city_id", "date")
    air_keys = aq.stg_aq_measurements(t.air_quality, t.dim_city).select("city_id", "date")
    union = weather_keys.union(air_keys).distinct()
    assert mart_keys.count() == mart_keys.distinct().count() == union.count()
    assert mart_keys.exceptAll(union).count() == 0 and union.exceptAll(mart_keys).count() == 0
    assert mart_keys.filter(F.col("city_id").isNull() | F.col("date").isNull()).count() == 0


def test_stored_responses_fail_the_weather_run_of_december_30(spark, data_dir, scratch):
    import pytest

    from skyledger.plans.entrypoints import run_clock, weather_transport
    from skyledger.sources.fetch import FetchError

    folder = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, scratch)
    wh.import_tables(folder, ("dim_city", "weather_raw"))
    before = wh.read("weather_raw").count()
    failing = dt.date(2025, 12, 30)
    with pytest.raises(FetchError):
        ingest.ingest_weather(wh, weather_transport(spark, folder).for_run(failing), failing, run_clock(failing))
    assert wh.read("weather_raw").count() == before
    fine = dt.date(2025, 12, 31)
    added = ingest.ingest_weather(wh, weather_transport(spark, folder).for_run(fine), fine, run_clock(fine))
    assert wh.read("weather_raw").count() == before + added.count() > before
