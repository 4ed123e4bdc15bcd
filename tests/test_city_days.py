"""Stored city days against full rebuilds."""

import datetime as dt
import glob
import os
import uuid

import pytest

from builders import EXAMPLE, dim, raw
from skyledger.operators import weather
from skyledger.plans import city_days
from skyledger.sources.warehouse import Warehouse


def payload(day, temperature, hours=3):
    return {"hourly": {"time": [f"{day}T{hour:02}:00" for hour in range(hours)], "temperature_2m": [temperature] * hours}}


def files(scratch):
    return {os.path.dirname(path): os.stat(path).st_mtime_ns
            for path in glob.glob(f"{scratch}/marts/{city_days.FACTS.name}/date=*/*.parquet")}


def assert_current(warehouse):
    stored = city_days.refresh(warehouse, city_days.FACTS)
    built = weather.fct_weather_daily(warehouse.read("weather_raw"))
    assert stored.dtypes == built.dtypes
    assert sorted(map(str, stored.collect())) == sorted(map(str, built.collect()))


def test_facts_follow_any_sequence_of_loads(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("dim_city", dim(spark))
    wh.init_tables()
    assert_current(wh)
    old = dt.datetime(2025, 1, 1)
    loads = [raw(spark, [EXAMPLE, payload("2025-11-12", 4)]), raw(spark, [EXAMPLE], city_id=2, ingest_ts=old),
             raw(spark, [payload("2025-11-10", 7)], ingest_ts=None), raw(spark, [EXAMPLE, EXAMPLE, {}]), raw(spark, [{}])]
    for load in loads:
        # The test payloads carry any date, so their stored bounds are wide.
        wh.append("weather_raw", load.selectExpr("ingest_ts", "city_id", "date'2025-11-01' as date_from",
                                                 "date'2025-11-30' as date_to", "payload"))
        before = files(scratch)
        assert_current(wh)
    assert files(scratch) == before  # the last load carried no hour


def test_other_dates_keep_their_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("weather_raw", raw(spark, [EXAMPLE]))
    assert_current(wh)
    before = files(scratch)
    wh.append("weather_raw", raw(spark, [payload("2025-11-10", 7)], city_id=2))
    assert_current(wh)
    assert {path for path, written in files(scratch).items() if before.get(path) != written} == {
        f"{scratch}/marts/{city_days.FACTS.name}/date=2025-11-10"}


def test_an_interrupted_refresh_is_made_up_for(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    wh.append("weather_raw", raw(spark, [EXAMPLE]))
    assert_current(wh)
    wh.append("weather_raw", raw(spark, [EXAMPLE], city_id=2))

    def interrupted(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(city_days, "_changed_dates", interrupted)
    with pytest.raises(Exception):
        city_days.refresh(wh, city_days.FACTS)
    monkeypatch.undo()
    assert_current(wh)


def test_dates_lost_in_an_interrupted_write_come_back(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    wh.append("weather_raw", raw(spark, [EXAMPLE]).unionByName(raw(spark, [payload("2025-11-10", 1)], city_id=3)))
    assert_current(wh)
    wh.append("weather_raw", raw(spark, [EXAMPLE], city_id=2))
    completed = city_days._completed

    def lost(*args):
        completed(*args)
        wh.staged.clear()
        for path in files(scratch):  # as if the write had stopped between removing old files and adding new ones
            os.rename(path, f"{scratch}/{uuid.uuid4().hex}")
        raise OSError("made up for the test")

    monkeypatch.setattr(city_days, "_completed", lost)
    with pytest.raises(Exception):
        city_days.refresh(wh, city_days.FACTS)
    monkeypatch.undo()
    assert_current(wh)


def test_warnings_follow_payloads_in_any_order(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    day, early, late = "2025-11-10", dt.datetime(2025, 11, 9, 6), dt.datetime(2025, 11, 10, 6)
    wet = {"hourly": {"time": [f"{day}T00:00"], "temperature_2m": [35], "precipitation": [10.1]}}
    loads = [raw(spark, [payload(day, 36)], 1, late), raw(spark, [payload(day, 40)], 1, early),
             raw(spark, [payload(day, -1)], 2, early), raw(spark, [payload(day, 1)], 2, late), raw(spark, [wet, wet], 3, late)]
    wh.append("weather_raw", loads[0])
    stands = []
    for load in loads:
        stored = city_days.refresh(wh, city_days.WARNINGS, max_files_per_trigger=1)
        stands.append({(r.city_id, r.kind, float(r.value)) for r in city_days.standing_warnings(stored).collect()})
        if load is not loads[-1]:
            wh.append("weather_raw", loads[loads.index(load) + 1])
    heat = {(1, "heat", 36.0)}
    assert stands == [heat, heat, heat | {(2, "frost", -1.0)}, heat, heat | {(3, "rain", 10.1)}]
