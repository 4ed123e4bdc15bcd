import datetime as dt
from decimal import Decimal

from builders import aq_rows, dim, raw
from skyledger.operators import coverage

D = Decimal
TS = dt.datetime(2025, 11, 11, 6)


def hours(day, n, skip=()):
    return [f"{day}T{h:02d}:00" for h in range(n) if h not in skip]


def test_spring_forward_day_expects_23_labels(spark):
    full = {"hourly": {"time": hours("2025-03-09", 24, skip=(2,)), "temperature_2m": [1] * 23}}
    short = {"hourly": {"time": hours("2025-03-10", 20), "temperature_2m": [1] * 20}}
    got = {r.date: r for r in coverage.hourly_completeness(raw(spark, [full, short]), dim(spark)).collect()}
    spring, monday = got[dt.date(2025, 3, 9)], got[dt.date(2025, 3, 10)]
    assert (spring.n_labels, spring.expected_labels, spring.missing_labels) == (23, 23, 0)
    assert (monday.n_labels, monday.expected_labels, monday.missing_labels) == (20, 24, 4)


def test_fall_back_day_repeats_a_label_but_expects_24(spark):
    times = hours("2025-11-02", 24)
    times.insert(2, "2025-11-02T01:00")  # the repeated 01:00 after clocks go back
    p = {"hourly": {"time": times, "temperature_2m": [1] * 25}}
    row = coverage.hourly_completeness(raw(spark, [p]), dim(spark)).first()
    assert (row.n_rows, row.n_labels, row.expected_labels, row.missing_labels) == (25, 24, 24, 0)


def test_forecast_revision_counts_distinct_payloads(spark):
    a = {"hourly": {"time": ["2025-11-10T01:00"], "temperature_2m": [1.5]}}
    b = {"hourly": {"time": ["2025-11-10T01:00"], "temperature_2m": [4.0]}}
    rows = raw(spark, [a, a, b])
    got = coverage.forecast_revision(rows).collect()
    assert [(r.n_payloads, r.min_temp_c, r.max_temp_c, r.temp_spread_c) for r in got] == [
        (2, D("1.5"), D("4"), D("2.5"))]
    assert coverage.forecast_revision(raw(spark, [a, a])).count() == 0


def test_coverage_gaps_inside_each_active_span(spark):
    w = {"hourly": {"time": ["2025-11-09T10:00"], "temperature_2m": [1]}}
    air = aq_rows(spark, [(TS, 1, dt.date(2025, 11, 12), "o3", D(1), "u", "manual"),
                          (TS, 3, dt.date(2025, 11, 12), "o3", D(1), "u", "manual")])
    got = [(r.city_id, r.date, r.has_weather, r.has_air)
           for r in coverage.coverage_gaps(raw(spark, [w]), air, dim(spark)).orderBy("date").collect()]
    assert got == [(1, dt.date(2025, 11, 9), True, False), (1, dt.date(2025, 11, 10), False, False),
                   (1, dt.date(2025, 11, 11), False, False), (1, dt.date(2025, 11, 12), False, True)]
