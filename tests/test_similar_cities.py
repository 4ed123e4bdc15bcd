"""Similar cities against a comparison of all pairs, on made-up temperatures."""

import datetime as dt
import random
import re

import pytest

from skyledger.operators import similar

DAYS = "city_id long, date date, avg_temp_c double"


@pytest.mark.parametrize("block_cities", [9, 1000])
def test_matches_all_pairs(spark, block_cities):
    pick, start = random.Random(5), dt.date(2024, 11, 1)
    temps = {}
    for city in range(40):
        level, first = pick.gauss(10, 4), pick.randrange(60)
        temps[city] = {start + dt.timedelta(n): level + pick.gauss(0, 2) for n in range(first, first + 70) if pick.random() < 0.8}
    for copy, city in ((40, 3), (41, 3), (42, 3)):  # equal series tie everywhere
        temps[copy] = temps[city]
    temps[43] = dict(list(temps[5].items())[:29])  # too few days for any pair
    rows = [(city, day, value) for city, days in temps.items() for day, value in days.items()]
    rows += [(44, start, None), (None, start, 1.0)]
    expected = {}
    for city, days in temps.items():
        others = []
        for other, theirs in temps.items():
            shared = sorted(days.keys() & theirs.keys())
            if other != city and len(shared) >= 30:
                total = 0.0
                for day in shared:
                    total += abs(days[day] - theirs[day])
                others.append((total / len(shared), other, len(shared)))
        for mean, other, count in sorted(others)[:5]:
            expected[city, other] = (count, pytest.approx(mean))
    series = similar.temperature_series(spark.createDataFrame(rows, DAYS))
    found = similar.similar_cities(series, block_cities=block_cities).collect()
    assert {(r.city_id, r.similar_city_id): (r.n_days, r.mean_diff_c) for r in found} == expected
    assert len(found) == len(expected) > 150


def test_cities_with_too_few_days_are_not_compared(spark):
    start = dt.date(2024, 11, 1)
    rows = [(city, start + dt.timedelta(n), float(city)) for city in range(6) for n in range(30 if city < 2 else 29)]
    series = similar.temperature_series(spark.createDataFrame(rows, DAYS))
    # With one city a block, two cities make three tiles; six would make twenty-one.
    found = similar.similar_cities(series, block_cities=1)
    assert "hashpartitioning(low, high, 3)" in re.sub(r"#\d+", "", found._jdf.queryExecution().executedPlan().toString())
    assert sorted((r.city_id, r.similar_city_id) for r in found.collect()) == [(0, 1), (1, 0)]


def test_no_cities(spark):
    assert similar.similar_cities(similar.temperature_series(spark.createDataFrame([], DAYS))).collect() == []
