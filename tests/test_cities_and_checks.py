import datetime as dt
from decimal import Decimal

import pytest

from builders import CITIES, dim, raw, EXAMPLE
from skyledger import schemas
from skyledger.operators import cities, quality
from skyledger.plans.requests import aq_requests, format_coordinates, weather_requests

D = Decimal


def batch(spark, rows):
    return spark.createDataFrame(rows, schemas.CITY_BATCH)


def test_existing_city_wins_and_first_batch_row_wins(spark):
    b = batch(spark, [
        (1, "Brenmoor Vale", "US", D("1"), D("2"), None, None),   # existing key, new coordinates
        (2, "Nova Port", "BR", D("3"), D("4"), None, None),
        (3, "Nova Port", "BR", D("5"), D("6"), "UTC", False),
        (4, "nova port", "BR", D("7"), D("8"), None, None),        # differs by case: a new key
    ])
    new = cities.new_dim_rows(dim(spark), b).orderBy("city_id").collect()
    assert [(r.city_id, r.city_name, r.lat, r.timezone, r.active) for r in new] == [
        (4, "Nova Port", D("3"), "America/Chicago", True), (5, "nova port", D("7"), "America/Chicago", True)]
    after = cities.seed_cities(dim(spark), b)
    again = cities.seed_cities(after, b)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, again.collect()))
    assert [tuple(r) for r in after.filter("city_id = 1").collect()] == [CITIES[0]]


def test_decomposed_accents_and_spaces_are_distinct_keys(spark):
    b = batch(spark, [(1, "Brenmoor Vale ", "US", D(1), D(1), None, None),
                      (2, "Zürich", "CH", D(1), D(1), None, None),
                      (3, "Zürich", "CH", D(1), D(1), None, None)])
    assert cities.insert_cities_if_absent(dim(spark), b).count() == 3


def test_ids_are_dense_in_seq_order_over_many_buckets(spark):
    rows = [(s, f"city {s}", "XX", D(1), D(1), None, None) for s in range(500, 0, -1)]
    ids = cities.assign_city_ids(dim(spark), cities.insert_cities_if_absent(dim(spark), batch(spark, rows)))
    got = sorted((r.seq, r.city_id) for r in ids.collect())
    assert got == [(s, 3 + s) for s in range(1, 501)]


def test_defaults_fill_only_omitted_values(spark):
    b = batch(spark, [(1, "A", "US", None, D(1), None, None)])
    row = cities.apply_defaults(b).first()
    assert (row.lat, row.timezone, row.active) == (None, "America/Chicago", True)
    no_columns = b.drop("timezone", "active")
    row = cities.apply_defaults(no_columns).first()
    assert (row.timezone, row.active) == ("America/Chicago", True)


def test_active_cities_and_requests(spark):
    assert [r.city_id for r in cities.active_cities(dim(spark)).collect()] == [1, 2]
    urls = {r.city_id: r.url for r in weather_requests(dim(spark), "https://w").collect()}
    assert urls[2] == ("https://w?latitude=52.52&longitude=13.405&hourly=temperature_2m,relative_humidity_2m,"
                       "precipitation,wind_speed_10m&past_days=1&forecast_days=1&timezone=auto")
    aq = {r.city_id: r for r in aq_requests(dim(spark), dt.date(2025, 11, 11), "https://a").collect()}
    assert aq[1].date == dt.date(2025, 11, 10)
    assert aq[1].url == ("https://a?latitude=41.51234&longitude=-88.20457&hourly=pm2_5%2Cpm10%2Cozone"
                         "%2Cnitrogen_dioxide&start_date=2025-11-10&end_date=2025-11-10&timezone=UTC")


def test_coordinate_formats(spark):
    rows = [(1, "a", "X", D("2.1"), D("-7"), "UTC", True), (2, "b", "X", D("-0.000004"), D("0.000015"), "UTC", True)]
    got = {r.city_id: (r.lat_text, r.lon_text) for r in format_coordinates(dim(spark, rows)).collect()}
    assert got == {1: ("2.10000", "-7.00000"), 2: ("-0.00000", "0.00002")}
    urls = {r.city_id: r.url for r in weather_requests(dim(spark, rows), "u").collect()}
    assert "latitude=2.1&longitude=-7.0&" in urls[1]


def test_checks_find_planted_violations(spark):
    d = dim(spark, CITIES + [(1, "Copy", "US", D(1), D(1), "UTC", True)])
    keys = quality.check_unique_keys({"dim_city": d}).collect()
    assert [(r.key_columns, r.key_value, r.n) for r in keys] == [("city_id", "1", 2)]
    orphans = quality.check_city_references({"weather_raw": raw(spark, [EXAMPLE], city_id=99)}, dim(spark)).collect()
    assert [(r.table_name, r.city_id, r.n_rows) for r in orphans] == [("weather_raw", 99, 1)]
    b = batch(spark, [(1, "A", "US", None, D(1), None, None)])
    nulls = {r.column_name: r.n_null for r in quality.check_required_columns({"city_batch": b}).collect()}
    assert nulls == {"city_name": 0, "country": 0, "lat": 1, "lon": 0}


def test_load_rejects_batch_with_missing_required_value(spark, scratch):
    from skyledger.plans.cities import load_cities
    from skyledger.plans.ingest import LoadRejected
    from skyledger.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch)
    wh.append("dim_city", dim(spark))
    with pytest.raises(LoadRejected):
        load_cities(wh, batch(spark, [(1, "A", "US", None, D(1), None, None)]))
    assert wh.read("dim_city").count() == 3
    load_cities(wh, batch(spark, [(1, "A", "US", D(1), D(1), None, None)]))
    load_cities(wh, batch(spark, [(1, "A", "US", D(1), D(1), None, None)]))
    assert [r.city_id for r in wh.read("dim_city").filter("city_name = 'A'").collect()] == [4]
