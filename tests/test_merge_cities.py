"""Merging cities stored twice. All cities and rows are made up."""

import datetime as dt
from decimal import Decimal as D

from builders import EXAMPLE, aq_rows, dim, raw
from skyledger.plans.merge_cities import merge_duplicate_cities
from skyledger.sources.warehouse import Warehouse

DAY, OTHER = dt.date(2025, 11, 10), dt.date(2025, 11, 11)


def test_duplicates_give_their_rows_to_the_city_that_stays(spark, scratch):
    names = [(4, "Café", "FR", False), (7, " CAFÉ ", "FR", True), (9, "café\t", "FR", True), (2, "Café", "DE", True),
             (5, "Alone", "FR", False)]
    wh = Warehouse(spark, scratch)
    wh.append("dim_city", dim(spark, [(n, name, country, D(1), D(1), "UTC", active) for n, name, country, active in names]))
    wh.append("weather_raw", raw(spark, [EXAMPLE, EXAMPLE], city_id=4).unionByName(raw(spark, [EXAMPLE], city_id=7)))
    air = [(9, DAY, "o3", 1), (4, DAY, "o3", 2), (7, OTHER, "o3", 3), (4, OTHER, "o3", 4), (9, DAY, "O3", 5), (2, DAY, "o3", 6)]
    wh.append("air_quality", aq_rows(spark, [(None, c, day, code, D(v), None, "manual") for c, day, code, v in air]))

    found = sorted(map(tuple, merge_duplicate_cities(wh).collect()))
    assert found == [(2, 1, 0, 1), (5, 1, 0, 0), (7, 3, 3, 3)]
    left = {(r.city_id, r.date, r.parameter, int(r.value)) for r in wh.read("air_quality").collect()}
    assert left == {(7, DAY, "o3", 2), (7, OTHER, "o3", 3), (7, DAY, "O3", 5), (2, DAY, "o3", 6)}
    cities = wh.read("dim_city").orderBy("city_id").collect()
    assert [(r.city_id, r.city_name) for r in cities] == [(2, "Café"), (5, "Alone"), (7, " CAFÉ ")]

    again = sorted(map(tuple, merge_duplicate_cities(wh).collect()))
    assert again == [(city, 1, *rows) for city, _, *rows in found]
    assert wh.read("dim_city").orderBy("city_id").collect() == cities
