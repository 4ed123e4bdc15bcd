"""The standard-time reading rule against a brute-force computation with Python's zoneinfo.

Every half hour of 2025 in ten zones (with whole, half- and quarter-hour offsets, southern
hemisphere rules, a 30-minute clock change and changes at midnight).
"""

import datetime as dt
from decimal import Decimal
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.time import clock_change_kind, wall_clock_to_instant
from skyledger.operators import timezones

ZONES = ["America/Chicago", "Europe/Berlin", "Australia/Sydney", "Australia/Lord_Howe", "Asia/Kathmandu",
         "America/Santiago", "America/Havana", "Pacific/Auckland", "America/St_Johns", "Pacific/Chatham"]
UTC = dt.timezone.utc


def expected(zone: str, wall: dt.datetime):
    """Brute force: the readings of ``wall`` that map back to it; standard time when two, pre-change when none."""
    z = ZoneInfo(zone)
    readings = []
    for fold in (0, 1):
        aware = wall.replace(tzinfo=z, fold=fold)
        instant = aware.astimezone(UTC)
        if instant.astimezone(z).replace(tzinfo=None) == wall:
            readings.append((aware.dst() == dt.timedelta(0), instant))
    distinct = sorted({i for _, i in readings})
    if not distinct:
        # A skipped wall clock: read with the offset in force before the change (fold=0 in a gap).
        return wall.replace(tzinfo=z, fold=0).astimezone(UTC).replace(tzinfo=None), "skipped"
    if len(distinct) == 1:
        return distinct[0].replace(tzinfo=None), None
    standard = [i for is_std, i in readings if is_std]
    return standard[0].replace(tzinfo=None), "repeated"


def test_rule_matches_brute_force_over_a_year(spark):
    start = dt.datetime(2025, 1, 1)
    walls = [start + dt.timedelta(minutes=30 * i) for i in range(365 * 48)]
    rows = [(z, w) for z in ZONES for w in walls]
    df = spark.createDataFrame(rows, "zone string, wall timestamp_ntz").repartition(8)
    got = df.select("zone", "wall",
                    wall_clock_to_instant(F.col("wall"), F.col("zone")).alias("instant"),
                    clock_change_kind(F.col("wall"), F.col("zone")).alias("kind")).collect()
    mismatches = []
    changes = 0
    for r in got:
        want_instant, want_kind = expected(r.zone, r.wall)
        changes += want_kind is not None
        if (r.instant, r.kind) != (want_instant, want_kind):
            mismatches.append((r.zone, r.wall, r.instant, r.kind, want_instant, want_kind))
    assert changes >= 30
    assert not mismatches, mismatches[:10]


def test_core_model_fast_path_matches_brute_force(spark):
    cities = [(i + 1, f"city {i}", "XX", Decimal(0), Decimal(0), z, True) for i, z in enumerate(ZONES)]
    dim = spark.createDataFrame(cities, schemas.DIM_CITY)
    months = [(dt.date(2025, m, 1), (dt.date(2025, m + 1, 1) if m < 12 else dt.date(2026, 1, 1)) - dt.timedelta(days=1))
              for m in range(1, 13)]
    raw = spark.createDataFrame([(None, c[0], lo, hi, "{}") for c in cities for lo, hi in months], schemas.WEATHER_RAW)
    walls = [dt.datetime(2025, 1, 1) + dt.timedelta(minutes=30 * i) for i in range(365 * 48)]
    hourly = spark.createDataFrame(
        [(c[0], w, w.date(), None, None, None) for c in cities for w in walls],
        "city_id bigint, observed_ts_utc timestamp_ntz, observed_date date, temperature_c decimal(18,6), "
        "humidity_pct decimal(18,6), precipitation_mm decimal(18,6)").repartition(8)
    core = timezones.core_from_hourly(hourly, dim, timezones.offsets_for_join(raw, dim))
    mismatches = [(r.timezone, r.observed_ts_utc, r.ts_local) for r in core.collect()
                  if r.ts_local != expected(r.timezone, r.observed_ts_utc)[0]]
    assert not mismatches, mismatches[:10]
