"""Small hand-built tables for the tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from skyledger import schemas

D = Decimal

# City 1 active in Chicago, city 2 active in Berlin, city 3 inactive in Kathmandu.
CITIES = [
    (1, "Brenmoor Vale", "US", D("41.512345"), D("-88.204567"), "America/Chicago", True),
    (2, "Harrowgate", "DE", D("52.520000"), D("13.405000"), "Europe/Berlin", True),
    (3, "Kesh Tal", "NP", D("27.717200"), D("85.324000"), "Asia/Kathmandu", False),
]

# The weather example: three hours over two local dates, wind speed not modelled.
EXAMPLE = {"hourly": {"time": ["2025-11-09T23:00", "2025-11-10T00:00", "2025-11-10T13:00"],
                      "temperature_2m": [1.0, -2.0, 5.0], "relative_humidity_2m": [80, 70, 50],
                      "precipitation": [0.0, 0.2, 0.3], "wind_speed_10m": [9.0, 8.0, 7.0]}}

NOON = dt.datetime(2025, 11, 11, 12, 0, 0)


def dim(spark, rows=CITIES):
    return spark.createDataFrame(rows, schemas.DIM_CITY)


def raw(spark, payloads, city_id=1, ingest_ts=NOON):
    """Raw weather rows for payload dicts (or text)."""
    rows = []
    for p in payloads:
        text = p if isinstance(p, str) else json.dumps(p)
        rows.append((ingest_ts, city_id, dt.date(2025, 11, 9), dt.date(2025, 11, 10), text))
    return spark.createDataFrame(rows, schemas.WEATHER_RAW)


def aq_rows(spark, rows):
    """Stored air-quality rows: (ingest_ts, city_id, date, parameter, value, unit, source)."""
    return spark.createDataFrame(rows, schemas.AIR_QUALITY)


def aq_responses(spark, rows):
    """Air-quality responses: (city_id, day, status, body dict or text)."""
    out = [(c, d, s, b if isinstance(b, str) else json.dumps(b)) for c, d, s, b in rows]
    return spark.createDataFrame(out, schemas.AQ_RESPONSE)


def weather_responses(spark, rows):
    out = [(c, d, s, b if isinstance(b, str) else json.dumps(b)) for c, d, s, b in rows]
    return spark.createDataFrame(out, schemas.WEATHER_RESPONSE)
