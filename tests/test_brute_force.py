"""Aggregation rules against plain-Python computations on random rows built here."""

import datetime as dt
import json
import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from builders import aq_responses
from skyledger import schemas
from skyledger.operators import air_quality as aq
from skyledger.operators import weather

DAY = dt.date(2025, 11, 10)


def expected_mean(readings):
    valid = [Decimal(repr(v)) for v in readings if v is not None and not math.isnan(v)]
    if not valid:
        return None
    return (sum(valid) / len(valid)).quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)


def test_rounded_means_match_exact_decimal_arithmetic(spark):
    rng = random.Random(7)
    bodies, want = [], {}
    for city in range(1, 401):
        n = rng.choice([0, 1, 2, 3, 4, 8, 24])
        series = [rng.choice([None, float("nan")]) if rng.random() < 0.15 else round(rng.uniform(0, 60), 1)
                  for _ in range(n)]
        if city % 10 == 0:
            series = [0.1] * 7 + [0.0]  # mean 0.0875: an exact tie at the fourth place
        text = json.dumps({"hourly": {"pm2_5": series}})  # json writes bare NaN tokens
        bodies.append((city, DAY, 200, text))
        want[city] = expected_mean(series)
    got = {r.city_id: r.value for r in aq.round_reading(aq_responses(spark, bodies)).filter("parameter = 'pm25'").collect()}
    assert got == want


def test_latest_rows_match_a_direct_computation(spark):
    rng = random.Random(11)
    base = dt.datetime(2025, 11, 10)
    raw_rows = []
    for i in range(300):
        city = rng.choice([1, 1, 1, 2, 3])
        first = rng.randrange(0, 10)
        labels = [(base + dt.timedelta(hours=first + k)).strftime("%Y-%m-%dT%H:%M") for k in range(rng.randrange(1, 6))]
        if rng.random() < 0.1:
            labels.append(labels[-1])  # a label repeated inside one payload
        temps = [rng.randrange(-5, 30) for _ in labels]
        ingest = None if rng.random() < 0.2 else base + dt.timedelta(hours=rng.randrange(0, 5))
        payload = json.dumps({"hourly": {"time": labels, "temperature_2m": temps}})
        row = (ingest, city, DAY, DAY, payload)
        raw_rows.append(row)
        if rng.random() < 0.2:
            raw_rows.append(row)  # an identical copy
    raw = spark.createDataFrame(raw_rows, schemas.WEATHER_RAW)

    distinct_raw = set(raw_rows)
    latest = {}
    for ingest, city, _, _, payload in distinct_raw:
        for label in json.loads(payload)["hourly"]["time"]:
            key = (city, label)
            rank = (ingest is not None, ingest or dt.datetime.min)
            latest[key] = max(latest.get(key, rank), rank)
    want = defaultdict(int)
    for ingest, city, _, _, payload in distinct_raw:
        h = json.loads(payload)["hourly"]
        for label, temp in zip(h["time"], h["temperature_2m"]):
            if latest[(city, label)] == (ingest is not None, ingest or dt.datetime.min):
                want[(city, dt.datetime.strptime(label, "%Y-%m-%dT%H:%M"), Decimal(temp))] += 1
    got = defaultdict(int)
    for r in weather.stg_weather_hourly_latest(raw).collect():
        got[(r.city_id, r.observed_ts_utc, r.temperature_c)] += 1
    assert dict(got) == dict(want)
