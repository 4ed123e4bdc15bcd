"""Air quality beside the weather forecast that was known at the time.

A study of what weather does to pollution must not use weather that was only known later. Each
day is therefore set beside the forecast loaded last before a cut-off on that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json import parse_weather
from skyledger.functions.numbers import mean_as_double
from skyledger.functions.time import parse_label
from skyledger.operators import air_quality as aq

CUT_OFF_HOUR = 12
MEANS = {"temperature_2m": "avg_temp_c", "relative_humidity_2m": "avg_humidity_pct", "wind_speed_10m": "avg_wind_kmh"}
RAIN = "precipitation"


def known_forecasts(raw_weather: DataFrame, cut_off_hour: int = CUT_OFF_HOUR) -> DataFrame:
    """Per city and date, the weather in the payload loaded last before the cut-off (UTC) on that date.

    Payloads loaded at the same time count together, identical rows once. Hours are summed up within each
    payload before anything is shuffled, and one shuffle by city and date serves all further steps.
    """
    fields = [*MEANS, RAIN]
    parts = raw_weather.where("ingest_ts is not null").select(
        "city_id", "ingest_ts", F.xxhash64("ingest_ts", "city_id", "date_from", "date_to", "payload").alias("content"),
        F.monotonically_increasing_id().alias("copy"), parse_weather(F.col("payload"), fields).alias("hourly"))
    hours = parts.select("city_id", "ingest_ts", "content", "copy", "hourly", F.posexplode("hourly.time").alias("pos", "label"))
    hours = hours.where("label is not null").select(
        "city_id", parse_label(F.col("label")).cast("date").alias("date"), "ingest_ts", "content", "copy",
        *[F.get(f"hourly.{field}", F.col("pos")).alias(field) for field in fields])
    cut_off = F.col("date").cast("timestamp") + F.expr(f"interval {cut_off_hour} hours")
    by_copy = hours.where(F.col("ingest_ts") <= cut_off).groupBy("city_id", "date", "ingest_ts", "content", "copy").agg(
        *[F.sum(field).alias(field) for field in fields], *[F.count(field).alias(f"{field}_n") for field in MEANS])
    by_load = by_copy.repartition("city_id", "date").dropDuplicates(["city_id", "date", "ingest_ts", "content"]).groupBy(
        "city_id", "date", "ingest_ts").agg(
        *[mean_as_double(F.sum(field), F.sum(f"{field}_n")).alias(name) for field, name in MEANS.items()],
        F.sum(RAIN).cast(schemas.MEASURE_SUM).alias("precipitation_mm"))
    latest = F.max_by(F.struct(F.col("ingest_ts").alias("forecast_ts"), *MEANS.values(), "precipitation_mm"), "ingest_ts")
    return by_load.groupBy("city_id", "date").agg(latest.alias("forecast")).select("city_id", "date", "forecast.*")


def air_quality_with_forecast(air_quality: DataFrame, raw_weather: DataFrame, dim_city: DataFrame,
                              cut_off_hour: int = CUT_OFF_HOUR) -> DataFrame:
    """The pivoted daily pollutants, each with the forecast known on its date; NULLs where there was none."""
    wide = aq.pivot_pollutants(aq.stg_aq_measurements(air_quality, dim_city))
    return wide.join(known_forecasts(raw_weather, cut_off_hour), ["city_id", "date"], "left")
