"""The daily mart: weather statistics beside the four pollutant means.

Both sides are aggregated on (city_id, date) with the same shuffle
partitioning, so the full outer join reuses their hash partitioning and adds
no exchange of its own. Weather dates are local and air-quality dates UTC;
they are matched as equal dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import air_quality as aq
from skyledger.operators import weather

MART_COLUMNS = ["city_id", "date", *weather.DAILY_MEASURES, *aq.MART_CODES]


def full_join_city_day(raw_weather: DataFrame, air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Every (city_id, date) that either feed has, with flags for the side that has it."""
    w = weather.stg_weather_observations(raw_weather).select("city_id", "date", F.lit(True).alias("has_weather"))
    a = aq.pivot_pollutants(aq.stg_aq_measurements(air_quality, dim_city)).select(
        "city_id", "date", F.lit(True).alias("has_air"))
    joined = w.join(a, ["city_id", "date"], "full")
    return joined.select(
        "city_id", "date",
        F.coalesce("has_weather", F.lit(False)).alias("has_weather"),
        F.coalesce("has_air", F.lit(False)).alias("has_air"))


def mart_from_parts(observations: DataFrame, measurements: DataFrame) -> DataFrame:
    """Full outer join of daily weather and pivoted pollutants; keys never NULL."""
    wide = aq.pivot_pollutants(measurements)
    return observations.join(wide, ["city_id", "date"], "full").select(*MART_COLUMNS)


def mart_city_daily_stats(raw_weather: DataFrame, air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    """The flagship daily mart over the stored tables (inactive cities included)."""
    return mart_from_parts(
        weather.stg_weather_observations(raw_weather),
        aq.stg_aq_measurements(air_quality, dim_city),
    )
