"""Request lists of the two load jobs: one row per active city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.numbers import fixed_five_decimals
from skyledger.functions.urls import aq_url, weather_url
from skyledger.operators.cities import active_cities


def weather_requests(dim_city: DataFrame, base_url: str = schemas.WEATHER_BASE_URL) -> DataFrame:
    """One hourly-forecast URL per active city."""
    return active_cities(dim_city).select("city_id", weather_url(base_url, F.col("lat"), F.col("lon")).alias("url"))


def previous_day(run_date: dt.date) -> dt.date:
    """The UTC day an air-quality run loads: the day before the run date."""
    return run_date - dt.timedelta(days=1)


def aq_requests(dim_city: DataFrame, run_date: dt.date, base_url: str = schemas.AQ_BASE_URL) -> DataFrame:
    """One air-quality URL per active city for the day before the run date."""
    day = F.lit(previous_day(run_date))
    return active_cities(dim_city).select(
        "city_id", day.alias("date"), aq_url(base_url, F.col("lat"), F.col("lon"), day).alias("url"))


def format_coordinates(dim_city: DataFrame) -> DataFrame:
    """Each city's coordinates with exactly five decimals, as sent to the air-quality service."""
    return dim_city.select("city_id", fixed_five_decimals(F.col("lat")).alias("lat_text"),
                           fixed_five_decimals(F.col("lon")).alias("lon_text"))
