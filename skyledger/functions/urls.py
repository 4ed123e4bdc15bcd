"""Request URLs for the weather and air-quality services."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.numbers import fixed_five_decimals, shortest_double_text


def weather_url(base_url: str, lat: Column, lon: Column) -> Column:
    """Hourly forecast for yesterday and today, labels in the city's own zone."""
    return F.concat(
        F.lit(f"{base_url}?latitude="), shortest_double_text(lat),
        F.lit("&longitude="), shortest_double_text(lon),
        F.lit(f"&hourly={schemas.WEATHER_HOURLY_VARIABLES}&past_days=1&forecast_days=1&timezone=auto"),
    )


def aq_url(base_url: str, lat: Column, lon: Column, day: Column) -> Column:
    """Hourly pollutant series for one UTC day; the field list is URL-encoded."""
    fields = "%2C".join(field for field, _ in schemas.POLLUTANTS)
    day_text = F.date_format(day, "yyyy-MM-dd")
    return F.concat(
        F.lit(f"{base_url}?latitude="), fixed_five_decimals(lat),
        F.lit("&longitude="), fixed_five_decimals(lon),
        F.lit(f"&hourly={fields}&start_date="), day_text,
        F.lit("&end_date="), day_text,
        F.lit("&timezone=UTC"),
    )
