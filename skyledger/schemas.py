"""Declared schemas and load constants.

Every table is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(18, 6)
MEASURE_SUM = T.DecimalType(28, 6)
COORDINATE = T.DecimalType(9, 6)

DIM_CITY = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", COORDINATE),
    T.StructField("lon", COORDINATE),
    T.StructField("timezone", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

CITY_BATCH = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", COORDINATE),
    T.StructField("lon", COORDINATE),
    T.StructField("timezone", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

WEATHER_RAW = T.StructType([
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("payload", T.StringType()),
])

WEATHER_RESPONSE = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

AIR_QUALITY = T.StructType([
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", MEASURE),
    T.StructField("unit", T.StringType()),
    T.StructField("source", T.StringType()),
])

AQ_RESPONSE = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "dim_city": DIM_CITY,
    "city_batch": CITY_BATCH,
    "weather_raw": WEATHER_RAW,
    "weather_response": WEATHER_RESPONSE,
    "air_quality": AIR_QUALITY,
    "aq_response": AQ_RESPONSE,
}

# The modelled part of a weather payload: four parallel arrays under "hourly".
# Wind speed and the metadata stay in the stored text but are not parsed.
WEATHER_PAYLOAD = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(MEASURE)),
        T.StructField("relative_humidity_2m", T.ArrayType(MEASURE)),
        T.StructField("precipitation", T.ArrayType(MEASURE)),
    ])),
])

# Air-quality service field names and the pollutant codes they are stored
# under, in request order: pm2_5 -> pm25, pm10 -> pm10, ozone -> o3,
# nitrogen_dioxide -> no2.
POLLUTANTS = (
    ("pm2_5", "pm25"),
    ("pm10", "pm10"),
    ("ozone", "o3"),
    ("nitrogen_dioxide", "no2"),
)

AQ_PAYLOAD = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField(field, T.ArrayType(T.DoubleType())) for field, _ in POLLUTANTS
    ])),
])

# Unit stored with every loaded pollutant mean: micro sign U+00B5, not Greek mu.
AQ_UNIT = "µg/m³"

# Load defaults of the base tables.
DEFAULT_TIMEZONE = "America/Chicago"
DEFAULT_ACTIVE = True
DEFAULT_SOURCE = "open-meteo"

# Weather request parameters: four hourly variables, yesterday and today,
# labels in the city's own wall clock.
WEATHER_HOURLY_VARIABLES = "temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m"
WEATHER_BASE_URL = "https://api.open-meteo.com/v1/forecast"
AQ_BASE_URL = "https://air-quality-api.open-meteo.com/v1/air-quality"

# Layers and the base tables they hold (declared source name -> stored table).
SOURCES = (
    ("core", "dim_city", "dim_city"),
    ("raw", "weather_hourly", "weather_raw"),
    ("raw", "air_quality", "air_quality"),
)
LAYERS = ("raw", "core", "staging", "marts")
