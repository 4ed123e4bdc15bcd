"""Reports for dashboards over the hourly and daily models.

* :func:`monthly_city_report` - climate and air quality per city and month.
* :func:`pollution_episodes` - runs of days above a pollutant limit.
* :func:`forecast_accuracy` - forecast against measured temperature by lead time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.numbers import mean_as_double
from skyledger.functions.spread import spread, tasks_for
from skyledger.operators import air_quality as aq
from skyledger.operators import timezones, weather

# Daily limits in µg/m³; a value must exceed its limit to count.
DAILY_LIMITS = {"pm25": 15, "pm10": 45, "o3": 100, "no2": 25}
# Millimetres of rain that make a day wet.
WET_DAY_MM = 1


def _pollutants_by_day(air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    return aq.pivot_pollutants(aq.stg_aq_measurements(air_quality, dim_city))


def _monthly_weather(raw_weather: DataFrame) -> DataFrame:
    """Sums and counts by day, then by month, so means are taken over hours and rain is judged by day."""
    means = ("temperature_c", "humidity_pct")
    daily = weather.stg_weather_hourly_latest(raw_weather).groupBy("city_id", "observed_date").agg(
        *[F.sum(name).alias(f"{name}_sum") for name in means],
        *[F.count(name).alias(f"{name}_n") for name in means],
        F.min("temperature_c").alias("low"), F.max("temperature_c").alias("high"),
        F.sum("precipitation_mm").alias("rain"))
    return daily.groupBy("city_id", F.trunc("observed_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("weather_days"),
        *[mean_as_double(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(alias)
          for name, alias in zip(means, ("avg_temp_c", "avg_humidity_pct"))],
        F.min("low").alias("min_temp_c"), F.max("high").alias("max_temp_c"),
        F.sum("rain").cast(schemas.MEASURE_SUM).alias("precipitation_mm"),
        F.count_if(F.col("rain") >= WET_DAY_MM).alias("wet_days"))


def monthly_city_report(raw_weather: DataFrame, air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Per city and month with either feed: weather of the latest payloads beside the mean daily pollutants."""
    air = _pollutants_by_day(air_quality, dim_city).groupBy("city_id", F.trunc("date", "month").alias("month")).agg(
        F.count_if(F.coalesce(*aq.MART_CODES).isNotNull()).alias("air_days"),
        *[mean_as_double(F.sum(code), F.count(code)).alias(code) for code in aq.MART_CODES])
    days = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("weather_days", "wet_days", "air_days")]
    return (_monthly_weather(raw_weather).join(air, ["city_id", "month"], "full")
            .join(dim_city.select("city_id", "city_name", "country"), "city_id")
            .select("city_id", "month", "city_name", "country", days[0], "avg_temp_c", "min_temp_c", "max_temp_c",
                    "avg_humidity_pct", "precipitation_mm", *days[1:], *aq.MART_CODES))


def pollution_episodes(raw_weather: DataFrame, air_quality: DataFrame, dim_city: DataFrame,
                       limits: dict | None = None) -> DataFrame:
    """Longest runs of consecutive days on which one pollutant of one city exceeds its limit.

    Within a run, the date minus its rank among the days above the limit is
    constant. A city and pollutant have one row per calendar day at most, so
    the ranking window stays small. Rain joins by day, before the days are
    grouped: each run then needs no search by date range.
    """
    limits = DAILY_LIMITS if limits is None else limits
    values = F.array(*[F.struct(F.lit(code).alias("parameter"), F.col(code).alias("value"),
                                F.lit(str(limit)).cast(schemas.MEASURE).alias("limit"))
                       for code, limit in limits.items()])
    above = (_pollutants_by_day(air_quality, dim_city).select("city_id", "date", F.inline(values))
             .filter(F.col("value") > F.col("limit")))
    rain = weather.weather_observations_latest(raw_weather).select("city_id", "date", "precipitation_mm")
    rank = F.row_number().over(Window.partitionBy("city_id", "parameter").orderBy("date"))
    return (above.join(rain, ["city_id", "date"], "left").withColumn("run", F.date_sub("date", rank))
            .groupBy("city_id", "parameter", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("n_days"), F.max("value").alias("peak_value"),
                 F.sum("precipitation_mm").cast(schemas.MEASURE_SUM).alias("precipitation_mm"))
            .drop("run"))


def forecast_accuracy(raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Bias and mean absolute error of forecast temperatures per city and whole hours of lead time.

    An hourly row is a forecast if its instant lies after its load time. The
    latest later-loaded value of the same hour is what was measured; forecasts of
    hours never measured don't count. Copies of a raw row collapse before the
    window, which then holds the fetches that deliver one city hour. Hours are
    shuffled by city and week, so a city with very many fetches is shared by many
    tasks, and only weekly sums are shuffled again.
    """
    loaded = raw_weather.filter(F.col("ingest_ts").isNotNull())
    tasks = tasks_for(loaded)
    hourly = weather.distinct_hourly(loaded, tasks).filter(F.col("temperature_c").isNotNull())
    timed = timezones.with_instants(hourly, dim_city, timezones.offsets_for_join(raw_weather, dim_city)).select(
        "city_id", F.trunc("ts_local", "week").alias("week"), "ts_local", "temperature_c", "ingest_ts")
    rows = spread(timed, "city_id", "week", tasks=tasks)
    lead = F.unix_micros("ts_local") - F.unix_micros("ingest_ts")
    readings = F.when(lead <= 0, F.struct("ingest_ts", "temperature_c"))
    measured = F.max(readings).over(Window.partitionBy("city_id", "week", "ts_local"))
    error = F.col("temperature_c") - F.col("measured.temperature_c")
    weekly = (rows.withColumn("measured", measured).withColumn("lead", lead)
              .filter((F.col("lead") > 0) & F.col("measured").isNotNull())
              .select("city_id", "week", F.expr("(lead + 3599999999) div 3600000000").alias("lead_hours"), error.alias("error"))
              .groupBy("city_id", "week", "lead_hours")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("error").alias("error"), F.sum(F.abs("error")).alias("distance")))
    return (spread(weekly, "city_id", "lead_hours", tasks=tasks).groupBy("city_id", "lead_hours")
            .agg(F.sum("n").alias("n_forecasts"),
                 mean_as_double(F.sum("error"), F.sum("n")).alias("bias_c"),
                 mean_as_double(F.sum("distance"), F.sum("n")).alias("mae_c")))
