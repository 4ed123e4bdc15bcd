"""Coverage and consistency reports over the hourly and daily models.

* :func:`hourly_completeness` - delivered hour labels per city and local date
  against the labels that the zone's local day has.
* :func:`forecast_revision` - how much overlapping fetches disagree on the
  temperature of the same city hour.
* :func:`coverage_gaps` - city days inside each city's stored span that lack
  weather hours or pollutant rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.spread import spread_rows
from skyledger.functions.time import clock_change_kind, day_edge_offsets
from skyledger.operators import weather


def expected_hour_labels(date: Column, zone: Column) -> Column:
    """How many whole-hour wall clocks a local date has in a zone.

    23 on the day clocks spring forward by an hour, 24 otherwise (a repeated
    hour is still one label). Hours are looked at one by one only on days when
    the clocks change.
    """
    def exists(hour):
        wall = F.timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))
        return F.coalesce(clock_change_kind(wall, zone) != "skipped", F.lit(True))

    start, end = day_edge_offsets(date, zone)
    hours = F.sequence(F.lit(0), F.lit(23))
    return F.when(start == end, F.lit(24)).otherwise(F.size(F.filter(hours, exists))).cast("bigint")


def hourly_completeness(raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Per city and local date: hourly rows, distinct labels, expected labels and missing labels.

    The payloads are dealt out evenly, then unpacked once into partial hash aggregates on (city_id, date).
    """
    hourly = weather.stg_weather_hourly(spread_rows(raw_weather.select("city_id", "payload")))
    per_day = hourly.groupBy("city_id", "observed_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.minute("observed_ts_utc") == 0, F.col("observed_ts_utc"))).alias("n_labels"))
    zoned = per_day.join(dim_city.select("city_id", "timezone"), "city_id", "inner")
    return (zoned.withColumn("expected_labels", expected_hour_labels(F.col("observed_date"), F.col("timezone")))
            .select("city_id", F.col("observed_date").alias("date"), "n_rows", "n_labels", "expected_labels",
                    F.greatest(F.col("expected_labels") - F.col("n_labels"), F.lit(0)).cast("bigint")
                    .alias("missing_labels")))


def forecast_revision(raw_weather: DataFrame) -> DataFrame:
    """City hours delivered by more than one distinct payload, with the temperature spread.

    Identical raw rows count once. Rows are reduced per (city, hour, payload)
    with partial aggregation before the per-hour aggregate.
    """
    hourly = weather.hourly_with_raw_id(weather.tagged_payloads(raw_weather))
    per_payload = hourly.groupBy("city_id", "observed_ts_utc", "raw_id").agg(
        F.min("temperature_c").alias("lo"), F.max("temperature_c").alias("hi"))
    per_hour = per_payload.groupBy("city_id", "observed_ts_utc").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.min("lo").alias("min_temp_c"), F.max("hi").alias("max_temp_c"))
    return (per_hour.filter(F.col("n_payloads") > 1)
            .withColumn("temp_spread_c", (F.col("max_temp_c") - F.col("min_temp_c")).cast(schemas.MEASURE)))


def coverage_gaps(raw_weather: DataFrame, air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    """City days inside each active city's stored span that miss one of the two feeds.

    The span of a city runs from its first to its last date in either feed.
    Days come from a per-city ``sequence``, so the work is one row per city
    and calendar day, spread over tasks by city.
    """
    w_days = weather.stg_weather_observations(raw_weather).select(
        "city_id", "date", F.lit(True).alias("has_weather"))
    a_days = air_quality.select("city_id", "date").distinct().select(
        "city_id", "date", F.lit(True).alias("has_air"))
    both = w_days.join(a_days, ["city_id", "date"], "full")
    active = dim_city.filter(F.col("active")).select("city_id")
    spans = (both.groupBy("city_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
             .join(active, "city_id", "left_semi"))
    calendar = spans.select("city_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    return (calendar.join(both, ["city_id", "date"], "left")
            .select("city_id", "date",
                    F.coalesce("has_weather", F.lit(False)).alias("has_weather"),
                    F.coalesce("has_air", F.lit(False)).alias("has_air"))
            .filter(~F.col("has_weather") | ~F.col("has_air")))
