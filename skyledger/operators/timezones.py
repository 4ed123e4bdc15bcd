"""Hourly weather with city details and true instants.

The hourly model's ``observed_ts_utc`` is local wall clock; joining the
city's zone turns it into the instant (``ts_local``, again named the other
way round). Zone offsets are computed once per zone and local date, so most
rows need a single subtraction; only rows on days when the clocks change
(or outside the stored date bounds) take the full standard-time rule of
three built-in zone conversions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.spread import spread_rows
from skyledger.functions.time import clock_change_kind, day_edge_offsets, instant_from_offset, wall_clock_to_instant
from skyledger.operators import weather

CORE_COLUMNS = ["city_id", "city_name", "country", "timezone", "observed_ts_utc", "ts_local",
                "observed_date", "temperature_c", "humidity_pct", "precipitation_mm"]


def _city_details(dim_city: DataFrame) -> DataFrame:
    # Projected to the four columns the join needs; the planner broadcasts it
    # only while its measured size is under the broadcast threshold.
    return dim_city.select("city_id", "city_name", "country", "timezone")


def join_weather_city(raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Hourly rows with city name, country and zone; unknown cities drop, inactive stay."""
    hourly = weather.stg_weather_hourly(raw_weather)
    return hourly.join(_city_details(dim_city), "city_id", "inner").select(
        "city_id", "city_name", "country", "timezone", "observed_ts_utc", "observed_date",
        "temperature_c", "humidity_pct", "precipitation_mm")


def zone_day_offsets(dim_city: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per (timezone, local date) from first to last whose offset holds all day.

    A day is kept when the offset at its first minute equals the offset at the
    next day's first minute, i.e. the clocks do not change that day; its rows
    then need only a subtraction.
    """
    bounds = [F.lit(day.isoformat()).cast("date") for day in (first, last)]
    days = dim_city.select("timezone").distinct().select(
        "timezone", F.explode(F.sequence(*bounds)).alias("observed_date"))
    return (days.select("timezone", "observed_date", *day_edge_offsets(F.col("observed_date"), F.col("timezone")))
            .filter(F.col("offset_start") == F.col("offset_end"))
            .select("timezone", "observed_date", F.col("offset_start").alias("utc_offset_s")))


# Upper bound, in bytes per row, of one offset-table row held in a broadcast.
_OFFSET_ROW_BYTES = 64
_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def offsets_for_join(raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame | None:
    """The per-day offset table, marked for broadcast, or None if it could grow too large.

    It has at most (distinct zones) x (days in the payloads' date span) rows;
    both come from aggregates over narrow columns (no JSON). Only a stray date far
    from the others can make it too large. Rows then take the per-row rule,
    which gives the same instants.
    """
    span = raw_weather.agg(F.min("date_from").alias("first"), F.max("date_to").alias("last")).first()
    if span.first is None or span.last is None or span.last < span.first:
        return None
    zones = dim_city.agg(F.count_distinct("timezone")).first()[0]
    if zones * ((span.last - span.first).days + 1) * _OFFSET_ROW_BYTES > _BROADCAST_LIMIT_BYTES:
        return None
    return F.broadcast(zone_day_offsets(dim_city, span.first, span.last))


def with_instants(hourly: DataFrame, dim_city: DataFrame, day_offsets: DataFrame | None) -> DataFrame:
    """All columns of hourly rows, with city details and ``ts_local``.

    Rows of days with a clock change, or missing from the offset table, use
    the full rule; without a table all do.
    """
    joined = hourly.join(_city_details(dim_city), "city_id", "inner")
    wall, zone = F.col("observed_ts_utc"), F.col("timezone")
    ts_local = wall_clock_to_instant(wall, zone)
    if day_offsets is not None:
        joined = joined.join(day_offsets, ["timezone", "observed_date"], "left")
        offset = F.col("utc_offset_s")
        ts_local = F.when(offset.isNotNull(), instant_from_offset(wall, offset)).otherwise(ts_local)
    return joined.withColumn("ts_local", ts_local)


def core_from_hourly(hourly: DataFrame, dim_city: DataFrame, day_offsets: DataFrame | None) -> DataFrame:
    """The core model over given hourly rows and the per-day offset table."""
    return with_instants(hourly, dim_city, day_offsets).select(*CORE_COLUMNS)


def core_weather_hourly(raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Hourly weather with city details and the true instant of each wall-clock label."""
    return core_from_hourly(weather.stg_weather_hourly(raw_weather), dim_city,
                            offsets_for_join(raw_weather, dim_city))


def zone_wall_clocks(raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Distinct (timezone, wall_clock) pairs of the hourly rows.

    Pairs are reduced to distinct (city_id, wall_clock) before the city join,
    so the join sees one row per city hour instead of one per delivered row.
    """
    payloads = spread_rows(raw_weather.select("city_id", "payload"))
    city_hours = weather.stg_weather_hourly(payloads).select(
        "city_id", F.col("observed_ts_utc").alias("wall_clock")).distinct()
    zones = dim_city.select("city_id", "timezone")
    return city_hours.join(zones, "city_id", "inner").select("timezone", "wall_clock").distinct()


def wall_clock_instants(raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Each distinct zone and wall clock with the instant the clock reads it."""
    return zone_wall_clocks(raw_weather, dim_city).select(
        "timezone", "wall_clock", wall_clock_to_instant(F.col("wall_clock"), F.col("timezone")).alias("instant"))


def clock_change_hours(raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Wall clocks that occur twice or never in their zone, with the standard-time instant.

    The filter reads an aggregate's result, since one on grouping keys would be moved below the
    aggregate and the join, and convert the clock of every city hour.
    """
    pairs = zone_wall_clocks(raw_weather, dim_city).groupBy("timezone", F.col("wall_clock").alias("label")).agg(
        F.max("wall_clock").alias("wall_clock"))
    kind = clock_change_kind(F.col("wall_clock"), F.col("timezone"))
    return (pairs.select("timezone", "wall_clock", kind.alias("kind"),
                         wall_clock_to_instant(F.col("wall_clock"), F.col("timezone")).alias("instant"))
            .filter(F.col("kind").isNotNull()))
