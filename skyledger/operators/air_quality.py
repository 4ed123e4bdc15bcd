"""Air-quality transforms: from fetched bodies to the daily batch, and the staging model.

Each 200 body is parsed once; the four pollutant series become four rows
with ``inline`` over an array of structs (a narrow generate, no shuffle).
Means are reduced inside the row with array functions, so no aggregation
shuffle is needed to build a daily batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json import aq_series, series_or_empty
from skyledger.functions.numbers import exact_array_mean, round_half_even

# Pollutant codes the mart spreads into columns, in column order.
MART_CODES = ("pm25", "pm10", "o3", "no2")


def ok_responses(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status 200."""
    return responses.filter(F.col("status") == 200)


def _series_rows(responses: DataFrame, day_col: str) -> DataFrame:
    """One row per 200 response and pollutant: field, code and readings (never NULL)."""
    parsed = ok_responses(responses).select(
        "city_id", F.col(day_col).alias("day"), aq_series(F.col("body")).getField("hourly").alias("h"))
    entries = F.array(*[
        F.struct(F.lit(field).alias("field"), F.lit(code).alias("code"),
                 series_or_empty(F.col("h").getField(field)).alias("readings"))
        for field, code in schemas.POLLUTANTS
    ])
    return parsed.select("city_id", "day", F.inline(entries))


def json_series_or_empty(responses: DataFrame) -> DataFrame:
    """Each pollutant series of every 200 body, empty when missing or null."""
    return _series_rows(responses, "day").select("city_id", "day", "field", "readings")


def unpivot_pollutants(responses: DataFrame) -> DataFrame:
    """One row per 200 response and pollutant code, with the stored unit."""
    return _series_rows(responses, "day").select(
        "city_id", F.col("day").alias("date"), F.col("code").alias("parameter"), "readings",
        F.lit(schemas.AQ_UNIT).alias("unit"))


def valid_readings(readings):
    """Readings without NULL and NaN; zero and negatives stay, order kept."""
    return F.filter(readings, lambda v: v.isNotNull() & ~F.isnan(v))


def drop_invalid_readings(responses: DataFrame) -> DataFrame:
    return unpivot_pollutants(responses).select(
        "city_id", "date", "parameter", valid_readings(F.col("readings")).alias("valid_readings"))


def series_mean(responses: DataFrame) -> DataFrame:
    """Mean of each series' valid readings as double; NULL when there are none."""
    valid = valid_readings(F.col("readings"))
    return unpivot_pollutants(responses).select(
        "city_id", "date", "parameter", exact_array_mean(valid).cast("double").alias("mean_value"))


def round_reading(responses: DataFrame) -> DataFrame:
    """The exact mean of each series' valid readings rounded half to even at 3 places."""
    valid = valid_readings(F.col("readings"))
    return unpivot_pollutants(responses).select(
        "city_id", "date", "parameter", round_half_even(exact_array_mean(valid)).alias("value"))


def daily_batch(responses: DataFrame) -> DataFrame:
    """The daily air-quality batch: one row per response and pollutant with a valid mean.

    A pollutant without any valid reading emits nothing, so a stored value
    for it survives the upsert.
    """
    return (round_reading(responses)
            .filter(F.col("value").isNotNull())
            .select("city_id", "date", "parameter", "value", F.lit(schemas.AQ_UNIT).alias("unit")))


def lower_parameter(air_quality: DataFrame) -> DataFrame:
    """Each distinct stored code with its lower case; nothing is trimmed."""
    return air_quality.select("parameter").distinct().select("parameter", F.lower("parameter").alias("lowered"))


def join_aq_city(air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Stored pollutant rows with their city name; unknown cities drop, inactive stay.

    The city side is projected to two columns; the planner broadcasts it
    while its measured size is under the broadcast threshold and falls back
    to a shuffle join beyond it.
    """
    names = dim_city.select("city_id", "city_name")
    return air_quality.join(names, "city_id", "inner").select(
        "city_id", "city_name", "date", "parameter", "value", "unit")


def stg_aq_measurements(air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Named daily pollutant means with lower-cased codes (not trimmed)."""
    return join_aq_city(air_quality, dim_city).withColumn("parameter", F.lower("parameter")).select(
        "city_id", "city_name", "date", "parameter", "value", "unit")


def pivot_pollutants(measurements: DataFrame) -> DataFrame:
    """Long daily rows to one wide row per (city_id, date).

    Each code column is the largest non-null value with exactly that code; a
    pair with only other codes still gives a row of NULLs. One conditional
    aggregate: a single shuffle with partial aggregation, where ``pivot``
    would add a distinct-values pass.
    """
    return measurements.groupBy("city_id", "date").agg(*[
        F.max(F.when(F.col("parameter") == code, F.col("value"))).alias(code) for code in MART_CODES
    ])


def case_collision_report(air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    """City days where distinct stored codes share one lower case, with the value kept.

    The count of distinct stored codes per lowered key uses a two-level
    aggregate (distinct codes first), keeping every stage partially
    aggregated.
    """
    named = join_aq_city(air_quality, dim_city).select(
        "city_id", "date", F.col("parameter").alias("stored"), F.lower("parameter").alias("parameter"), "value")
    per_code = named.groupBy("city_id", "date", "parameter", "stored").agg(F.max("value").alias("value"))
    return (per_code.groupBy("city_id", "date", "parameter")
            .agg(F.count(F.lit(1)).alias("n_codes"), F.max("value").alias("kept_value"))
            .filter(F.col("n_codes") > 1))
