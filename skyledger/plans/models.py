"""Model build and model tests.

Models are built in dependency order from the warehouse base tables: the
hourly and air-quality staging views first, then the core view, the daily
observations view and the stored daily fact table, then the mart view. Views
are re-resolved from the base tables each time they are published, so they
follow later loads; the fact table changes only when it is rebuilt.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.operators import air_quality as aq
from skyledger.operators import marts, quality, timezones, weather
from skyledger.sources.warehouse import Warehouse, take_place

# Model name -> (layer, kind), in build order.
MODELS = (
    ("stg_weather_hourly", "staging", "view"),
    ("stg_aq_measurements", "staging", "view"),
    ("core_weather_hourly", "staging", "view"),
    ("stg_weather_observations", "staging", "view"),
    ("fct_weather_daily", "marts", "table"),
    ("mart_city_daily_stats", "marts", "view"),
)

# The fourteen declared not-null assertions, per model.
NOT_NULL_ASSERTIONS = (
    ("core_weather_hourly", ("city_name", "ts_local")),
    ("fct_weather_daily", ("date", "avg_temp_c", "total_precip_mm")),
    ("stg_aq_measurements", ("city_id", "date", "parameter")),
    ("mart_city_daily_stats", ("city_id", "date")),
    ("stg_weather_hourly", ("city_id", "observed_ts_utc")),
    ("stg_weather_observations", ("city_id", "date")),
)

BUILD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("n_rows", T.LongType()),
])


class AssertionsFailed(RuntimeError):
    """At least one not-null assertion failed; the models stay published."""


@dataclass
class Build:
    models: dict
    views: dict
    summary: DataFrame


def model_frames(raw_weather: DataFrame, air_quality: DataFrame, dim_city: DataFrame,
                 day_offsets: DataFrame | None = None) -> dict:
    """The six models as DataFrames over the given base tables (no fact snapshot)."""
    return models_from_hourly(weather.stg_weather_hourly(raw_weather), raw_weather, air_quality, dim_city,
                              day_offsets)


def models_from_hourly(hourly: DataFrame, raw_weather: DataFrame, air_quality: DataFrame,
                       dim_city: DataFrame, day_offsets: DataFrame | None = None) -> dict:
    """The six models over given hourly rows, so a build can unpack the payloads once."""
    if day_offsets is None:
        day_offsets = timezones.offsets_for_join(raw_weather, dim_city)
    measurements = aq.stg_aq_measurements(air_quality, dim_city)
    observations = weather.daily_rollup(hourly)
    return {
        "stg_weather_hourly": hourly,
        "stg_aq_measurements": measurements,
        "core_weather_hourly": timezones.core_from_hourly(hourly, dim_city, day_offsets),
        "stg_weather_observations": observations,
        "fct_weather_daily": observations.withColumnRenamed("precipitation_mm", "total_precip_mm"),
        "mart_city_daily_stats": marts.mart_from_parts(observations, measurements),
    }


def publish_table(warehouse: Warehouse, raw_weather: DataFrame) -> DataFrame:
    """Rebuild the stored daily fact table in full and return it read back."""
    return warehouse.write_table("marts", "fct_weather_daily", weather.fct_weather_daily(raw_weather))


def export_daily_mart(mart: DataFrame, folder: str) -> DataFrame:
    """Replace the mart that dashboards and later sessions read at ``folder/daily_mart``, and read it back.

    The new mart is written in full before it takes the place of the earlier one. Earlier exports
    are moved to ``folder/_earlier``, which readers skip, for the folder's owner to keep or delete.
    """
    spark, current, new = mart.sparkSession, f"{folder}/daily_mart", f"{folder}/_new-{uuid.uuid4().hex[:12]}"
    mart.write.parquet(new)
    take_place(spark, new, current, f"{folder}/_earlier")
    return spark.read.schema(mart.schema).parquet(current)


def build_models(warehouse: Warehouse) -> Build:
    """Build and publish the six models; return them with a row count per model.

    The published views are defined over the base tables, so they follow
    later loads. For the build itself the payloads are unpacked once: the
    hourly rows are written to staging, and the fact table, the row counts
    and the model tests all read that snapshot instead of re-parsing JSON.
    """
    raw, air, cities = warehouse.read("weather_raw"), warehouse.read("air_quality"), warehouse.read("dim_city")
    offsets = timezones.offsets_for_join(raw, cities)
    live = model_frames(raw, air, cities, offsets)
    views = {}
    for model, layer, kind in MODELS:
        if kind == "view":
            views[model] = warehouse.publish_view(layer, model, live[model])
    hourly = warehouse.stage(live["stg_weather_hourly"], "hourly")
    frames = models_from_hourly(hourly, raw, air, cities, offsets)
    frames["fct_weather_daily"] = warehouse.write_table("marts", "fct_weather_daily", frames["fct_weather_daily"])
    spark = warehouse.spark
    rows = [(model, layer, kind, frames[model].count()) for model, layer, kind in MODELS]
    summary = spark.createDataFrame(rows, BUILD_SCHEMA)
    return Build(models=frames, views=views, summary=summary)


def model_not_null_report(models: dict) -> DataFrame:
    """The fourteen assertions: model, column_name, failures, passed."""
    return quality.not_null_assertions(models, NOT_NULL_ASSERTIONS)


def run_model_tests(models: dict) -> DataFrame:
    """Run the assertions after a build; raise if any fails (models stay published)."""
    report = model_not_null_report(models)
    rows = report.collect()  # one per assertion
    failed = [(r.model, r.column_name, r.failures) for r in rows if not r.passed]
    if failed:
        raise AssertionsFailed(f"not-null assertions failed: {failed}")
    return report.sparkSession.createDataFrame(rows, report.schema)
