"""Stored tables by city and date, kept current at the cost of what is new.

A full rebuild unpacks every payload again. Here a stream over the files of the raw table remembers
which of them a stored table covers. New files name the city days that their payloads carry,
whatever their load times, and only those days are computed again, from all stored payloads that
reach them. The tables are partitioned by date, and other dates keep their files.

A refresh that fails is repeated by the next one. What it writes is first completed aside, so an
interruption between two dates loses nothing. The result depends neither on the order in which
payloads arrive nor on how they are split into batches.

* :data:`FACTS` - the daily weather facts, over every delivered hour.
* :data:`WARNINGS` - heat, frost and heavy rain by the latest payloads.
* :data:`TEMPERATURES` - mergeable summaries of each day's hourly temperatures.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import climate, weather
from skyledger.sources.warehouse import Warehouse


class CityDays(NamedTuple):
    """A stored table and how its rows follow from hourly rows.

    ``compute`` must give at least one row for each city day with hours, so that a date whose
    rows all change is written again.
    """

    name: str
    hourly: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]


FACTS = CityDays("fct_weather_daily_current", weather.stg_weather_hourly,
                 lambda hours: weather.daily_rollup(hours).withColumnRenamed("precipitation_mm", "total_precip_mm"))
WARNINGS = CityDays("weather_warnings", weather.stg_weather_hourly_latest,
                    lambda hours: climate.weather_warnings(weather.daily_rollup(hours)))
TEMPERATURES = CityDays("daily_temperatures", weather.stg_weather_hourly_latest, climate.temperature_summaries)


def refresh(warehouse: Warehouse, table: CityDays, source: str | None = None, file_glob: str | None = None,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring a stored table up to date with the raw table and read it; builds it where there is none.

    ``source`` is the folder in which new raw files appear, by default that of the warehouse.
    """
    spark, path = warehouse.spark, warehouse.path("marts", table.name)
    schema = table.compute(table.hourly(spark.createDataFrame([], schemas.WEATHER_RAW))).schema

    def build() -> None:
        rows = table.compute(table.hourly(warehouse.read("weather_raw")))
        rows.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)

    def built() -> bool:
        return warehouse.has_folder(f"{path}/_SUCCESS")

    def take_in(new_rows: DataFrame, batch: int) -> None:
        if not built():
            return build()
        changed = _completed(warehouse, f"{table.name}-{batch}", lambda: _changed_dates(warehouse, table, new_rows, path, schema))
        if changed is not None:
            changed.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("date").parquet(path)

    # Files of any age count, also those older than the newest by more than the stream's usual week.
    reader = spark.readStream.schema(schemas.WEATHER_RAW).option("maxFileAge", "36500d")
    for option, value in (("pathGlobFilter", file_glob), ("maxFilesPerTrigger", max_files_per_trigger)):
        if value:
            reader = reader.option(option, str(value))
    reader.parquet(source or warehouse.base_path("weather_raw")).writeStream.foreachBatch(take_in).option(
        "checkpointLocation", warehouse.path("_progress", table.name)).trigger(availableNow=True).start().awaitTermination()
    if not built():  # no file has arrived yet
        build()
    warehouse.drop_staged()
    return spark.read.schema(schema).parquet(path).select(schema.names)


def _completed(warehouse: Warehouse, name: str, compute) -> DataFrame | None:
    """The rows of a batch, written in full; those of an interrupted refresh are taken up if they were complete."""
    for attempt in count():
        folder = warehouse.path("_pending", f"{name}-{attempt}")
        if warehouse.has_folder(f"{folder}/_SUCCESS"):
            return warehouse.spark.read.parquet(folder)
        if not warehouse.has_folder(folder):
            rows = compute()
            if rows is None:
                return None
            rows.write.parquet(folder)
            warehouse.staged.append(folder)
            return warehouse.spark.read.schema(rows.schema).parquet(folder)


def _changed_dates(warehouse: Warehouse, table: CityDays, new_rows: DataFrame, path: str, schema) -> DataFrame | None:
    """All rows of the dates that new payloads carry, their own city days computed again; None without any."""
    carried = weather.stg_weather_hourly(new_rows).select("city_id", F.col("observed_date").alias("date")).distinct()
    carried = warehouse.stage(carried, "carried-days")
    dates = sorted(row.date for row in carried.select("date").distinct().collect())  # calendar days
    if not dates:
        return None

    # A payload's stored date bounds tell, before it is parsed, whether it can reach a city's carried days.
    spans = carried.groupBy("city_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    raw = warehouse.read("weather_raw").where((F.col("date_to") >= F.lit(dates[0])) & (F.col("date_from") <= F.lit(dates[-1])))
    reaching = raw.alias("r").join(spans.alias("s"), (F.col("r.city_id") == F.col("s.city_id")) & (
        F.col("date_to") >= F.col("first")) & (F.col("date_from") <= F.col("last")), "left_semi")
    hours = table.hourly(reaching).join(
        carried.withColumnRenamed("date", "observed_date"), ["city_id", "observed_date"], "left_semi")
    again = table.compute(hours)

    folders = [folder for folder in (f"{path}/date={date}" for date in dates) if warehouse.has_folder(folder)]
    if not folders:
        return again
    stored = warehouse.spark.read.schema(schema).option("basePath", path).parquet(*folders).select(schema.names)
    return stored.join(carried, ["city_id", "date"], "left_anti").unionByName(again)


def standing_warnings(stored: DataFrame) -> DataFrame:
    """The warnings of the stored table, without the days that have none."""
    return stored.where("kind is not null")
