"""Changed details of known cities, with the earlier ones kept and dated.

The city load ignores cities that exist. This job takes over their new coordinates, zone and
active flag from a date on. Each city has one or more versions, whose dates neither overlap nor
leave a gap, so every fact of a city falls under exactly one of them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.cities import NATURAL_KEY
from skyledger.sources.warehouse import Warehouse, take_place

DETAILS = ["lat", "lon", "timezone", "active"]
HISTORY = ("core", "city_history")
VERSION_COLUMNS = ["city_id", "version", "valid_from", "valid_to", *DETAILS]


def changed_details(dim_city: DataFrame, batch: DataFrame) -> DataFrame:
    """Known cities whose first batch row gives another detail, with all details after the change."""
    first = batch.groupBy(*NATURAL_KEY).agg(F.min_by(F.struct(*DETAILS), "seq").alias("new"))
    new = {name: F.coalesce(f"new.{name}", name) for name in DETAILS}
    differs = F.lit(False)
    for name, value in new.items():
        differs = differs | ~value.eqNullSafe(F.col(name))
    return dim_city.join(first, NATURAL_KEY).where(differs).select("city_id", *[v.alias(n) for n, v in new.items()])


def next_history(history: DataFrame, changed: DataFrame, day: dt.date) -> DataFrame:
    """The versions after a change on a day. A version that began on that very day is corrected, not followed by another."""
    current = history.join(changed.select("city_id"), "city_id", "left_semi").where("valid_to is null")
    begins = F.col("valid_from").eqNullSafe(F.lit(day))
    ended = current.where(~begins).withColumn("valid_to", F.lit(day))
    follows = current.select("city_id", (F.col("version") + F.when(begins, 0).otherwise(1)).cast("bigint").alias("version")).join(
        changed, "city_id").withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")})
    rest = history.join(current.select("city_id", "version"), ["city_id", "version"], "left_anti")
    return rest.select(VERSION_COLUMNS).unionByName(ended.select(VERSION_COLUMNS)).unionByName(follows.select(VERSION_COLUMNS))


def update_cities(warehouse: Warehouse, batch: DataFrame, day: dt.date) -> DataFrame:
    """Take over changed details from a day on; returns all versions of all cities.

    The history is written first. A run that stops before the city table is replaced is made up for by
    the next one, which finds the same changes and corrects the versions that begin on the day.
    """
    spark, dim_city = warehouse.spark, warehouse.read("dim_city")
    changed = warehouse.stage(changed_details(dim_city, batch), "changed-cities")
    path = warehouse.path(*HISTORY)
    first = dim_city.select("city_id", F.lit(1).cast("bigint").alias("version"), F.lit(None).cast("date").alias("valid_from"),
                            F.lit(None).cast("date").alias("valid_to"), *DETAILS)
    known = spark.read.schema(first.schema).parquet(path) if warehouse.has_folder(path) else first.limit(0)
    history = known.unionByName(first.join(known, "city_id", "left_anti"))  # cities may have been added since
    new = warehouse.path("_staging", f"history-{uuid.uuid4().hex[:12]}")
    next_history(history, changed, day).write.parquet(new)
    take_place(spark, new, path, warehouse.path("_earlier", "city_history"))
    if not changed.isEmpty():
        kept = dim_city.join(changed, "city_id", "left_anti").unionByName(
            dim_city.drop(*DETAILS).join(changed, "city_id").select(dim_city.columns))
        warehouse.replace("dim_city", kept)
    return spark.read.schema(first.schema).parquet(path)


def with_weather_days(history: DataFrame, daily_facts: DataFrame) -> DataFrame:
    """Each version with the number of daily facts that it covers.

    Only the first day of each version travels to the facts: sorted by date together with them, the last
    one seen names the version of a fact. No fact is paired with every version of its city.
    """
    starts = history.select("city_id", F.coalesce("valid_from", F.lit("0001-01-01").cast("date")).alias("date"), "version")
    days = daily_facts.select("city_id", "date", F.lit(None).cast("bigint").alias("version"))
    # Of equal dates, the version comes before the fact.
    order = Window.partitionBy("city_id").orderBy("date", F.col("version").isNull())
    counted = starts.withColumn("fact", F.lit(0)).unionByName(days.withColumn("fact", F.lit(1))).withColumn(
        "version", F.last("version", ignorenulls=True).over(order)).groupBy("city_id", "version").agg(
        F.sum("fact").alias("weather_days"))
    return history.join(counted, ["city_id", "version"], "left").select(
        *VERSION_COLUMNS, F.coalesce("weather_days", F.lit(0)).cast("bigint").alias("weather_days"))
