"""Repair of cities stored twice under differently written names.

Duplicates share their country and, apart from case, Unicode composition and white space at either end,
their name. One city of each group stays, and the weather and air quality of the others move to it.
The city table is written last: after an interruption it still names the duplicates, and a repeated
run moves what is left.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyledger.sources.warehouse import Warehouse


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, composed (NFC) and without white space of any kind at their ends."""
    return names.map(lambda name: None if name is None else unicodedata.normalize("NFC", name.lower()).strip())


def city_groups(dim_city: DataFrame) -> DataFrame:
    """Every city with the one that stays of its group and the group's size.

    An active city stays before an inactive one, then the one with the smallest id.
    """
    named = dim_city.select("city_id", "country", plain_name("city_name").alias("name"),
                            F.struct((~F.col("active")).alias("inactive"), "city_id").alias("order"))
    groups = named.groupBy("country", "name").agg(
        F.min("order").alias("first"), F.collect_list("city_id").alias("members"))
    return groups.select(F.explode("members").alias("city_id"), F.col("first.city_id").alias("keep_id"),
                         F.size("members").cast("bigint").alias("n_cities"))


def moved(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows with the remaining city's id in place of a merged one's, and the former id."""
    return rows.join(merged, "city_id", "left").withColumn("former_id", F.col("city_id")).withColumn(
        "city_id", F.coalesce("keep_id", "city_id"))


def merge_air_quality(air_quality: DataFrame, merged: DataFrame) -> DataFrame:
    """Air rows after the move; of those that then share a key, the remaining city's own stays, else the smallest former id's.

    Only rows of groups with merged cities are grouped; all others pass through.
    """
    columns = air_quality.columns
    touched = merged.select("city_id").unionByName(merged.select(F.col("keep_id").alias("city_id"))).distinct()
    own_first = F.struct(F.col("former_id") != F.col("city_id"), "former_id")
    kept = moved(air_quality.join(touched, "city_id", "left_semi"), merged).groupBy("city_id", "date", "parameter").agg(
        F.min_by(F.struct(*[name for name in columns if name not in ("city_id", "date", "parameter")]), own_first).alias("row"))
    return air_quality.join(touched, "city_id", "left_anti").unionByName(
        kept.select("city_id", "date", "parameter", "row.*").select(columns))


def merge_duplicate_cities(warehouse: Warehouse) -> DataFrame:
    """Merge duplicate cities in all three base tables; returns each remaining city with its group's size and stored rows."""
    dim_city = warehouse.read("dim_city")
    groups = warehouse.stage(city_groups(dim_city), "city-groups")
    merged = groups.where("city_id != keep_id").select("city_id", "keep_id")
    if not merged.isEmpty():
        raw, air = warehouse.read("weather_raw"), warehouse.read("air_quality")
        warehouse.replace("weather_raw", moved(raw, merged).select(raw.columns))
        warehouse.replace("air_quality", merge_air_quality(air, merged))
        warehouse.replace("dim_city", dim_city.join(merged, "city_id", "left_anti").select(dim_city.columns))
    result = groups.where("city_id = keep_id").select("city_id", "n_cities")
    for table, name in (("weather_raw", "weather_rows"), ("air_quality", "air_rows")):
        rows = warehouse.read(table).groupBy("city_id").agg(F.count("*").alias(name))
        result = result.join(rows, "city_id", "left")
    return result.fillna(0, ["weather_rows", "air_rows"])
