"""Missing daily pollutant values, estimated from the cities around.

Cities are placed on a sphere in space, cut into cubes as wide as the chord of the search radius. Two cities
within the radius lie in the same cube or in adjacent ones, near a pole and across the 180th
meridian too, so the join on cubes finds all such pairs without comparing every two cities.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import air_quality as aq

EARTH_KM = 6371.0
RADIUS_KM = 300.0
# Nearer cities weigh no more than one at this distance.
LEAST_KM = 1.0


def cities_within(dim_city: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Ordered pairs of different cities at most a radius apart: city_id, neighbour_id, km along the great circle."""
    width = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) * (1 + 1e-9) + 1e-12
    lat, lon = F.radians(F.col("lat").cast("double")), F.radians(F.col("lon").cast("double"))
    placed = dim_city.select("city_id", lat.alias("lat"), lon.alias("lon")).withColumns({
        "x": F.floor(F.cos("lat") * F.cos("lon") / width), "y": F.floor(F.cos("lat") * F.sin("lon") / width),
        "z": F.floor(F.sin("lat") / width)})
    around = F.array(*[F.struct(*[(F.col(axis) + step).alias(axis) for axis, step in zip("xyz", steps)])
                       for steps in ((i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))])
    asking = placed.select("city_id", "lat", "lon", F.inline(around))
    near = placed.select(F.col("city_id").alias("neighbour_id"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
                         "x", "y", "z")
    half = (F.sin((F.col("lat_b") - F.col("lat")) / 2) ** 2
            + F.cos("lat") * F.cos("lat_b") * F.sin((F.col("lon_b") - F.col("lon")) / 2) ** 2)
    km = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))
    return asking.join(near, ["x", "y", "z"]).where("city_id != neighbour_id").select(
        "city_id", "neighbour_id", km.alias("km")).where(F.col("km") <= radius_km)


def daily_values(air_quality: DataFrame, dim_city: DataFrame) -> DataFrame:
    """The filled cells of the pivoted daily pollutants, one row each: city_id, date, parameter, value."""
    return aq.stg_aq_measurements(air_quality, dim_city).where(
        F.col("parameter").isin(*aq.MART_CODES) & F.col("value").isNotNull()).groupBy("city_id", "date", "parameter").agg(
        F.max("value").alias("value"))


def estimate_missing_air_quality(air_quality: DataFrame, dim_city: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """A value for each day that a city lacks between its first and last, from the cities within a radius.

    Neighbours weigh by the inverse square of their distance. Days without any neighbour's value
    get no row, and estimates never serve as values for others.
    """
    values = daily_values(air_quality, dim_city)
    following = F.lead("date").over(Window.partitionBy("city_id", "parameter").orderBy("date"))
    gaps = values.select("city_id", "parameter", "date", following.alias("next")).where("next > date_add(date, 1)").select(
        "city_id", "parameter", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"))
    others = values.select(F.col("city_id").alias("neighbour_id"), "date", "parameter", "value")
    weight = 1 / F.greatest(F.col("km"), F.lit(LEAST_KM)) ** 2
    return gaps.join(cities_within(dim_city, radius_km), "city_id").join(others, ["neighbour_id", "date", "parameter"]).groupBy(
        "city_id", "date", "parameter").agg(
        F.count("*").alias("n_neighbours"), F.min("km").alias("nearest_km"),
        (F.sum(weight * F.col("value").cast("double")) / F.sum(weight)).alias("estimate"))
