"""Cities whose daily temperatures run alike.

Every city is compared with every other, in tiles of two blocks of cities. Within a tile, matrix
products over the dates give two bounds of each pair's mean difference: the absolute sums of its differences by
period from below, their root mean square from above. Only pairs that the bounds cannot rule out are
compared day by day, so the result is exact, and a tile hands on just its best few rows per city.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_SIMILAR, LEAST_DAYS = 5, 30
# Cities per block: a tile of two blocks over ten years takes about 120 MB.
BLOCK_CITIES = 1000
PERIOD_DAYS = 30
MOST_TASKS = 10_000
# Room for rounding in the bounds, in degrees.
SLACK_C = 1e-3
PAIRS = "city_id long, similar_city_id long, n_days long, mean_diff_c double"


def temperature_series(observations: DataFrame) -> DataFrame:
    """One row per city with its dates (as day numbers, ascending) and their mean temperatures."""
    days = F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "avg_temp_c")))
    return observations.where("city_id is not null and avg_temp_c is not null").groupBy("city_id").agg(
        days.alias("series")).select("city_id", F.col("series.day").alias("days"), F.col("series.avg_temp_c").alias("temps"))


def similar_cities(series: DataFrame, n_similar: int = N_SIMILAR, least_days: int = LEAST_DAYS,
                   block_cities: int = BLOCK_CITIES) -> DataFrame:
    """For each city, the others with the smallest mean absolute difference over the dates both have.

    Pairs with fewer than ``least_days`` such dates do not count; of equal differences, the smaller id comes
    first. ``series`` is read twice, once to count the cities, so store it beforehand.
    """
    series = series.where(F.size("days") >= least_days)  # others share too few dates with any city
    blocks = max(1, math.ceil(series.count() / block_cities))
    placed = series.withColumn("block", F.pmod(F.xxhash64("city_id"), F.lit(blocks)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # Tiles are small for the work they cause, so they are spread by number rather than merged by size.
    tasks = min(blocks * (blocks + 1) // 2, MOST_TASKS)
    tiles = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).repartition(
        tasks, "low", "high")

    def best_of_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _best_of_tile(tile, n_similar, least_days)

    best = tiles.groupBy("low", "high").applyInPandas(best_of_tile, PAIRS)
    order = Window.partitionBy("city_id").orderBy("mean_diff_c", "similar_city_id")
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_similar).drop("place")


def _best_of_tile(tile: pd.DataFrame, n_similar: int, least_days: int) -> pd.DataFrame:
    calendar = np.unique(np.concatenate(tile["days"].to_list()))
    temps, known = np.zeros((2, len(tile), len(calendar)))
    for row, (days, values) in enumerate(zip(tile["days"], tile["temps"])):
        at = np.searchsorted(calendar, days)
        temps[row, at], known[row, at] = values, 1
    ids, block = tile["city_id"].to_numpy(), tile["block"].to_numpy()
    low, high = (np.flatnonzero(block == tile[side].iloc[0]) for side in ("low", "high"))
    sides = [(low, high)] if tile["low"].iloc[0] == tile["high"].iloc[0] else [(low, high), (high, low)]
    found = [rows for asking, others in sides if len(asking) and len(others)
             for rows in _nearest(ids, temps, known, asking, others, n_similar, least_days)]
    columns = [name.split()[0] for name in PAIRS.split(", ")]
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))), columns=columns)


def _nearest(ids, temps, known, asking, others, n_similar, least_days):
    """For each asking city, the columns of :data:`PAIRS` for its nearest among the others."""
    t_a, k_a, t_b, k_b = temps[asking], known[asking], temps[others].T, known[others].T
    shared = k_a @ k_b
    usable = (shared >= least_days) & (ids[asking][:, None] != ids[others])
    count = np.maximum(shared, 1)
    squares = t_a ** 2 @ k_b + k_a @ t_b ** 2 - 2 * (t_a @ t_b)
    most = np.where(usable, np.sqrt(np.maximum(squares, 0) / count), np.inf)
    least = np.zeros_like(most)
    for first in range(0, temps.shape[1], PERIOD_DAYS):
        part = slice(first, first + PERIOD_DAYS)
        least += np.abs(t_a[:, part] @ k_b[part] - k_a[:, part] @ t_b[part])
    limit = np.partition(most, n_similar - 1, axis=1)[:, n_similar - 1] if len(others) > n_similar else np.full(len(asking), np.inf)
    open_pairs = usable & (least / count <= limit[:, None] + SLACK_C)
    for row, city in enumerate(asking):
        near = np.flatnonzero(open_pairs[row])
        if not len(near):
            continue
        apart = np.abs(temps[city] - temps[others[near]]) * (known[city] * known[others[near]])
        # A running sum adds in order of date whatever the tile's calendar, so equal series stay tied across tiles.
        means = np.cumsum(apart, axis=1)[:, -1] / shared[row, near]
        best = np.lexsort((ids[others[near]], means))[:n_similar]
        yield (np.full(len(best), ids[city]), ids[others[near[best]]], shared[row, near[best]].astype("int64"), means[best])
