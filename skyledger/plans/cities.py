"""The city load job: add absent cities with defaults and new ids, idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import cities, quality
from skyledger.plans.ingest import LoadRejected, refuse
from skyledger.sources.warehouse import Warehouse


def load_cities(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append the batch's new cities to the dimension; returns the rows added.

    The whole batch is rejected, leaving the dimension unchanged, when a row
    lacks a required value. Existing cities keep all their values, and a
    rerun adds nothing because every key is then present.
    """
    nulls = quality.null_counts(batch, "city_batch", quality.REQUIRED_COLUMNS["city_batch"])
    refuse(LoadRejected, "city batch rejected, required values missing",
           nulls.filter(F.col("n_null") > 0).select("column_name", "n_null"))
    dim = warehouse.read("dim_city")
    added = warehouse.stage(cities.new_dim_rows(dim, batch), "new-cities")
    merged_keys = dim.select(*cities.NATURAL_KEY).unionByName(added.select(*cities.NATURAL_KEY))
    dupes = quality.duplicate_keys(merged_keys, "dim_city", tuple(cities.NATURAL_KEY))
    refuse(LoadRejected, "city load would repeat natural keys", dupes.select("key_value", "n"))
    warehouse.append("dim_city", added)
    return added
