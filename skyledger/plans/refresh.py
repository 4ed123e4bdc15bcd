"""The daily refresh and the snapshot-drift report."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import weather
from skyledger.plans import ingest, models
from skyledger.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass
class RefreshResult:
    mart: DataFrame
    outcomes: dict = field(default_factory=dict)


def daily_refresh(warehouse: Warehouse, weather_transport, aq_transport,
                  run_date: dt.date, clock: dt.datetime) -> RefreshResult:
    """Weather load, air-quality load, model build and tests for one run date.

    The two loads run independently: a failure of one is reported and does
    not stop the other. The models are built after both, then tested.
    """
    outcomes = {}
    try:
        ingest.ingest_weather(warehouse, weather_transport, run_date, clock)
        outcomes["ingest_weather"] = "ok"
    except Exception as err:  # whatever stops one load must not stop the other
        outcomes["ingest_weather"] = f"failed: {err}"
    try:
        result = ingest.ingest_air_quality(warehouse, aq_transport, run_date, clock)
        outcomes["ingest_air_quality"] = f"ok: {result.n_rows} rows for {result.day}, skipped {result.n_skipped} cities"
    except Exception as err:  # whatever stops one load must not stop the other
        outcomes["ingest_air_quality"] = f"failed: {err}"
    build = models.build_models(warehouse)
    outcomes["build_models"] = "ok"
    try:
        models.run_model_tests(build.models)
        outcomes["model_tests"] = "ok"
    except models.AssertionsFailed as err:
        outcomes["model_tests"] = f"failed: {err}"
    warehouse.drop_staged()  # the published view reads the base tables
    return RefreshResult(mart=warehouse.spark.table(build.views["mart_city_daily_stats"]), outcomes=outcomes)


def snapshot_drift(table: DataFrame, view: DataFrame) -> DataFrame:
    """(city_id, date) pairs present on one side only, or with any measure different.

    NULLs compare equal. One full outer join on the daily key.
    """
    measures = ["avg_temp_c", "min_temp_c", "max_temp_c", "avg_humidity_pct"]
    t = table.select("city_id", "date", *[F.col(m).alias(f"t_{m}") for m in measures],
                     F.col("total_precip_mm").alias("t_precip"), F.lit(True).alias("in_table"))
    v = view.select("city_id", "date", *[F.col(m).alias(f"v_{m}") for m in measures],
                    F.col("precipitation_mm").alias("v_precip"), F.lit(True).alias("in_view"))
    joined = t.join(v, ["city_id", "date"], "full")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"t_{m}").eqNullSafe(F.col(f"v_{m}"))
    same = same & F.col("t_precip").eqNullSafe(F.col("v_precip"))
    in_table = F.coalesce(F.col("in_table"), F.lit(False))
    in_view = F.coalesce(F.col("in_view"), F.lit(False))
    return (joined.filter(~(in_table & in_view) | ~same)
            .select("city_id", "date", in_table.alias("in_table"), in_view.alias("in_view")))


def fct_snapshot_drift(warehouse: Warehouse, weather_transport, run_date: dt.date, clock: dt.datetime) -> DataFrame:
    """Stored fact table built before a weather load against the live daily view after it."""
    stored = models.publish_table(warehouse, warehouse.read("weather_raw"))
    try:
        ingest.ingest_weather(warehouse, weather_transport, run_date, clock)
    except Exception as err:  # the table then still stands against the rows before the load
        _log.warning("weather load failed: %s", err)
    warehouse.drop_staged()
    live = weather.stg_weather_observations(warehouse.read("weather_raw"))
    return snapshot_drift(stored, live)
