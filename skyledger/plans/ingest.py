"""Load jobs: land weather fetches, upsert daily pollutant means.

Both jobs take the run date and the clock as arguments, fetch through a
transport, write the responses once to staging, check the batch and only
then write. Nothing is collected except failure samples and counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json import is_json_object, is_json_object_allow_nan, weather_times
from skyledger.operators import air_quality as aq
from skyledger.operators import quality
from skyledger.operators.weather import payload_date_bounds
from skyledger.plans.requests import aq_requests, previous_day, weather_requests
from skyledger.sources.fetch import FetchError
from skyledger.sources.warehouse import Warehouse

AQ_KEY = ["city_id", "date", "parameter"]


class LoadRejected(RuntimeError):
    """A batch failed a check; nothing was written."""


@dataclass
class LoadResult:
    """Outcome of an air-quality run: its day, rows loaded, all skipped cities with their status, and whether it wrote."""

    day: dt.date
    n_rows: int
    skipped: DataFrame
    n_skipped: int = 0
    written: bool = False


def refuse(kind: type[Exception], what: str, found: DataFrame) -> None:
    """Raise if any rows were found. The error holds them all as ``failures``; its text shows the first ten."""
    first = [tuple(r) for r in found.orderBy(*found.columns).limit(10).collect()]
    if first:
        error = kind(f"{what}: {found.count()} in all, the first are {first}")
        error.failures = found
        raise error


# -- weather ---------------------------------------------------------------------------

def fetch_weather_strict(warehouse: Warehouse, dim_city: DataFrame, transport) -> DataFrame:
    """Fetch every active city's weather response, staged once.

    Raises :class:`FetchError` naming the cities whose response is missing,
    not 200, or not a well-formed JSON object.
    """
    fetched = warehouse.stage(transport.fetch(weather_requests(dim_city)), "weather-fetch")
    bad = fetched.filter(F.col("status").isNull() | (F.col("status") != 200) | ~is_json_object(F.col("body")))
    refuse(FetchError, "weather fetch failed for (city_id, status)", bad.select("city_id", "status"))
    return fetched.select("city_id", "status", "body")


def weather_batch(fetched: DataFrame, run_date: dt.date, clock: dt.datetime) -> DataFrame:
    """Raw weather rows for fetched bodies: clock, city, date bounds and the body unchanged."""
    times = weather_times(F.col("body"))
    date_from, date_to = payload_date_bounds(times, F.lit(run_date))
    return fetched.select(
        F.lit(clock).cast("timestamp").alias("ingest_ts"), "city_id",
        date_from.alias("date_from"), date_to.alias("date_to"), F.col("body").alias("payload"))


def check_weather_batch(batch: DataFrame, dim_city: DataFrame) -> None:
    """Required columns and city references of a raw weather batch; raises on violation."""
    found = quality.write_violations(batch, "weather_raw", dim_city).select("check", "detail", "n")
    refuse(LoadRejected, "weather batch rejected", found)


def ingest_weather(warehouse: Warehouse, transport, run_date: dt.date, clock: dt.datetime) -> DataFrame:
    """Land one response per active city in raw weather, all or nothing.

    On any failed fetch nothing is appended and the error names the cities;
    a rerun after a success appends the rows again. Returns the appended rows.
    """
    dim_city = warehouse.read("dim_city")
    fetched = fetch_weather_strict(warehouse, dim_city, transport)
    batch = warehouse.stage(weather_batch(fetched, run_date, clock), "weather-batch")
    check_weather_batch(batch, dim_city)
    warehouse.append("weather_raw", batch)
    return batch


def append_raw_weather(warehouse: Warehouse, responses: DataFrame, run_date: dt.date,
                       clock: dt.datetime) -> DataFrame:
    """Append the 200 responses of active cities for a run date, with their date bounds.

    Unlike :func:`ingest_weather`, failed responses are left out. Returns the
    raw table afterwards.
    """
    dim_city = warehouse.read("dim_city")
    active = dim_city.filter(F.col("active")).select("city_id")
    ok = (responses.filter((F.col("run_date") == F.lit(run_date)) & (F.col("status") == 200))
          .join(active, "city_id", "left_semi"))
    batch = warehouse.stage(weather_batch(ok.select("city_id", "status", "body"), run_date, clock), "weather-batch")
    check_weather_batch(batch, dim_city)
    warehouse.append("weather_raw", batch)
    return warehouse.read("weather_raw")


# -- air quality ------------------------------------------------------------------------

def fetch_aq_skip_errors(warehouse: Warehouse, dim_city: DataFrame, transport, day: dt.date) -> DataFrame:
    """Fetch every active city's air quality for ``day``, staged once.

    HTTP error statuses are kept with ``ok`` false and a NULL body, so the
    caller can skip and report them. A missing response (timeout) or a 200
    body that is not well-formed JSON (bare NaN allowed) raises.
    """
    requests = aq_requests(dim_city, day + dt.timedelta(days=1))
    fetched = warehouse.stage(transport.fetch(requests), "aq-fetch")
    fatal = fetched.filter(F.col("status").isNull()
                           | ((F.col("status") == 200) & ~is_json_object_allow_nan(F.col("body"))))
    refuse(FetchError, "air-quality fetch failed for (city_id, status)", fatal.select("city_id", "status"))
    ok = F.col("status") == 200
    return fetched.select(
        "city_id", F.col("date").alias("day"), "status", ok.alias("ok"),
        F.when(ok, F.col("body")).alias("body"))


def check_aq_rows(rows: DataFrame, dim_city: DataFrame | None = None) -> None:
    """Required columns, unique keys and, if cities are given, references to them; raises on violation."""
    found = quality.write_violations(rows, "air_quality", dim_city, tuple(AQ_KEY)).select("check", "detail", "n")
    refuse(LoadRejected, "air-quality rows rejected", found)


def merge_air_quality(stored: DataFrame, batch: DataFrame, clock) -> DataFrame:
    """Stored rows of the batch's dates merged with the batch.

    New keys are inserted with source 'open-meteo'; matched keys take the
    batch value, unit and clock and keep their source; unmatched stored rows
    are unchanged. ``clock`` is a timestamp or a column of the batch.
    """
    clock_col = clock if isinstance(clock, Column) else F.lit(clock).cast("timestamp")
    b = batch.select(*AQ_KEY, F.col("value").alias("b_value"), F.col("unit").alias("b_unit"),
                     clock_col.alias("b_ts"), F.lit(True).alias("in_batch"))
    s = stored.select(*AQ_KEY, F.col("ingest_ts").alias("s_ts"), F.col("value").alias("s_value"),
                      F.col("unit").alias("s_unit"), F.col("source").alias("s_source"),
                      F.lit(True).alias("in_store"))
    merged = s.join(b, AQ_KEY, "full")
    hit = F.coalesce(F.col("in_batch"), F.lit(False))
    return merged.select(
        F.when(hit, F.col("b_ts")).otherwise(F.col("s_ts")).alias("ingest_ts"),
        "city_id", "date", "parameter",
        F.when(hit, F.col("b_value")).otherwise(F.col("s_value")).alias("value"),
        F.when(hit, F.col("b_unit")).otherwise(F.col("s_unit")).alias("unit"),
        F.when(F.col("in_store"), F.col("s_source")).otherwise(F.lit(schemas.DEFAULT_SOURCE)).alias("source"),
    )


def upsert_air_quality(warehouse: Warehouse, batch: DataFrame, clock, dim_city: DataFrame | None = None) -> int:
    """Upsert a daily batch on (city_id, date, parameter), rewriting only touched dates.

    Returns the rows of the batch; an empty one writes nothing. Only the batch is
    checked: a stored row of a city that is gone does not block later loads. Given
    ``dim_city``, a batch row of a city that it lacks rejects the batch.
    """
    staged_batch = warehouse.stage(batch, "aq-batch")
    n_rows = staged_batch.count()
    if not n_rows:
        return 0
    nothing_stored = warehouse.spark.createDataFrame([], schemas.AIR_QUALITY)
    check_aq_rows(merge_air_quality(nothing_stored, staged_batch, clock), dim_city)
    # The distinct dates of one batch are a handful of calendar days; only their folders are listed.
    dates = [r[0] for r in staged_batch.select("date").distinct().collect()]
    stored = warehouse.read_partitions("air_quality", dates)
    # Old files of a date go only once all its new ones are written, so the merge can read them.
    warehouse.overwrite_partitions("air_quality", merge_air_quality(stored, staged_batch, clock))
    return n_rows


def ingest_air_quality(warehouse: Warehouse, transport, run_date: dt.date, clock: dt.datetime) -> LoadResult:
    """Compute yesterday's means per active city and upsert them.

    Cities whose response is an HTTP error are skipped and reported; a
    missing or malformed 200 response fails the run before anything is
    written. A rerun of the same day gives the same values.
    """
    day = previous_day(run_date)
    dim_city = warehouse.read("dim_city")
    fetched = fetch_aq_skip_errors(warehouse, dim_city, transport, day)
    skipped = fetched.filter(~F.col("ok")).select("city_id", "status")
    responses = fetched.filter(F.col("ok")).select("city_id", "day", "status", "body")
    n_rows = upsert_air_quality(warehouse, aq.daily_batch(responses), clock, dim_city)
    return LoadResult(day=day, n_rows=n_rows, skipped=skipped, n_skipped=skipped.count(), written=n_rows > 0)


def aq_batch_for_run(warehouse: Warehouse, transport, run_date: dt.date) -> DataFrame:
    """The batch an air-quality run would upsert (raises when that run would fail)."""
    day = previous_day(run_date)
    fetched = fetch_aq_skip_errors(warehouse, warehouse.read("dim_city"), transport, day)
    return aq.daily_batch(fetched.filter(F.col("ok")).select("city_id", "day", "status", "body"))


def load_summary(batch: DataFrame, day: dt.date) -> DataFrame:
    """Exactly one row: the day and the number of rows loaded for it, zero included."""
    return batch.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(day).alias("date"), "n_rows")
