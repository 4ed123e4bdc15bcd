"""Entry points: every job and report as a function of (spark, folder).

``folder`` holds the stored tables as ``<table>.parquet``. Read-only
reports read them directly. Jobs that write use a fresh warehouse under the
session's shared folder (the checkpoint folder, else the warehouse folder)
over the given tables: it reads the large ones in place and stores only what
the job adds or replaces. The response tables stand in for the remote
services.

Run-dependent jobs take the run date ``R`` from the data: the latest
``run_date`` of the weather responses. The clock ``T`` is ``R`` at 06:00
UTC, the time a daily run is scheduled.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.spread import tasks_for
from skyledger.operators import air_quality as aq
from skyledger.operators import (
    cities, climate, forecasts, marts, neighbours, outlook, quality, reports, similar, timezones, weather)
from skyledger.plans import city_days, ingest, merge_cities, models, refresh, requests, update_cities as city_updates
from skyledger.session import new_run_folder, use_utc
from skyledger.sources.fetch import FetchError, ResponseTableTransport
from skyledger.sources.tables import Tables, read_table, scan_sources as _scan_sources, table_path
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.air_quality import start_upsert_stream
from skyledger.streaming.weather import start_hourly_stream

RUN_HOUR = 6
# The first day whose weather is still to be fetched.
FIRST_RUN = dt.date(2025, 12, 28)
# From when on changed city details hold.
DETAILS_FROM = dt.date(2025, 12, 1)
# The first day whose pollutants are forecast; earlier days are learned from.
FORECASTS_FROM = dt.date(2025, 12, 1)

_log = logging.getLogger(__name__)


def _tables(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return Tables(spark, folder)


def latest_run_date(spark: SparkSession, folder: str) -> dt.date:
    """The newest run date with weather responses (one aggregate value)."""
    return read_table(spark, folder, "weather_response").agg(F.max("run_date")).first()[0]


def run_clock(run_date: dt.date) -> dt.datetime:
    """The run's clock as a UTC-aware instant (a naive value would be read in the local zone)."""
    return dt.datetime(run_date.year, run_date.month, run_date.day, RUN_HOUR, 0, 0, tzinfo=dt.timezone.utc)


def weather_transport(spark: SparkSession, folder: str) -> ResponseTableTransport:
    """Weather responses for (city, run date), keyed like the requests."""
    return _RunDateTransport(read_table(spark, folder, "weather_response"))


class _RunDateTransport(ResponseTableTransport):
    """Weather requests carry no date; the run date picks the responses."""

    def __init__(self, responses: DataFrame):
        super().__init__(responses, {"city_id": "city_id"})
        self.all_responses = responses

    def for_run(self, run_date: dt.date) -> ResponseTableTransport:
        return ResponseTableTransport(self.all_responses.filter(F.col("run_date") == F.lit(run_date)),
                                      {"city_id": "city_id"})


def aq_transport(spark: SparkSession, folder: str) -> ResponseTableTransport:
    """Air-quality responses for (city, day), keyed like the requests."""
    return ResponseTableTransport(read_table(spark, folder, "aq_response"), {"city_id": "city_id", "date": "day"})


def _warehouse(spark: SparkSession, folder: str, name: str, tables=("dim_city",), in_place=()) -> Warehouse:
    """A fresh warehouse with copies of some tables, and others read in place."""
    use_utc(spark)
    wh = Warehouse(spark, new_run_folder(spark, name))
    wh.import_tables(folder, tables)
    wh.attach_tables(folder, in_place)
    wh.init_tables()
    return wh


# -- reads -------------------------------------------------------------------------

def scan_sources(spark, folder):
    use_utc(spark)
    return _scan_sources(spark, folder)


def active_cities(spark, folder):
    return cities.active_cities(_tables(spark, folder).dim_city)


def format_coordinates(spark, folder):
    return requests.format_coordinates(_tables(spark, folder).dim_city)


def weather_requests(spark, folder):
    return requests.weather_requests(_tables(spark, folder).dim_city)


def aq_requests(spark, folder):
    return requests.aq_requests(_tables(spark, folder).dim_city, latest_run_date(spark, folder))


# -- weather -----------------------------------------------------------------------

def json_extract_series(spark, folder):
    return weather.extract_series(_tables(spark, folder).weather_raw)


def unnest_with_ordinality(spark, folder):
    return weather.unnest_time(_tables(spark, folder).weather_raw)


def align_parallel_arrays(spark, folder):
    return weather.align_parallel_arrays(_tables(spark, folder).weather_raw)


def drop_missing_times(spark, folder):
    return weather.drop_missing_times(_tables(spark, folder).weather_raw)


def parse_observed_time(spark, folder):
    return weather.parse_observed_time(_tables(spark, folder).weather_raw)


def stg_weather_hourly(spark, folder):
    return weather.stg_weather_hourly(_tables(spark, folder).weather_raw)


def stg_weather_hourly_latest(spark, folder):
    return weather.stg_weather_hourly_latest(_tables(spark, folder).weather_raw)


def stg_weather_observations(spark, folder):
    return weather.stg_weather_observations(_tables(spark, folder).weather_raw)


def weather_observations_latest(spark, folder):
    return weather.weather_observations_latest(_tables(spark, folder).weather_raw)


def fct_weather_daily(spark, folder):
    """The daily fact table, stored in the marts layer and read back."""
    wh = Warehouse(spark, new_run_folder(spark, "fct-weather"))
    return models.publish_table(wh, _tables(spark, folder).weather_raw)


def daily_means(spark, folder):
    return weather.daily_means(_tables(spark, folder).weather_raw)


def daily_extremes(spark, folder):
    return weather.daily_extremes(_tables(spark, folder).weather_raw)


def daily_extremes_latest(spark, folder):
    return weather.daily_extremes_latest(_tables(spark, folder).weather_raw)


def daily_precipitation(spark, folder):
    return weather.daily_precipitation(_tables(spark, folder).weather_raw)


def overlap_hours_report(spark, folder):
    return weather.overlap_hours_report(_tables(spark, folder).weather_raw)


def payload_date_bounds(spark, folder):
    return weather.response_date_bounds(_tables(spark, folder).weather_response)


def json_validate_payload(spark, folder):
    from skyledger.functions.json import hourly_is_object, is_json_object

    responses = _tables(spark, folder).weather_response
    valid = is_json_object(F.col("body"))
    return responses.select("city_id", "run_date", valid.alias("valid"),
                            (valid & hourly_is_object(F.col("body"))).alias("has_hourly"))


# -- cities and zones ----------------------------------------------------------------

def join_weather_city(spark, folder):
    t = _tables(spark, folder)
    return timezones.join_weather_city(t.weather_raw, t.dim_city)


def core_weather_hourly(spark, folder):
    t = _tables(spark, folder)
    return timezones.core_weather_hourly(t.weather_raw, t.dim_city)


def wall_clock_to_instant(spark, folder):
    t = _tables(spark, folder)
    return timezones.wall_clock_instants(t.weather_raw, t.dim_city)


def clock_change_hours(spark, folder):
    t = _tables(spark, folder)
    return timezones.clock_change_hours(t.weather_raw, t.dim_city)


def apply_defaults(spark, folder):
    return cities.apply_defaults(_tables(spark, folder).city_batch)


def insert_cities_if_absent(spark, folder):
    t = _tables(spark, folder)
    return cities.insert_cities_if_absent(t.dim_city, t.city_batch)


def assign_city_ids(spark, folder):
    t = _tables(spark, folder)
    new = cities.insert_cities_if_absent(t.dim_city, t.city_batch)
    return cities.assign_city_ids(t.dim_city, new).select("seq", "city_id", "city_name", "country")


# -- air quality ---------------------------------------------------------------------

def json_series_or_empty(spark, folder):
    return aq.json_series_or_empty(_tables(spark, folder).aq_response)


def unpivot_pollutants(spark, folder):
    return aq.unpivot_pollutants(_tables(spark, folder).aq_response)


def drop_invalid_readings(spark, folder):
    return aq.drop_invalid_readings(_tables(spark, folder).aq_response)


def series_mean(spark, folder):
    return aq.series_mean(_tables(spark, folder).aq_response)


def round_reading(spark, folder):
    return aq.round_reading(_tables(spark, folder).aq_response)


def drop_empty_means(spark, folder):
    return aq.daily_batch(_tables(spark, folder).aq_response)


def lower_parameter(spark, folder):
    return aq.lower_parameter(_tables(spark, folder).air_quality)


def join_aq_city(spark, folder):
    t = _tables(spark, folder)
    return aq.join_aq_city(t.air_quality, t.dim_city)


def stg_aq_measurements(spark, folder):
    t = _tables(spark, folder)
    return aq.stg_aq_measurements(t.air_quality, t.dim_city)


def pivot_pollutants(spark, folder):
    t = _tables(spark, folder)
    return aq.pivot_pollutants(aq.stg_aq_measurements(t.air_quality, t.dim_city))


def case_collision_report(spark, folder):
    t = _tables(spark, folder)
    return aq.case_collision_report(t.air_quality, t.dim_city)


# -- marts -------------------------------------------------------------------------

def full_join_city_day(spark, folder):
    t = _tables(spark, folder)
    return marts.full_join_city_day(t.weather_raw, t.air_quality, t.dim_city)


def mart_city_daily_stats(spark, folder):
    t = _tables(spark, folder)
    return marts.mart_city_daily_stats(t.weather_raw, t.air_quality, t.dim_city)


def export_daily_mart(spark, folder):
    """The daily mart written to a folder that outlives the session, read back."""
    return models.export_daily_mart(mart_city_daily_stats(spark, folder), new_run_folder(spark, "daily-mart"))


def monthly_city_report(spark, folder):
    """The monthly report, published in the marts layer and read through its view."""
    t = _tables(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "monthly-report"))
    return spark.table(wh.publish_view("marts", "monthly_city_report", reports.monthly_city_report(
        t.weather_raw, t.air_quality, t.dim_city)))


def pollution_episodes(spark, folder):
    t = _tables(spark, folder)
    return reports.pollution_episodes(t.weather_raw, t.air_quality, t.dim_city)


def forecast_accuracy(spark, folder):
    t = _tables(spark, folder)
    return reports.forecast_accuracy(t.weather_raw, t.dim_city)


def estimate_missing_air_quality(spark, folder):
    t = _tables(spark, folder)
    return neighbours.estimate_missing_air_quality(t.air_quality, t.dim_city)


def air_quality_with_forecast(spark, folder):
    t = _tables(spark, folder)
    return forecasts.air_quality_with_forecast(t.air_quality, t.weather_raw, t.dim_city)


def unusual_days(spark, folder):
    """Days on which a city's temperature or pollution was far from what is usual at that time of year."""
    t = _tables(spark, folder)
    warmth = weather.weather_observations_latest(t.weather_raw).where("avg_temp_c is not null").select(
        "city_id", "date", F.lit("avg_temp_c").alias("measure"), F.col("avg_temp_c").alias("value"))
    air = neighbours.daily_values(t.air_quality, t.dim_city).select(
        "city_id", "date", F.col("parameter").alias("measure"), F.col("value").cast("double").alias("value"))
    return climate.unusual_days(warmth.unionByName(air))


def continuous_hourly_weather(spark, folder):
    t = _tables(spark, folder)
    hours = timezones.with_instants(weather.stg_weather_hourly_latest(t.weather_raw), t.dim_city,
                                    timezones.offsets_for_join(t.weather_raw, t.dim_city))
    return climate.continuous_hours(hours, tasks=tasks_for(t.weather_raw))


def _stored(spark, df, name):
    """A result written to a fresh shared folder and read back, for work that reads it several times."""
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def similar_cities(spark, folder):
    """For each city, the five others whose daily temperatures were most like its own."""
    days = weather.weather_observations_latest(_tables(spark, folder).weather_raw)
    return similar.similar_cities(_stored(spark, similar.temperature_series(days), "temperature-series"))


def _pollutant_forecasts(spark, folder):
    t = _tables(spark, folder)
    known = _stored(spark, outlook.known_the_day_before(t.air_quality, t.weather_raw, t.dim_city), "forecast-inputs")
    return outlook.forecast_air_quality(known, FORECASTS_FROM)


def forecast_air_quality(spark, folder):
    """The next day's pollutants for every active city, and such forecasts for recent days; logs their errors."""
    forecasts_made = _pollutant_forecasts(spark, folder)
    for row in outlook.forecast_errors(forecasts_made).collect():  # one row per pollutant
        _log.info("%s: mean error %.3f, repeating the latest value %.3f, over %d values",
                  row.parameter, row.forecast_error, row.repeated_error, row.n_values)
    return forecasts_made.drop("latest")


def air_quality_forecast_errors(spark, folder):
    """How far the pollutant forecasts of recent days were off, beside repeating the latest value."""
    return outlook.forecast_errors(_pollutant_forecasts(spark, folder))


# -- coverage ------------------------------------------------------------------------

def hourly_completeness(spark, folder):
    from skyledger.operators import coverage

    t = _tables(spark, folder)
    return coverage.hourly_completeness(t.weather_raw, t.dim_city)


def forecast_revision(spark, folder):
    from skyledger.operators import coverage

    return coverage.forecast_revision(_tables(spark, folder).weather_raw)


def coverage_gaps(spark, folder):
    from skyledger.operators import coverage

    t = _tables(spark, folder)
    return coverage.coverage_gaps(t.weather_raw, t.air_quality, t.dim_city)


# -- checks ------------------------------------------------------------------------

def check_required_columns(spark, folder):
    t = _tables(spark, folder)
    return quality.check_required_columns({"dim_city": t.dim_city, "weather_raw": t.weather_raw,
                                           "air_quality": t.air_quality, "city_batch": t.city_batch})


def check_unique_keys(spark, folder):
    t = _tables(spark, folder)
    return quality.check_unique_keys({"dim_city": t.dim_city, "air_quality": t.air_quality,
                                      "city_batch": t.city_batch})


def check_city_references(spark, folder):
    t = _tables(spark, folder)
    return quality.check_city_references(
        {"weather_raw": t.weather_raw, "air_quality": t.air_quality,
         "weather_response": t.weather_response, "aq_response": t.aq_response}, t.dim_city)


def model_not_null_report(spark, folder):
    """The not-null assertions over the models of a finished build."""
    wh = _warehouse(spark, folder, "not-null-report", in_place=("weather_raw", "air_quality"))
    return models.model_not_null_report(models.build_models(wh).models)


# -- fetches -----------------------------------------------------------------------

def fetch_json_strict(spark, folder):
    """Every active city's weather response for the run date; no rows if the fetch fails."""
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "fetch-weather")
    transport = weather_transport(spark, folder).for_run(run_date)
    try:
        return ingest.fetch_weather_strict(wh, wh.read("dim_city"), transport)
    except FetchError:
        return spark.createDataFrame([], "city_id bigint, status int, body string")


def fetch_json_skip_errors(spark, folder):
    """Every active city's air-quality response for the day before the run date."""
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "fetch-aq")
    try:
        return ingest.fetch_aq_skip_errors(wh, wh.read("dim_city"), aq_transport(spark, folder),
                                           requests.previous_day(run_date))
    except FetchError:
        return spark.createDataFrame([], "city_id bigint, day date, status int, ok boolean, body string")


# -- loads -------------------------------------------------------------------------

def ingest_weather(spark, folder):
    """The rows one weather run appends (raises when the run fails)."""
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "ingest-weather", in_place=("weather_raw",))
    return ingest.ingest_weather(wh, weather_transport(spark, folder).for_run(run_date), run_date,
                                 run_clock(run_date))


def append_raw_weather(spark, folder):
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "append-weather", in_place=("weather_raw",))
    return ingest.append_raw_weather(wh, read_table(spark, folder, "weather_response"), run_date,
                                     run_clock(run_date))


def upsert_air_quality(spark, folder):
    """air_quality after upserting every day's 200 responses as one batch."""
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "upsert-aq", in_place=("air_quality",))
    batch = aq.daily_batch(read_table(spark, folder, "aq_response"))
    ingest.upsert_air_quality(wh, batch, run_clock(run_date))
    return wh.read("air_quality")


def ingest_air_quality(spark, folder):
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "ingest-aq", in_place=("air_quality",))
    ingest.ingest_air_quality(wh, aq_transport(spark, folder), run_date, run_clock(run_date))
    return wh.read("air_quality")


def load_summary(spark, folder):
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "load-summary")
    batch = ingest.aq_batch_for_run(wh, aq_transport(spark, folder), run_date)
    return ingest.load_summary(batch, requests.previous_day(run_date))


def seed_cities(spark, folder):
    """dim_city after loading the city batch (the load is rejected on missing required values)."""
    from skyledger.plans.cities import load_cities

    wh = _warehouse(spark, folder, "seed-cities")
    try:
        load_cities(wh, read_table(spark, folder, "city_batch"))
    except ingest.LoadRejected:
        pass
    return wh.read("dim_city")


def merge_duplicate_cities(spark, folder):
    """The cities left after merging those stored twice, with their stored rows."""
    wh = _warehouse(spark, folder, "merge-cities", in_place=("weather_raw", "air_quality"))
    return merge_cities.merge_duplicate_cities(wh)


def update_cities(spark, folder):
    """All versions of all cities after taking over changed details, with the daily facts that each covers."""
    wh = _warehouse(spark, folder, "update-cities", in_place=("weather_raw",))
    history = city_updates.update_cities(wh, read_table(spark, folder, "city_batch"), DETAILS_FROM)
    return city_updates.with_weather_days(history, weather.fct_weather_daily(wh.read("weather_raw")))


# -- models ------------------------------------------------------------------------

def publish_table(spark, folder):
    wh = _warehouse(spark, folder, "publish-table")
    return models.publish_table(wh, read_table(spark, folder, "weather_raw"))


def publish_view(spark, folder):
    """Publish the core hourly model in the staging layer and read it through the view."""
    t = _tables(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "publish-view"))
    name = wh.publish_view("staging", "core_weather_hourly", timezones.core_weather_hourly(t.weather_raw, t.dim_city))
    return spark.table(name)


def build_models(spark, folder):
    """Build and publish the six models, then run their tests; returns one row per model.

    A failed assertion is logged as the job's failure; the models stay
    published and the build summary is still returned.
    """
    wh = _warehouse(spark, folder, "build-models", in_place=("weather_raw", "air_quality"))
    build = models.build_models(wh)
    try:
        models.run_model_tests(build.models)
    except models.AssertionsFailed as err:
        _log.warning("model tests failed after build: %s", err)
    wh.drop_staged()
    return build.summary


def daily_refresh(spark, folder):
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "daily-refresh", in_place=("weather_raw", "air_quality"))
    result = refresh.daily_refresh(wh, weather_transport(spark, folder).for_run(run_date),
                                   aq_transport(spark, folder), run_date, run_clock(run_date))
    for step, outcome in result.outcomes.items():
        _log.info("%s: %s", step, outcome)
    return result.mart


def fct_snapshot_drift(spark, folder):
    run_date = latest_run_date(spark, folder)
    wh = _warehouse(spark, folder, "snapshot-drift", in_place=("weather_raw",))
    return refresh.fct_snapshot_drift(wh, weather_transport(spark, folder).for_run(run_date), run_date,
                                      run_clock(run_date))


def refresh_daily_facts(spark, folder):
    """The stored daily facts after one more weather load, only the city days it carries computed again."""
    wh = _warehouse(spark, folder, "refresh-facts", in_place=("weather_raw",))
    city_days.refresh(wh, city_days.FACTS)
    try:
        ingest.ingest_weather(wh, weather_transport(spark, folder).for_run(FIRST_RUN), FIRST_RUN, run_clock(FIRST_RUN))
    except (FetchError, ingest.LoadRejected) as err:  # nothing was appended
        _log.warning("weather load failed: %s", err)
    return city_days.refresh(wh, city_days.FACTS)


def climate_percentiles(spark, folder):
    """Usual hourly temperatures per month, merged from the stored summaries of each city day."""
    wh = _warehouse(spark, folder, "climate", in_place=("weather_raw",))
    return climate.climate_percentiles(city_days.refresh(wh, city_days.TEMPERATURES), wh.read("dim_city"))


# -- streams -----------------------------------------------------------------------

def _stream_source(spark, folder, name):
    """Folder and file name filter of a stored table, which may be one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(folder, name), None
    return folder, f"{name}.parquet"


def stream_weather_hourly(spark, folder):
    """Stream the stored raw weather file through the hourly unpack into a sink and read it back."""
    use_utc(spark)
    run = new_run_folder(spark, "stream-weather")
    source, file_glob = _stream_source(spark, folder, "weather_raw")
    query = start_hourly_stream(spark, source, f"{run}/hourly", f"{run}/checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return spark.read.schema(weather.stg_weather_hourly(read_table(spark, folder, "weather_raw")).schema) \
        .parquet(f"{run}/hourly")


def stream_air_quality_upserts(spark, folder):
    """Stream the air-quality responses into upserts of air_quality and return the table."""
    wh = _warehouse(spark, folder, "stream-aq", in_place=("air_quality",))
    source, file_glob = _stream_source(spark, folder, "aq_response")
    query = start_upsert_stream(spark, wh, source, f"{wh.root}/checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return wh.read("air_quality")




def stream_weather_warnings(spark, folder):
    """Standing warnings of heat, frost and heavy rain, kept by a stream over the raw weather."""
    wh = _warehouse(spark, folder, "stream-warnings", in_place=("weather_raw",))
    source, file_glob = _stream_source(spark, folder, "weather_raw")
    return city_days.standing_warnings(city_days.refresh(wh, city_days.WARNINGS, source, file_glob))
