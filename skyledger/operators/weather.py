"""Weather transforms: from stored payloads to hourly and daily rows.

The hourly unpack is one JSON parse per payload, one ``posexplode`` of the
time array and positional ``get`` on the measure arrays: no join and no
shuffle, so it scales with the raw table. The explode, the lookups and the
label parsing run in generated code; the JSON parse is a built-in
expression evaluated once per payload just below them. Daily rollups are one hash aggregate on (city_id, date) with
map-side partial aggregation, so a busy city does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json import weather_series, weather_times
from skyledger.functions.numbers import mean_as_double
from skyledger.functions.spread import distinct_rows, spread, spread_rows, tasks_for
from skyledger.functions.time import parse_label

HOURLY_COLUMNS = ["city_id", "observed_ts_utc", "observed_date",
                  "temperature_c", "humidity_pct", "precipitation_mm"]
DAILY_MEASURES = ["avg_temp_c", "min_temp_c", "max_temp_c", "avg_humidity_pct", "precipitation_mm"]

_MEASURES = (
    ("temperature_2m", "temperature_c"),
    ("relative_humidity_2m", "humidity_pct"),
    ("precipitation", "precipitation_mm"),
)


def extract_series(raw: DataFrame) -> DataFrame:
    """One row per raw row with the four modelled arrays of ``payload.hourly``."""
    parsed = raw.select("ingest_ts", "city_id", weather_series(F.col("payload")).alias("j"))
    return parsed.select(
        "ingest_ts", "city_id",
        F.col("j.hourly.time").alias("time"),
        F.col("j.hourly.temperature_2m").alias("temperature_2m"),
        F.col("j.hourly.relative_humidity_2m").alias("relative_humidity_2m"),
        F.col("j.hourly.precipitation").alias("precipitation"),
    )


def unnest_time(raw: DataFrame) -> DataFrame:
    """Every element of each payload's time array with its 1-based position.

    A missing, null or empty time array gives no rows; null labels are kept.
    """
    series = extract_series(raw)
    return series.select(
        "ingest_ts", "city_id",
        F.posexplode("time").alias("pos", "ts_text"),
    ).select("ingest_ts", "city_id", (F.col("pos") + 1).cast("int").alias("position"), "ts_text")


def _aligned(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Measures lined up with the time array by 0-based position ``pos``."""
    series = raw.select(*keep, weather_series(F.col("payload")).alias("j")).select(
        *keep, F.col("j.hourly").alias("h"))
    exploded = series.select(*keep, "h", F.posexplode("h.time").alias("pos", "ts_text"))
    return exploded.select(
        *keep, "pos", "ts_text",
        *[F.get(F.col(f"h.{field}"), F.col("pos")).alias(name) for field, name in _MEASURES],
    )


def align_parallel_arrays(raw: DataFrame) -> DataFrame:
    """Measure arrays lined up with the time array; short or missing arrays give NULL.

    Elements past the end of ``time`` never appear, null labels are kept.
    """
    aligned = _aligned(raw, ["ingest_ts", "city_id"])
    return aligned.select(
        "ingest_ts", "city_id", (F.col("pos") + 1).cast("int").alias("position"), "ts_text",
        "temperature_c", "humidity_pct", "precipitation_mm")


def drop_missing_times(raw: DataFrame) -> DataFrame:
    """Aligned rows whose label is present; other rows keep their positions."""
    return align_parallel_arrays(raw).filter(F.col("ts_text").isNotNull())


def _hourly_from_aligned(aligned: DataFrame, keep: list[str]) -> DataFrame:
    observed = parse_label(F.col("ts_text"))
    return aligned.filter(F.col("ts_text").isNotNull()).select(
        *keep,
        observed.alias("observed_ts_utc"),
        observed.cast("date").alias("observed_date"),
        "temperature_c", "humidity_pct", "precipitation_mm",
    )


def stg_weather_hourly(raw: DataFrame) -> DataFrame:
    """One row per stored payload and non-null hourly label.

    ``observed_ts_utc`` is the label read as a zoneless timestamp without a
    shift: the city's local wall clock, whatever the name says. Nothing is
    deduplicated: reruns, repeated rows and overlapping fetches all count.
    """
    aligned = _aligned(raw, ["city_id"])
    return _hourly_from_aligned(aligned, ["city_id"]).select(*HOURLY_COLUMNS)


def hourly_with_raw_id(tagged: DataFrame) -> DataFrame:
    """Hourly rows of raw rows that carry a ``raw_id`` column, keeping it."""
    keep = ["city_id", "raw_id"]
    return _hourly_from_aligned(_aligned(tagged, keep), keep)


def tagged_payloads(raw: DataFrame) -> DataFrame:
    """Payloads with a 64-bit fingerprint ``raw_id`` of their whole raw row, dealt out evenly before they are parsed.

    An hour takes far more memory in an aggregate than in a stored file, and a file may be one large
    row group, which a single task reads. Aggregates over hours therefore start from even shares.
    """
    raw_id = F.xxhash64("ingest_ts", "city_id", "date_from", "date_to", "payload")
    return spread_rows(raw.select("city_id", "ingest_ts", raw_id.alias("raw_id"), "payload"))


def distinct_hourly(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hourly rows with their load time, counting identical raw rows once.

    A label repeated inside one payload keeps both rows. Copies are dropped as whole
    raw rows before they are parsed, since their hours would take far more memory.
    """
    payloads = distinct_rows(raw, tasks or tasks_for(raw))
    keep = ["city_id", "ingest_ts"]
    return _hourly_from_aligned(_aligned(payloads, keep), keep)


def stg_weather_hourly_latest(raw: DataFrame) -> DataFrame:
    """Hourly rows keeping, per city and label, only the latest loaded payloads.

    For each (city_id, observed_ts_utc) the raw rows with the greatest
    ingest_ts among those carrying the label win (NULL ranks lowest; if all
    are NULL all win). Identical raw rows count once, while a label repeated
    inside one payload keeps both rows.

    Plan: distinct payloads are parsed once and their hours shuffled once, by
    city and date, to a number of tasks that grows with the payloads. The latest
    ingest_ts is then a window maximum per (city, label), whose size is the
    number of fetches delivering that hour. Daily rollups need no further shuffle.
    """
    tasks = tasks_for(raw)
    per_label = Window.partitionBy("city_id", "observed_date", "observed_ts_utc")
    hours = spread(distinct_hourly(raw, tasks), "city_id", "observed_date", tasks=tasks)
    latest = (hours.withColumn("latest_ts", F.max("ingest_ts").over(per_label))
              .filter(F.col("ingest_ts").eqNullSafe(F.col("latest_ts"))))
    return latest.select(*HOURLY_COLUMNS)


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """One row per (city_id, observed_date) with the five daily measures.

    Means are ``double(exact sum) / count`` over non-null values; the
    precipitation total is the exact sum, NULL when every value is NULL.
    """
    return hourly.groupBy("city_id", F.col("observed_date").alias("date")).agg(
        mean_as_double(F.sum("temperature_c"), F.count("temperature_c")).alias("avg_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        mean_as_double(F.sum("humidity_pct"), F.count("humidity_pct")).alias("avg_humidity_pct"),
        F.sum("precipitation_mm").cast(schemas.MEASURE_SUM).alias("precipitation_mm"),
    )


def stg_weather_observations(raw: DataFrame) -> DataFrame:
    """Daily weather per city and local date over every delivered hour."""
    return daily_rollup(stg_weather_hourly(raw))


def weather_observations_latest(raw: DataFrame) -> DataFrame:
    """Daily weather per city and local date over the latest payloads only."""
    return daily_rollup(stg_weather_hourly_latest(raw))


def fct_weather_daily(raw: DataFrame) -> DataFrame:
    """The daily fact rows: the observations with the total named ``total_precip_mm``."""
    return stg_weather_observations(raw).withColumnRenamed("precipitation_mm", "total_precip_mm")


def daily_means(raw: DataFrame) -> DataFrame:
    hourly = stg_weather_hourly(raw)
    return hourly.groupBy("city_id", F.col("observed_date").alias("date")).agg(
        mean_as_double(F.sum("temperature_c"), F.count("temperature_c")).alias("avg_temp_c"),
        mean_as_double(F.sum("humidity_pct"), F.count("humidity_pct")).alias("avg_humidity_pct"),
    )


def daily_extremes(raw: DataFrame) -> DataFrame:
    hourly = stg_weather_hourly(raw)
    return hourly.groupBy("city_id", F.col("observed_date").alias("date")).agg(
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
    )


def daily_extremes_latest(raw: DataFrame) -> DataFrame:
    """Lowest and highest temperature over the latest payloads only, so superseded forecasts don't count."""
    return weather_observations_latest(raw).select("city_id", "date", "min_temp_c", "max_temp_c")


def daily_precipitation(raw: DataFrame) -> DataFrame:
    hourly = stg_weather_hourly(raw)
    return hourly.groupBy("city_id", F.col("observed_date").alias("date")).agg(
        F.sum("precipitation_mm").cast(schemas.MEASURE_SUM).alias("total"))


def parse_observed_time(raw: DataFrame) -> DataFrame:
    """Each distinct non-null label with its zoneless timestamp and date.

    Labels are deduplicated with a partial hash aggregate before they are
    parsed, so each distinct text is parsed once; bad text raises.
    """
    labels = unnest_time(raw).filter(F.col("ts_text").isNotNull()).select("ts_text").distinct()
    observed = parse_label(F.col("ts_text"))
    return labels.select("ts_text", observed.alias("observed_ts"), observed.cast("date").alias("observed_date"))


def payload_date_bounds(times, fallback):
    """First ten characters of the smallest and largest non-null label, else ``fallback``.

    ``array_min``/``array_max`` skip nulls and compare text, so label order
    inside the array does not matter.
    """
    low = F.to_date(F.substring(F.array_min(times), 1, 10))
    high = F.to_date(F.substring(F.array_max(times), 1, 10))
    return F.coalesce(low, fallback), F.coalesce(high, fallback)


def response_date_bounds(responses: DataFrame) -> DataFrame:
    """Date bounds of each 200 weather response, or its run date when it has no labels."""
    ok = responses.filter(F.col("status") == 200)
    times = weather_times(F.col("body"))
    date_from, date_to = payload_date_bounds(times, F.col("run_date"))
    return ok.select("city_id", "run_date", date_from.alias("date_from"), date_to.alias("date_to"))


def overlap_hours_report(raw: DataFrame) -> DataFrame:
    """City days where some hour label arrives on more than one hourly row.

    n_payloads counts distinct raw rows (identical raw rows once), measured
    by a 64-bit fingerprint of the whole raw row within one city and day. A
    day has a repeated label exactly when it has more rows than distinct
    labels, so one pass suffices. Copies and repeated labels collapse in
    map-side partial aggregation before anything is counted per day.
    """
    keep = ["city_id", "raw_id"]
    hourly = _hourly_from_aligned(_aligned(tagged_payloads(raw), keep), keep)
    per_day = hourly.groupBy("city_id", F.col("observed_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("observed_ts_utc").alias("n_labels"),
        F.count_distinct("raw_id").alias("n_payloads"),
    )
    return per_day.filter(F.col("n_rows") > F.col("n_labels"))
