"""The next day's pollutants, forecast from what was known the day before.

A linear model per pollutant weighs a city's latest value, its recent and long-run means and the weather last
seen there. It is learned from the days before a start date by sums of products, one row per pollutant,
so a single aggregate over all days is all that the fit needs.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import air_quality as aq
from skyledger.operators import cities, neighbours, weather

RECENT_DAYS = 30
# With fewer days to learn from, a pollutant's forecast is the city's long-run mean.
LEAST_ROWS = 100
INPUTS = ("one", "latest", "recent", "usual", "weather_known", "temperature_c", "rain_mm")


def weather_seen(raw_weather: DataFrame) -> DataFrame:
    """Mean hourly temperature and rain of each city's payloads by the first date on which all of it is past.

    That is the day after both the payload's last date and its load.
    """
    past = F.date_add(F.greatest("date_to", F.to_date("ingest_ts")), 1)
    return weather.hourly_with_raw_id(raw_weather.withColumn("raw_id", past)).groupBy(
        "city_id", F.col("raw_id").alias("date")).agg(
        F.struct(F.coalesce(F.avg("temperature_c").cast("double"), F.lit(0.0)).alias("temperature_c"),
                 F.coalesce(F.avg("precipitation_mm").cast("double"), F.lit(0.0)).alias("rain_mm")).alias("seen"))


def known_the_day_before(air_quality: DataFrame, raw_weather: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Each daily value, and the day after the last for active cities, with the model's inputs from earlier dates only.

    All windows share one shuffle by city. A city has at most one row per date and pollutant.
    """
    values = neighbours.daily_values(air_quality, dim_city)
    last_day = air_quality.agg(F.max("date")).first()[0]
    if last_day is not None:
        ahead = cities.active_cities(dim_city).select(
            "city_id", F.lit(last_day + dt.timedelta(1)).alias("date"),
            F.explode(F.array(*[F.lit(code) for code in aq.MART_CODES])).alias("parameter"))
        values = values.unionByName(ahead, allowMissingColumns=True)
    rows = values.unionByName(weather_seen(raw_weather), allowMissingColumns=True).withColumns({
        "day": F.unix_date("date"), "y": F.col("value").cast("double")})
    so_far = Window.partitionBy("city_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    series = Window.partitionBy("city_id", "parameter").orderBy("day")
    earlier = series.rangeBetween(Window.unboundedPreceding, -1)
    usual = F.avg("y").over(earlier)
    return rows.withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).where("parameter is not null").select(
        "city_id", "date", "parameter", F.col("value").cast(schemas.MEASURE).alias("measured"), "y", F.lit(1.0).alias("one"),
        F.last("y", ignorenulls=True).over(earlier).alias("latest"),
        F.coalesce(F.avg("y").over(series.rangeBetween(-RECENT_DAYS, -1)), usual).alias("recent"), usual.alias("usual"),
        F.col("seen").isNotNull().cast("double").alias("weather_known"),
        *[F.coalesce(f"seen.{name}", F.lit(0.0)).alias(name) for name in ("temperature_c", "rain_mm")])


def _by_parameter(values: dict[str, Column]) -> Column:
    """The column that belongs to the row's pollutant, null for others."""
    return F.coalesce(F.lit(None).cast("double"), *[F.when(F.col("parameter") == code, value) for code, value in values.items()])


def learn(past: DataFrame) -> Column:
    """The forecast as a column, learned from rows of :func:`known_the_day_before` that have a value.

    A pollutant whose model did worse on these rows than repeating the latest value is forecast by the latter.
    Cities without earlier values get the pollutant's mean.
    """
    grown = past.where("latest is not null")
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(INPUTS) for b in (*INPUTS[i:], "y")]
    models = {}
    for row in grown.groupBy("parameter").agg(*products).collect():  # one row per pollutant
        if row["one*one"] < LEAST_ROWS:
            models[row.parameter] = F.col("usual")
            continue
        squares = np.array([[row[f"{min(a, b, key=INPUTS.index)}*{max(a, b, key=INPUTS.index)}"] for b in INPUTS] for a in INPUTS])
        scale = np.sqrt(np.maximum(np.diag(squares), 1e-12))
        target = np.array([row[f"{a}*y"] for a in INPUTS]) / scale
        weights = np.linalg.lstsq(squares / np.outer(scale, scale), target, rcond=1e-9)[0] / scale
        models[row.parameter] = sum((F.col(name) * float(weight) for name, weight in zip(INPUTS, weights)), F.lit(0.0))
    errors = grown.groupBy("parameter").agg(
        F.avg(F.abs(F.col("y") - _by_parameter(models))).alias("model"), F.avg(F.abs(F.col("y") - F.col("latest"))).alias("repeated"))
    worse = {row.parameter for row in errors.collect() if row.model > row.repeated}
    means = {row.parameter: F.lit(row.mean) for row in past.groupBy("parameter").agg(F.avg("y").alias("mean")).collect()}
    chosen = {code: F.col("latest") if code in worse else model for code, model in models.items()}
    return F.coalesce(_by_parameter(chosen), F.col("latest"), _by_parameter(means), F.lit(0.0))


def forecast_air_quality(known: DataFrame, start: dt.date) -> DataFrame:
    """Forecasts for all values from ``start`` on and for the day ahead, learned from the days before ``start``.

    ``known`` comes from :func:`known_the_day_before` and is read several times, so store it beforehand. ``latest`` is
    the city's latest earlier value, for comparison.
    """
    forecast = F.round(F.greatest(learn(known.where((F.col("date") < F.lit(start)) & F.col("y").isNotNull())), F.lit(0.0)), 6)
    return known.where((F.col("date") >= F.lit(start)) | F.col("y").isNull()).select(
        "city_id", "date", "parameter", "measured", forecast.alias("forecast"), "latest")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per pollutant, the mean absolute error of the forecasts beside that of repeating the latest value."""
    return forecasts.where("measured is not null and latest is not null").groupBy("parameter").agg(
        F.count("*").alias("n_values"), F.avg(F.abs(F.col("forecast") - F.col("measured").cast("double"))).alias("forecast_error"),
        F.avg(F.abs(F.col("latest") - F.col("measured").cast("double"))).alias("repeated_error"))
