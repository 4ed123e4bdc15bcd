"""What is usual in a city, and what is not.

* :func:`weather_warnings` - days of heat, frost and heavy rain.
* :func:`temperature_summaries`, :func:`climate_percentiles` - the range of hourly temperatures by month.
* :func:`unusual_days` - values far from the usual ones of the season.
* :func:`continuous_hours` - an hourly series with short gaps filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.numbers import mean_as_double
from skyledger.functions.spread import spread

# Daily limits of the warnings: a maximum above, a minimum below, and a sum above.
HEAT_C, FROST_C, RAIN_MM = 35, 0, 10
# Size parameter of the quantile sketches: ranks are off by less than half a percent.
SKETCH_SIZE = 800
PERCENTILES = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
SEASON_DAYS, LEAST_VALUES, LEAST_SCORE = 15, 10, 3.5
YEAR = 365
LONGEST_GAP_HOURS = 6
HOUR = 3600


def weather_warnings(observations: DataFrame) -> DataFrame:
    """Each warning of each city day with the measure that caused it; one row with a null kind for days without any."""
    causes = (("heat", "max_temp_c", F.col("max_temp_c") > HEAT_C), ("frost", "min_temp_c", F.col("min_temp_c") < FROST_C),
              ("rain", "precipitation_mm", F.col("precipitation_mm") > RAIN_MM))
    found = F.array_compact(F.array(*[
        F.when(applies, F.struct(F.lit(kind).alias("kind"), F.col(measure).cast(schemas.MEASURE_SUM).alias("value")))
        for kind, measure, applies in causes]))
    return observations.select("city_id", "date", F.explode_outer(found).alias("warning")).select("city_id", "date", "warning.*")


def temperature_summaries(hours: DataFrame) -> DataFrame:
    """Per city and date, the number of temperatures and a quantile sketch of them, which merges with others."""
    degrees = F.col("temperature_c").cast("double")
    return hours.groupBy("city_id", F.col("observed_date").alias("date")).agg(
        F.count("temperature_c").alias("n_hours"), F.kll_sketch_agg_double(degrees, SKETCH_SIZE).alias("sketch"))


def climate_percentiles(summaries: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Usual hourly temperatures per calendar month, of each city and, with a null city, of each country.

    Days are merged into months and cities into countries; no temperature is read again.
    """
    merged = [F.sum("n_hours").alias("n_hours"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")]
    cities = summaries.where("n_hours > 0").join(dim_city.select("city_id", "country"), "city_id").groupBy(
        "country", "city_id", F.month("date").cast("bigint").alias("month")).agg(*merged)
    countries = cities.groupBy("country", F.lit(None).cast("bigint").alias("city_id"), "month").agg(*merged)
    return cities.unionByName(countries).select(
        "country", "city_id", "month", "n_hours",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in PERCENTILES.items()])


def _median(values: Column) -> Column:
    """The median of a sorted array; of an even number, the mean of the middle two."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2


def _computed_once(value: Column) -> Column:
    """The value, as a column that filters and functions read instead of computing it anew, once for each element."""
    return F.explode(F.array(value))


def unusual_days(values: DataFrame, season_days: int = SEASON_DAYS) -> DataFrame:
    """Values (city_id, date, measure, value) far from the city's usual ones at that time of any year.

    Usual are the values at most ``season_days`` away in the calendar, which runs in a ring: days near its
    ends appear a second time beyond the other end, so one sliding window sees all of them. The
    score is the distance from their median in robust standard deviations. All years share the usual values
    of a calendar day, which are found once.
    """
    day = F.dayofyear(F.make_date(F.lit(2001), F.month("date"), F.when(
        (F.month("date") == 2), F.least(F.dayofmonth("date"), F.lit(28))).otherwise(F.dayofmonth("date"))))
    days = spread(values, "city_id", "measure").groupBy("city_id", "measure", day.alias("day")).agg(
        F.collect_list(F.struct("date", "value")).alias("found"), F.collect_list("value").alias("near"))
    turns = F.array_compact(F.array(F.lit(0), F.when(F.col("day") <= season_days, F.lit(YEAR)),
                                    F.when(F.col("day") > YEAR - season_days, F.lit(-YEAR))))
    ring = days.withColumn("turn", F.explode(turns)).withColumn("day", F.col("day") + F.col("turn"))
    season = Window.partitionBy("city_id", "measure").orderBy("day").rangeBetween(-season_days, season_days)
    near = ring.withColumn("near", F.flatten(F.collect_list("near").over(season))).where(
        (F.col("turn") == 0) & (F.size("near") >= LEAST_VALUES)).withColumn("near", _computed_once(F.sort_array("near")))
    usual = near.withColumn("usual", _computed_once(_median(F.col("near"))))
    apart = F.sort_array(F.transform("near", lambda value: F.abs(value - F.col("usual"))))
    spreads = usual.withColumn("apart", _computed_once(apart)).withColumn("spread", _median(F.col("apart"))).where(
        "spread > 0").select("city_id", "measure", "usual", "spread", F.inline("found"))
    score = (F.col("value") - F.col("usual")) / (1.4826 * F.col("spread"))
    return spreads.select("city_id", "date", "measure", "value", "usual", score.alias("score")).where(
        F.abs("score") > LEAST_SCORE)


def continuous_hours(hours: DataFrame, longest_gap: int = LONGEST_GAP_HOURS, tasks: int | None = None) -> DataFrame:
    """Temperature and humidity of each city in true time, with values on a straight line across short gaps.

    ``hours`` are hourly rows with their instants. Several values of one instant count as their mean. One
    shuffle by city, to ``tasks`` tasks, serves all steps.
    """
    names = ("temperature_c", "humidity_pct")
    means = spread(hours, "city_id", tasks=tasks).groupBy("city_id", F.col("ts_local").alias("ts")).agg(
        *[mean_as_double(F.sum(name), F.count(name)).alias(name) for name in names])
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in names])
    known = means.select("city_id", "ts", F.inline(measures)).where("value is not null")
    series = Window.partitionBy("city_id", "measure").orderBy("ts")
    gap = (F.unix_micros(F.lead("ts").over(series)) - F.unix_micros("ts")) / 1_000_000
    spans = known.withColumns({"gap": gap, "next": F.lead("value").over(series)})
    added = F.when(F.col("gap") <= longest_gap * HOUR, F.ceil(F.col("gap") / HOUR) - 1).otherwise(0)
    steps = spans.withColumn("step", F.explode(F.sequence(F.lit(0), F.coalesce(added, F.lit(0)).cast("int"))))
    share = F.col("step") * HOUR / F.col("gap")
    return steps.select(
        "city_id", "measure", F.timestamp_micros(F.unix_micros("ts") + F.col("step").cast("long") * HOUR * 1_000_000).alias("ts"),
        F.when(F.col("step") == 0, F.col("value")).otherwise(
            F.col("value") + (F.col("next") - F.col("value")) * share).alias("value"),
        (F.col("step") > 0).alias("filled"))
