"""Data-quality checks, run as queries that return violations.

Parquet tables enforce neither keys nor NOT NULL, so the load jobs run these
before every write and refuse to write when one finds a violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns each table requires; a NULL there blocks the write of that table.
REQUIRED_COLUMNS = {
    "dim_city": ["city_id", "city_name", "country", "lat", "lon", "timezone", "active"],
    "weather_raw": ["city_id", "date_from", "date_to", "payload"],
    "air_quality": ["city_id", "date", "parameter", "source"],
    "city_batch": ["city_name", "country", "lat", "lon"],
}

UNIQUE_KEYS = (
    ("dim_city", ("city_id",)),
    ("dim_city", ("city_name", "country")),
    ("air_quality", ("city_id", "date", "parameter")),
    ("city_batch", ("city_name", "country")),
)

CITY_REFERENCING = ("weather_raw", "air_quality", "weather_response", "aq_response")


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: table_name, column_name, n_null (0 included).

    One pass over the table computes every count; ``unpivot`` turns the
    single result row into one row per column.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "n_null").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("n_null").cast("bigint"))


def check_required_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts in the required columns of each table given."""
    parts = [null_counts(tables[name], name, cols) for name, cols in REQUIRED_COLUMNS.items() if name in tables]
    return _union(parts)


def _key_text(columns) -> F.Column:
    def as_text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
    return F.concat_ws("|", *[as_text(c) for c in columns])


def duplicate_keys(df: DataFrame, table_name: str, key: tuple[str, ...]) -> DataFrame:
    """Key values occurring more than once: table_name, key_columns, key_value, n.

    Counting is a partially aggregated hash aggregate on the key, so one hot
    key value is reduced map-side before the shuffle.
    """
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return counted.select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
        _key_text(key).alias("key_value"), F.col("n").cast("bigint"))


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(tables[name], name, key) for name, key in UNIQUE_KEYS if name in tables]
    return _union(parts)


def orphan_cities(df: DataFrame, table_name: str, dim_city: DataFrame) -> DataFrame:
    """City ids of a table missing from the dimension, with their row counts.

    Rows are counted per city first (partial aggregation), then the small
    per-city result is anti-joined to the dimension's ids.
    """
    per_city = df.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = per_city.join(dim_city.select("city_id"), "city_id", "left_anti")
    return orphans.select(F.lit(table_name).alias("table_name"), "city_id", F.col("n_rows").cast("bigint"))


def check_city_references(tables: dict[str, DataFrame], dim_city: DataFrame) -> DataFrame:
    parts = [orphan_cities(tables[name], name, dim_city) for name in CITY_REFERENCING if name in tables]
    return _union(parts)


def not_null_assertions(models: dict[str, DataFrame], assertions) -> DataFrame:
    """One row per (model, column) assertion: failures and passed.

    Each model is scanned once for all of its asserted columns.
    """
    parts = []
    for model, columns in assertions:
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(counts.unpivot([], list(columns), "column_name", "failures").select(
            F.lit(model).alias("model"), "column_name", F.col("failures").cast("bigint"),
            (F.col("failures") == 0).alias("passed")))
    return _union(parts)


def write_violations(rows: DataFrame, table_name: str, dim_city: DataFrame | None = None,
                     key: tuple[str, ...] | None = None) -> DataFrame:
    """Every reason to refuse writing ``rows`` into ``table_name``: (check, detail, n).

    Combines the required-column, unique-key and, if cities are given, the
    city-reference checks into one query, so a load runs a single job before it writes.
    """
    nulls = (null_counts(rows, table_name, REQUIRED_COLUMNS[table_name])
             .filter(F.col("n_null") > 0)
             .select(F.lit("null").alias("check"), F.col("column_name").alias("detail"), F.col("n_null").alias("n")))
    parts = [nulls]
    if key:
        parts.append(duplicate_keys(rows, table_name, key).select(
            F.lit("duplicate key").alias("check"), F.col("key_value").alias("detail"), "n"))
    if dim_city is not None:
        parts.append(orphan_cities(rows, table_name, dim_city).select(
            F.lit("unknown city").alias("check"), F.col("city_id").cast("string").alias("detail"),
            F.col("n_rows").alias("n")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
