"""City dimension transforms: the fetch list and the idempotent city load.

Natural keys (city_name, country) compare byte for byte: no trimming, case
folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas

NATURAL_KEY = ["city_name", "country"]
BATCH_COLUMNS = ["seq", "city_name", "country", "lat", "lon", "timezone", "active"]
DIM_COLUMNS = ["city_id", "city_name", "country", "lat", "lon", "timezone", "active"]


def active_cities(dim_city: DataFrame) -> DataFrame:
    """The cities the load jobs fetch; models keep inactive cities' rows."""
    return dim_city.filter(F.col("active")).select("city_id", "city_name", "country", "lat", "lon")


def apply_defaults(batch: DataFrame) -> DataFrame:
    """Fill omitted city columns: zone America/Chicago, active true.

    A column missing from the batch is omitted everywhere; a NULL in a
    supplied optional column stands for an omitted value. Required columns
    get no default.
    """
    defaults = {"timezone": F.lit(schemas.DEFAULT_TIMEZONE), "active": F.lit(schemas.DEFAULT_ACTIVE)}
    out = batch
    for name, value in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), value) if name in batch.columns else value)
    return out.select(*BATCH_COLUMNS)


def insert_cities_if_absent(dim_city: DataFrame, batch: DataFrame) -> DataFrame:
    """Incoming cities whose natural key is not in the dimension, first batch row winning.

    The first row per key is picked with ``min_by`` on seq, a partially
    aggregated hash aggregate, so a key repeated many times never gathers in
    one task. The anti join against the dimension's keys lets the planner
    broadcast the smaller side when its size allows.
    """
    first = (batch.groupBy(*NATURAL_KEY)
             .agg(F.min_by(F.struct(*BATCH_COLUMNS), F.col("seq")).alias("r"))
             .select("r.*"))
    existing = dim_city.select(*NATURAL_KEY)
    return apply_defaults(first.join(existing, NATURAL_KEY, "left_anti"))


def assign_city_ids(dim_city: DataFrame, new_cities: DataFrame) -> DataFrame:
    """New ids after the largest existing one, dense and in seq order.

    The largest existing id is a scalar subquery; the rank by seq is computed
    in seq-range buckets (see :func:`rank_by_unique`), never in one task.
    """
    base = dim_city.agg(F.coalesce(F.max("city_id"), F.lit(0)).cast("bigint").alias("base")).scalar()
    ranked = rank_by_unique(new_cities, "seq")
    rest = [c for c in new_cities.columns if c not in ("seq", "city_name", "country")]
    return ranked.select("seq", (base + F.col("rank")).alias("city_id"), "city_name", "country", *rest)


def rank_by_unique(df: DataFrame, order_col: str, relative_error: float = 0.001) -> DataFrame:
    """Add ``rank``, the 1-based position of each row by a unique column.

    Approximate quantiles of the column (a small sketch) cut it into
    contiguous buckets of similar size; each bucket is numbered with a window
    partitioned by bucket, and a bucket's offset is the row count of the
    buckets before it. Only the bucket counts (one row per bucket) pass
    through a single task. Any bucket boundaries give the exact rank, since
    buckets are contiguous ranges; the quantiles only balance the work.
    """
    n_buckets = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probabilities, relative_error))) if probabilities else []
    value = F.col(order_col)
    if cuts:
        bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < value))
    else:
        bucket = F.lit(0)
    bucketed = df.withColumn("bucket_", bucket)
    counts = bucketed.groupBy("bucket_").agg(F.count(F.lit(1)).alias("n_"))
    offsets = counts.select(
        "bucket_",
        F.coalesce(F.sum("n_").over(Window.orderBy("bucket_").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset_"))
    numbered = bucketed.withColumn("local_", F.row_number().over(Window.partitionBy("bucket_").orderBy(order_col)))
    return (numbered.join(F.broadcast(offsets), "bucket_", "inner")
            .withColumn("rank", (F.col("offset_") + F.col("local_")).cast("bigint"))
            .drop("bucket_", "local_", "offset_"))


def new_dim_rows(dim_city: DataFrame, batch: DataFrame) -> DataFrame:
    """The dimension rows a city load adds: absent keys with defaults and new ids."""
    new = assign_city_ids(dim_city, insert_cities_if_absent(dim_city, batch))
    return new.select(*DIM_COLUMNS)


def seed_cities(dim_city: DataFrame, batch: DataFrame) -> DataFrame:
    """The dimension after a city load; existing cities keep every value."""
    return dim_city.select(*DIM_COLUMNS).unionByName(new_dim_rows(dim_city, batch))
