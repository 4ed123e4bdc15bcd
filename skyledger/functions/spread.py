"""Deal rows out to tasks where their bytes say little about the work and memory they cause."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many partitions Spark writes shuffled rows straight to files; beyond, a task first holds them in memory.
MOST_PARTITIONS = 200
# Payloads of a few days of hours each, which take about 100 MB once they are unpacked.
PAYLOADS_PER_TASK = 10_000
# Groups in which rows are counted to see whether one of them has very many copies.
COUNTED_GROUPS = 65_536


def tasks_for(payloads: DataFrame) -> int:
    """How many tasks share these payloads: as many as the session shuffles to, and more for more payloads.

    A fixed number would let the memory of a task grow with the table. Only rows are counted, no payload is read.
    """
    partitions = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if partitions < MOST_PARTITIONS:
        partitions = max(partitions, math.ceil(payloads.count() / PAYLOADS_PER_TASK))
    return min(partitions, MOST_PARTITIONS)


def spread(df: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """Rows dealt out by some columns to so many tasks, by default as many as the session shuffles to.

    The tasks are never merged by size.
    """
    partitions = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(partitions, MOST_PARTITIONS), *columns)


def spread_rows(df: DataFrame) -> DataFrame:
    """Rows dealt out one by one, whatever they hold, so that copies of a row and large row groups are shared by all tasks."""
    return spread(df.withColumn("_row", F.monotonically_increasing_id()), "_row").drop("_row")


def _has_many_copies(df: DataFrame) -> bool:
    """Whether one row may come more often than a task should take rows.

    Copies agree in all columns, so texts need not be read. The groups counted do not grow in number with the
    table; some hold several rows that differ, which makes the answer cautious at worst.
    """
    short = [name for name, kind in df.dtypes if kind != "string"] or df.columns
    group = F.pmod(F.xxhash64(*short), F.lit(COUNTED_GROUPS)).alias("group")
    return (df.groupBy(group).count().agg(F.max("count")).first()[0] or 0) > PAYLOADS_PER_TASK


def distinct_rows(df: DataFrame, tasks: int) -> DataFrame:
    """Each different row once, in so many even shares.

    Rows are shuffled once, by a hash of all they hold, so that copies meet. Where one row has very many
    copies, these are first dealt out over all tasks and dropped there, so they never reach one task.
    """
    if _has_many_copies(df):
        dealt = df.withColumn("_row", F.monotonically_increasing_id() % MOST_PARTITIONS)
        df = spread(dealt, "_row", *df.columns, tasks=tasks).distinct().drop("_row")
    return spread(df.withColumn("_row", F.xxhash64(*df.columns)), "_row", tasks=tasks).distinct().drop("_row")
