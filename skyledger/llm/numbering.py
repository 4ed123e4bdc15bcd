"""Places of rows in sorted groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A row number of Spark holds the task in its upper bits and counts rows in these lower ones.
COUNT_BITS = 33


def number_rows(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """The rows with two more columns: place (from 0, by ``order`` within the group) and group_size.

    All rows are sorted by range over many tasks, so a group of any size spans several. Each task
    numbers its rows; the places follow from one small row for each group and task. Both the
    rows and their numbers are stored under ``folder`` first, so a repeated task changes nothing.
    The group must not be null. Rows that are equal in ``order`` come in any, but fixed, order.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}/rows")  # else finding the ranges would compute them a second time
    keys = [F.col(name).asc_nulls_first() for name in (group, *order)]
    spark.read.parquet(f"{folder}/rows").repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "number", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    ordered = spark.read.parquet(f"{folder}/sorted").withColumn("task", F.shiftright("number", COUNT_BITS))

    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ordered.groupBy(group, "task").agg(F.min("number").alias("first"), F.count("*").alias("n")).select(
        group, "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy(group)).alias("group_size")).write.parquet(f"{folder}/runs")
    return ordered.join(spark.read.parquet(f"{folder}/runs"), [group, "task"]).withColumn(
        "place", F.col("number") + F.col("shift")).drop("number", "task", "shift")
