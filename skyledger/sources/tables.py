"""Read the stored tables with their declared schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Columns are selected by name and cast to the declared types, so the physical
files may carry wider or narrower types without changing what jobs see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, never inferring one."""
    schema = schemas.TABLES[name]
    return conform(spark.read.schema(schema).parquet(table_path(folder, name)), schema)


class Tables:
    """The six stored tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def scan_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three declared base tables by layer and name and count their rows.

    Repeated rows are counted. One small aggregate per source; the three
    single-row results are unioned.
    """
    parts = []
    for layer, declared, stored in schemas.SOURCES:
        parts.append(
            read_table(spark, folder, stored)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(layer).alias("layer"), F.lit(declared).alias("table_name"), "n_rows")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
