"""Small helpers the operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def record_batches(rows: Iterable[tuple], schema: pa.Schema,
                   most_rows: int = 10_000, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into Arrow batches bounded by rows and by bytes of text."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if len(held) >= most_rows or size >= most_bytes:
            yield _pack(held, schema)
            held, size = [], 0
    if held:
        yield _pack(held, schema)


def _pack(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
