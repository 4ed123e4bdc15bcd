"""Unpack weather payloads into hourly rows as raw rows are appended.

The unpack is stateless (parse, explode, index), so the stream needs no
watermark and drops nothing for lateness: a payload loaded months after its
dates is unpacked like any other. The file sink and the checkpoint record
which input files were processed and which output files were committed, so
a restart resumes exactly, neither losing nor repeating rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.operators.weather import stg_weather_hourly


def start_hourly_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream from a folder of raw weather Parquet files to an hourly Parquet sink."""
    reader = spark.readStream.schema(schemas.WEATHER_RAW)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(source_dir)
    writer = (stg_weather_hourly(raw).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)
