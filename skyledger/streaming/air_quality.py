"""Apply air-quality responses as upserts as they arrive.

Each micro-batch of responses becomes a daily batch (one row per response
and pollutant with a valid mean) and is upserted with clock ``day + 1`` at
06:00 UTC. A key belongs to one day only and the clock is a function of the
day, so replaying a micro-batch after a restart writes the same rows: the
upsert is idempotent and the checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.operators.air_quality import daily_batch
from skyledger.plans.ingest import upsert_air_quality
from skyledger.sources.warehouse import Warehouse


def arrival_clock(day_col: str = "date"):
    """The load time of a day's batch: the next day at 06:00 UTC."""
    return F.make_timestamp(F.year(F.date_add(day_col, 1)), F.month(F.date_add(day_col, 1)),
                            F.dayofmonth(F.date_add(day_col, 1)), F.lit(6), F.lit(0),
                            F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))


def upsert_micro_batch(warehouse: Warehouse):
    def apply(responses: DataFrame, batch_id: int) -> None:
        upsert_air_quality(warehouse, daily_batch(responses), arrival_clock("date"))
    return apply


def start_upsert_stream(spark: SparkSession, warehouse: Warehouse, source_dir: str, checkpoint_dir: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.AQ_RESPONSE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(upsert_micro_batch(warehouse))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
