"""Streaming merge of the lifestyle answer feed into the keyed feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dxflow.config import LIFESTYLE
from dxflow.operators.latest import latest_lifestyle
from dxflow.sources import loads
from dxflow.sources.tables import LIFESTYLE_UPDATES

ANSWER_LOG = "lifestyle_answers"
QUARANTINE = "lifestyle_quarantine"


def merge_batch(batch: DataFrame, batch_id: int, warehouse: str) -> None:
    """Write one micro-batch: rows without a key to quarantine, and the
    winning row per key within the batch to the answer log."""
    spark = batch.sparkSession
    load = loads.stream_load(spark, batch_id)
    if loads.is_complete(spark, warehouse, ANSWER_LOG, load):
        return  # a replay of a batch that was written whole
    batch = batch.persist()
    try:
        loads.append(batch.where(F.col("record_id").isNull()), warehouse, QUARANTINE, load)
        loads.append(latest_lifestyle(batch, LIFESTYLE), warehouse, ANSWER_LOG, load)
    finally:
        batch.unpersist()


def start_lifestyle_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming merge from a folder of answer-feed Parquet files."""
    reader = spark.readStream.schema(LIFESTYLE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, warehouse)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def feature_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """The current feature table: per id, the winning row over all
    batches (newest answer, then newest arrival, then smallest values). A
    late row older than the stored answer, or a copy, changes nothing."""
    log = loads.saved(spark, warehouse, ANSWER_LOG)
    if log is None:
        return spark.createDataFrame([], "id string, smoking_status string, alcohol_consumption string, diabetes string, updated_at timestamp")
    return latest_lifestyle(log.drop(loads.LOAD), LIFESTYLE).select(
        F.col("record_id").alias("id"), *LIFESTYLE, "updated_at"
    )
