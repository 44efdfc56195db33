"""Streaming intake: parse, label and split intake rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dxflow.config import NUMERIC, SEED, TEST_SIZE
from dxflow.operators.latest import current_lines
from dxflow.operators.parsing import bad_number_cells
from dxflow.operators.preparation import load_time_column, typed_rows
from dxflow.operators.splits import threshold_split
from dxflow.plans.preparation import TRAINING_ROWS, current_training_rows
from dxflow.sources import loads
from dxflow.sources.tables import ASSESSMENTS

QUARANTINE = "quarantine"


def ingest_batch(batch: DataFrame, batch_id: int, warehouse: str, test_size: float = TEST_SIZE, seed: int = SEED) -> None:
    """Write one micro-batch: quarantined numeric cells and the newest line
    per record of the batch, split by the append-stable rule."""
    spark = batch.sparkSession
    load = loads.stream_load(spark, batch_id)
    if loads.is_complete(spark, warehouse, TRAINING_ROWS, load):
        return  # a replay of a batch that was written whole
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        cells = bad_number_cells(batch.select("batch_id", "line_no", "record_id", *NUMERIC).distinct(), NUMERIC, keep=["batch_id", "line_no", "record_id"])
        loads.append(cells, warehouse, QUARANTINE, load)
        rows = threshold_split(typed_rows(current_lines(batch)), test_size, seed)
        loads.append(rows.withColumn("update_timestamp_utc", load_time_column(None)), warehouse, TRAINING_ROWS, load)
    finally:
        batch.unpersist()


def start_intake_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming ingest from a folder of intake Parquet files."""
    reader = spark.readStream.schema(ASSESSMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, warehouse)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """The train and test tables as the stream has left them."""
    return current_training_rows(spark, warehouse)
