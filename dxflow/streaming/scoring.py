"""Streaming scoring of requests with a saved lookup model.

Retried requests are exact copies of the original, so one row per request id is
kept. The ids seen are kept as state without a time limit, because a request may
arrive for the first time however late; they are spread over the state store's
partitions. Features come
from a stream-static left join with the feature table, and the model's
pipeline transforms the stream row by row. The file sink with a checkpoint
writes every micro-batch exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dxflow.operators.lookup import TrainingSetSpec
from dxflow.operators.model import FittedModel
from dxflow.sources.tables import SCORE_REQUESTS


def scored_stream(
    spark: SparkSession,
    requests: DataFrame,
    model: FittedModel,
    spec: TrainingSetSpec,
    tables: dict[str, DataFrame],
) -> DataFrame:
    """Streaming predictions: one row per request id, in whatever order requests arrive."""
    from dxflow.plans.scoring import score_requests

    once = requests.dropDuplicates(["request_id"])
    return score_requests(spark, once, model, spec, tables)


def start_scoring_stream(
    spark: SparkSession,
    source_dir: str,
    model: FittedModel,
    spec: TrainingSetSpec,
    tables: dict[str, DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start scoring the request files arriving in ``source_dir``, with the
    feature ``tables`` (by name) as they are at this start."""
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    predictions = scored_stream(spark, reader.parquet(source_dir), model, spec, tables)
    writer = predictions.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
