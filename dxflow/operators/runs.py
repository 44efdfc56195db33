"""Run history and model versions kept as ordinary tables.

Runs carry tags, parameters and metrics as maps. Model registrations are an
append-only table; version numbers are derived, not stored: within a model
name, registrations ordered by (registered_at, run_id) are numbered from 1.
An alias points at the newest registration that moved it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxflow.config import LATEST_ALIAS


def metrics_long(runs: DataFrame) -> DataFrame:
    """One row per run and metric entry; null or empty maps give no rows."""
    return runs.select("run_id", "experiment", F.explode("metrics").alias("metric", "value"))


def params_long(runs: DataFrame) -> DataFrame:
    """One row per run and parameter entry, values as stored text."""
    return runs.select("run_id", F.explode("params").alias("param", "value"))


def metric(runs_metrics, name: str):
    """A metric from the metrics map, null when absent or when the map is null."""
    return F.try_element_at(runs_metrics, F.lit(name))


def newest_tagged(runs: DataFrame, experiment: str, tag_key: str, tag_value: str) -> DataFrame:
    """The newest run of ``experiment`` whose tags have exactly ``tag_key`` =
    ``tag_value`` (ties to the smallest run id); no row when none match."""
    tagged = runs.where(
        (F.col("experiment") == F.lit(experiment)) & (F.try_element_at("tags", F.lit(tag_key)) == F.lit(tag_value))
    )
    return tagged.orderBy(F.col("start_time").desc(), F.col("run_id")).limit(1)


def version_numbers(registrations: DataFrame) -> DataFrame:
    """Registrations with their derived ``version`` within the model name."""
    order = Window.partitionBy("model_name").orderBy("registered_at", "run_id")
    return registrations.withColumn("version", F.row_number().over(order).cast("long"))


def resolve_alias(registrations: DataFrame, runs: DataFrame, alias: str = LATEST_ALIAS) -> DataFrame:
    """Per model name that ever had ``alias``: the version and run of the
    newest registration carrying it, and that run's model path."""
    versions = version_numbers(registrations).where(F.col("alias") == F.lit(alias))
    newest = versions.groupBy("model_name").agg(F.max_by(F.struct("version", "run_id"), "version").alias("v"))
    resolved = newest.select("model_name", F.col("v.version").alias("version"), F.col("v.run_id").alias("run_id"))
    paths = runs.select("run_id", "model_path").dropDuplicates(["run_id"])
    return resolved.join(paths, "run_id", "left").select("model_name", "version", "run_id", "model_path")
