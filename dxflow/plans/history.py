"""Jobs over the run history and the model registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from dxflow.config import LATEST_ALIAS
from dxflow.operators import runs as run_ops
from dxflow.session import job_dir
from dxflow.sources import loads
from dxflow.sources.tables import MODEL_REGISTRATIONS, read_table

REGISTRATIONS = "model_registrations"
INPUT_SCHEMA = "struct<inputs: array<struct<name: string, type: string>>>"


def all_runs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Runs from ``data_dir`` and those recorded under ``warehouse``."""
    base = read_table(spark, data_dir, "runs")
    recorded = loads.saved(spark, warehouse, "runs") if warehouse else None
    return base if recorded is None else base.unionByName(recorded.select(*base.columns))


def run_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics recorded with each run, one row per run and metric."""
    return run_ops.metrics_long(all_runs(spark, data_dir))


def run_params_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters recorded with each run, as text, one row per run and parameter."""
    return run_ops.params_long(all_runs(spark, data_dir))


def newest_run(runs: DataFrame) -> DataFrame:
    """The run that started last, ties to the smallest id."""
    return runs.orderBy(F.col("start_time").desc(), F.col("run_id")).limit(1)


def newest_tagged_run(
    spark: SparkSession,
    data_dir: str,
    experiment: str | None = None,
    tag_key: str = "branch",
    tag_value: str = "main",
    warehouse: str | None = None,
) -> DataFrame:
    """Newest run of an experiment with an exact tag value (default: the
    experiment of the newest run, tag ``branch`` = ``main``), runs recorded
    under ``warehouse`` included."""
    runs = all_runs(spark, data_dir, warehouse)
    if experiment is None:
        first = newest_run(runs).select("experiment").collect()
        experiment = first[0]["experiment"] if first else ""
    found = run_ops.newest_tagged(runs, experiment, tag_key, tag_value)
    return found.select("run_id", "start_time", "status", run_ops.metric(F.col("metrics"), "f1").alias("f1"))


def model_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived version number of every registration within its model name."""
    regs = read_table(spark, data_dir, "model_registrations")
    return run_ops.version_numbers(regs).select("model_name", "version", "run_id", "registered_at")


def resolve_model_alias(spark: SparkSession, data_dir: str, alias: str = LATEST_ALIAS, warehouse: str | None = None) -> DataFrame:
    """Version, run and model path the alias of each model resolves to, with the
    registrations and runs that jobs added under ``warehouse``."""
    if warehouse is None:
        return run_ops.resolve_alias(read_table(spark, data_dir, "model_registrations"), all_runs(spark, data_dir), alias)
    return run_ops.resolve_alias(registry_view(spark, data_dir, warehouse), all_runs(spark, data_dir, warehouse), alias)


def experiment_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs per experiment with their F1: count, best, best run, mean."""
    finished = all_runs(spark, data_dir).where(F.col("status") == "FINISHED")
    f1 = run_ops.metric(F.col("metrics"), "f1")
    scored = finished.select("experiment", "run_id", f1.alias("f1"))
    has = F.col("f1").isNotNull()
    return scored.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("f1").alias("n_with_f1"),
        F.max("f1").alias("best_f1"),
        F.min_by(F.when(has, F.col("run_id")), F.when(has, F.struct((-F.col("f1")).alias("neg_f1"), F.col("run_id")))).alias(
            "best_run_id"
        ),
        F.avg("f1").alias("mean_f1"),
    )


def spark_type_name(dtype: DataType) -> str:
    """Short Spark type name as saved in input schemas (long, int, ...)."""
    if isinstance(dtype, IntegerType):
        return "int"
    return dtype.typeName()


def schema_check(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare (name, type) pairs: ok, missing, extra or type_mismatch.
    Names match case-insensitively; the expected spelling wins."""
    e = expected.select(F.lower("name").alias("k"), F.col("name").alias("e_name"), F.col("type").alias("expected_type"))
    a = actual.select(F.lower("name").alias("k"), F.col("name").alias("a_name"), F.col("type").alias("actual_type"))
    joined = e.join(a, "k", "full_outer")
    status = (
        F.when(F.col("a_name").isNull(), F.lit("missing"))
        .when(F.col("e_name").isNull(), F.lit("extra"))
        .when(F.col("expected_type") == F.col("actual_type"), F.lit("ok"))
        .otherwise(F.lit("type_mismatch"))
    )
    return joined.select(
        F.coalesce("e_name", "a_name").alias("column"), "expected_type", "actual_type", status.alias("status")
    )


def saved_input_schema(runs: DataFrame) -> DataFrame:
    """(name, type) pairs of the input schema JSON a run saved."""
    parsed = runs.select(F.from_json("input_schema", INPUT_SCHEMA).alias("s"))
    return parsed.select(F.inline("s.inputs"))


def input_schema_check(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Columns of the scoring requests against the input schema a run saved
    with its model (default: the newest run)."""
    runs = all_runs(spark, data_dir)
    chosen = newest_run(runs) if run_id is None else runs.where(F.col("run_id") == F.lit(run_id))
    # The file's own columns, not the schema it is expected to have.
    requests = spark.read.parquet(f"{data_dir}/score_requests.parquet")
    actual = spark.createDataFrame(
        [(f.name, spark_type_name(f.dataType)) for f in requests.schema.fields], "name string, type string"
    )
    return schema_check(saved_input_schema(chosen), actual)


def register_model_version(
    spark: SparkSession,
    data_dir: str,
    model_name: str | None = None,
    run_id: str | None = None,
    registered_at: dt.datetime | None = None,
    warehouse: str | None = None,
    tags: dict[str, str] | None = None,
) -> DataFrame:
    """Register a finished run as the next version of a model and move the
    ``latest-model`` alias to it.

    The run must exist and be FINISHED, otherwise nothing is appended and
    ``ValueError`` is raised. The new row is appended, with the caller's ``tags``,
    to the registry table kept under ``warehouse`` (registrations from ``data_dir``
    plus those appended by earlier calls). Defaults: the model name of the newest
    registration, the newest finished run, and now, but at least a second after the
    newest registration.
    """
    root = warehouse or job_dir(spark, "register_model_version")
    runs = all_runs(spark, data_dir, root)
    registry = registry_view(spark, data_dir, root)
    if model_name is None:
        newest = registry.orderBy(F.col("registered_at").desc(), F.col("run_id")).limit(1).collect()
        if not newest:
            raise ValueError("no registration to take a default model name from")
        model_name = newest[0]["model_name"]
    if run_id is None:
        finished = runs.where(F.col("status") == "FINISHED")
        picked = newest_run(finished).select("run_id").collect()
        if not picked:
            raise ValueError("no finished run to register")
        run_id = picked[0]["run_id"]
    status = runs.where(F.col("run_id") == F.lit(run_id)).select("status").collect()
    if not status:
        raise ValueError(f"unknown run {run_id!r}")
    if status[0]["status"] != "FINISHED":
        raise ValueError(f"run {run_id!r} is {status[0]['status']}, not FINISHED")
    stats = registry.agg(
        F.max(F.unix_micros("registered_at")).alias("last"), F.count_if(F.col("model_name") == F.lit(model_name)).alias("n")
    ).first()
    last = dt.datetime.fromtimestamp((stats["last"] or 0) / 1_000_000, dt.timezone.utc)
    if registered_at is None:
        registered_at = max(dt.datetime.now(dt.timezone.utc), last + dt.timedelta(seconds=1))
    elif registered_at.timestamp() <= last.timestamp():
        raise ValueError("registration time must be later than every existing registration")
    row = spark.createDataFrame([(model_name, run_id, registered_at, LATEST_ALIAS, dict(tags or {}))], MODEL_REGISTRATIONS)
    appended = loads.append(row.coalesce(1), root, REGISTRATIONS, loads.new_load())
    return appended.select(
        "model_name", "run_id", F.lit(int(stats["n"]) + 1).cast("long").alias("version"), "alias"
    )


def registry_view(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Registrations from ``data_dir`` plus those appended under ``warehouse``."""
    base = read_table(spark, data_dir, "model_registrations")
    appended = loads.saved(spark, warehouse, REGISTRATIONS)
    if appended is None:
        return base
    return base.unionByName(appended.select(*base.columns))
