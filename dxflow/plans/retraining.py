"""Retraining a registered model on the saved training tables after new intake."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxflow.config import TARGET, ModelSettings, model_settings
from dxflow.operators.model import FittedModel, complete_rows, fit_logistic
from dxflow.operators.runs import newest_tagged, resolve_alias
from dxflow.plans.history import register_model_version, registry_view
from dxflow.plans.preparation import append_intake_rows, current_training_rows, data_version, ingest_new_intake_batches, saved_rows_of_run
from dxflow.plans.training import EXPERIMENT, MODEL_NAMES, _evaluate_and_record, _params, _solver, evaluate
from dxflow.session import job_dir
from dxflow.sources import loads
from dxflow.sources.tables import read_table

KIND = "basic"
RETRAINING_TAG = "retraining"
NEW_INTAKE_FROM = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
COMPARED = "model string, n_train long, n_test long, tp long, fp long, fn long, tn long, precision double, recall double, f1 double"


def registered_model(spark: SparkSession, data_dir: str, warehouse: str) -> FittedModel | None:
    """The model that the ``latest-model`` alias resolves to under ``warehouse``."""
    runs = loads.saved(spark, warehouse, "runs")
    if runs is None:
        return None
    found = resolve_alias(registry_view(spark, data_dir, warehouse), runs.drop(loads.LOAD))
    row = found.where((F.col("model_name") == MODEL_NAMES[KIND]) & F.col("model_path").isNotNull()).first()
    return None if row is None else FittedModel.load(spark, row["model_path"])


def retrain(
    spark: SparkSession, data_dir: str, warehouse: str, settings: ModelSettings | None = None, tags: dict[str, str] | None = None
) -> DataFrame:
    """Fit a new model on the saved train table and set it beside the registered one,
    which is loaded and not fitted again, on the same saved test rows. The new run is
    recorded and registered with the caller's ``tags``, whatever its metrics.

    The run is then looked up by its tag, and the row of the new model is made from what
    was recorded: its metrics and the rows that it names as its training data."""
    settings = settings or model_settings(spark)
    run_tag = uuid.uuid4().hex
    tags = {**(tags or {}), RETRAINING_TAG: run_tag}
    old = registered_model(spark, data_dir, warehouse)
    saved = current_training_rows(spark, warehouse).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        test = saved.where("split = 'test'")
        params = _params(settings.solver)
        new = fit_logistic(saved.where("split = 'train'"), settings.categorical, settings.numeric, TARGET, _solver(params))
        version = data_version(spark, warehouse)
        result, run_id = _evaluate_and_record(
            spark, data_dir, warehouse, KIND, new, test, params, tags=tags, split="threshold", data_version=version
        )
        register_model_version(spark, data_dir, MODEL_NAMES[KIND], run_id, warehouse=warehouse, tags=tags)
        compared = []
        if old is not None:
            compared.append({"model": "registered", "n_train": old.n_fit, **evaluate(old, test).first().asDict()})
    finally:
        saved.unpersist()

    runs = loads.saved(spark, warehouse, "runs").drop(loads.LOAD)
    run = newest_tagged(runs, f"{EXPERIMENT}-{KIND}", RETRAINING_TAG, run_tag).first()
    trained_on = saved_rows_of_run(spark, warehouse, run["data_version"]).where("split = 'train'")
    n_train = trained_on.where(complete_rows(trained_on, settings.numeric)).count()
    compared.append({**result, **run["metrics"], "model": "new", "n_train": n_train})
    names = [field.split()[0] for field in COMPARED.split(", ")]
    return spark.createDataFrame([tuple(row[name] for name in names) for row in compared], COMPARED)


def retrain_registered_model(
    spark: SparkSession,
    data_dir: str,
    new_from: dt.datetime = NEW_INTAKE_FROM,
    warehouse: str | None = None,
    settings_path: str | None = None,
    tags: dict[str, str] | None = None,
) -> DataFrame:
    """Bring the saved tables up to date and retrain.

    Where ``warehouse`` has no registered model yet, the intake before ``new_from`` is
    loaded first and the first model is fitted on it. Then the intake from ``new_from``
    on is loaded (later, whatever files are not loaded yet), and ``retrain`` compares
    the two models: one row for each, or only the
    new one without earlier intake. Roles and solver settings come from ``settings_path``
    (see ``model_settings``)."""
    root = warehouse or job_dir(spark, "retrain_registered_model")
    settings = model_settings(spark, settings_path)
    intake = read_table(spark, data_dir, "assessments")
    is_new = F.col("ingested_at") >= F.lit(new_from)
    earlier = intake.where(~is_new)
    if registered_model(spark, data_dir, root) is not None:
        ingest_new_intake_batches(spark, data_dir, root)
        return retrain(spark, data_dir, root, settings, tags)
    if not earlier.isEmpty():
        append_intake_rows(spark, earlier, root)
        retrain(spark, data_dir, root, settings, tags)
    append_intake_rows(spark, intake.where(is_new), root)
    return retrain(spark, data_dir, root, settings, tags)
