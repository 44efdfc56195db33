"""Scoring jobs: batch scoring of test rows and of scoring requests with
the latest lookup model, replaying the lookups and the lifestyle score the
model was trained with."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, LIFESTYLE, LIFESTYLE_SCORE, NUMERIC
from dxflow.operators.asof import known_then
from dxflow.operators.latest import latest_by
from dxflow.operators.lookup import TrainingSetSpec, build_training_set, feature_lookup
from dxflow.operators.model import PROBABILITY, FittedModel, predict
from dxflow.plans.features import MERGED_TABLE, lookup_tables, merge_lifestyle_updates
from dxflow.plans.history import registry_view
from dxflow.plans.training import MODEL_NAMES, _load_text, _prepared, check_inputs, train_lookup_classifier
from dxflow.session import job_dir
from dxflow.sources import loads
from dxflow.sources.tables import read_table

PREDICTIONS = "predictions"


def load_lookup_model(spark: SparkSession, model_path: str) -> tuple[FittedModel, TrainingSetSpec]:
    """A saved lookup model with the spec it was trained with."""
    return FittedModel.load(spark, model_path), TrainingSetSpec.from_json(_load_text(spark, f"{model_path}/training_set_spec"))


def score_with_spec(spark: SparkSession, rows: DataFrame, model: FittedModel, spec: TrainingSetSpec, tables: dict[str, DataFrame], keep) -> DataFrame:
    """Replay a model's lookups and functions on keyed rows, then predict.
    ``tables`` gives the feature tables by name.
    Feature columns the rows already carry are used instead of lookups."""
    featured = build_training_set(spark, rows, spec, tables, prefer_existing=True)
    return predict(model, featured, keep=keep)


def registered_lookup_run(spark: SparkSession, data_dir: str, warehouse: str) -> Row | None:
    """The run whose model the ``latest-model`` alias resolves to under
    ``warehouse``, if there is one."""
    from dxflow.operators.runs import resolve_alias

    runs = loads.saved(spark, warehouse, "runs")
    if runs is None:
        return None
    found = resolve_alias(registry_view(spark, data_dir, warehouse), runs.drop(loads.LOAD))
    found = found.where((F.col("model_name") == MODEL_NAMES["lookup"]) & F.col("model_path").isNotNull())
    return runs.join(found.select("run_id"), "run_id", "left_semi").first()


def latest_lookup_run(spark: SparkSession, data_dir: str, warehouse: str) -> Row:
    """``registered_lookup_run``; a model is trained only where there is none yet."""
    run = registered_lookup_run(spark, data_dir, warehouse)
    if run is None:
        train_lookup_classifier(spark, data_dir, warehouse=warehouse)
        run = registered_lookup_run(spark, data_dir, warehouse)
    return run


def latest_lookup_model(spark: SparkSession, data_dir: str, warehouse: str) -> tuple[FittedModel, TrainingSetSpec]:
    """Load the model of ``latest_lookup_run``."""
    return load_lookup_model(spark, latest_lookup_run(spark, data_dir, warehouse)["model_path"])


def score_batch(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Score the batch-scoring input (test rows without lifestyle columns and
    label) with the latest lookup model, replaying its lookups and score."""
    root = warehouse or job_dir(spark, "score_batch")
    model, spec = latest_lookup_model(spark, data_dir, root)
    prepared = _prepared(spark, data_dir)
    kept = [c for c in CATEGORICAL if c not in LIFESTYLE]
    rows = prepared.where(F.col("split") == "test").select(F.col("id").cast("string").alias("id"), *kept, *NUMERIC)
    merge_lifestyle_updates(spark, data_dir, root)
    scored = score_with_spec(spark, rows, model, spec, lookup_tables(spark, root), keep=["id", *LIFESTYLE, LIFESTYLE_SCORE])
    return scored.select("id", *LIFESTYLE, LIFESTYLE_SCORE, "prediction")


def score_requests_batch(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Score every distinct scoring request with the latest lookup model and the
    lifestyle answers known now, and write the predictions table. Request columns
    are checked against the model's input schema first."""
    root = warehouse or job_dir(spark, "score_requests_batch")
    model, spec = latest_lookup_model(spark, data_dir, root)
    # A column that the file lacks would be read as nulls below.
    own = spark.read.parquet(f"{data_dir}/score_requests.parquet")
    check_inputs(own, model, skip=(*LIFESTYLE, LIFESTYLE_SCORE), widen_numbers=True)
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    merge_lifestyle_updates(spark, data_dir, root)
    scored = score_requests(spark, requests, model, spec, lookup_tables(spark, root))
    return _append_predictions(spark, root, scored)


def _append_predictions(spark: SparkSession, warehouse: str, scored: DataFrame) -> DataFrame:
    """Add rows to the predictions table; returns them as written."""
    return loads.append(scored, warehouse, PREDICTIONS, loads.new_load())


def current_predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """The predictions table: per request, the row written last."""
    rows = loads.saved(spark, warehouse, PREDICTIONS)
    if rows is None:
        raise ValueError(f"no predictions under {warehouse}")
    return latest_by(rows, ["request_id"], [F.col(loads.LOAD).desc()]).drop(loads.LOAD)


def rescore_changed_requests(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Score again the requests whose lifestyle answers are no longer those known
    when they were made, with the registered model, and put the new predictions in
    place of the old ones. Returns the current answers with the old and the new
    probability, and whether the class changed."""
    root = warehouse or job_dir(spark, "rescore_changed_requests")
    model, spec = latest_lookup_model(spark, data_dir, root)
    merge_lifestyle_updates(spark, data_dir, root)
    tables = lookup_tables(spark, root)
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    feed = read_table(spark, data_dir, "lifestyle_updates")
    then = known_then(requests, feed, LIFESTYLE, "record_id", "requested_at", "received_at", "updated_at")
    then = then.withColumnsRenamed({c: f"old_{c}" for c in LIFESTYLE})
    both = feature_lookup(then, tables[MERGED_TABLE], "record_id", LIFESTYLE)
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in LIFESTYLE])
    path = f"{root}/changed_requests/{uuid.uuid4().hex}"
    both.where(differs).write.parquet(path)
    changed = spark.read.parquet(path)

    new = changed.select(*requests.columns, *LIFESTYLE)
    old = changed.select(*requests.columns, *[F.col(f"old_{c}").alias(c) for c in LIFESTYLE])
    after = _append_predictions(spark, root, score_requests(spark, new, model, spec, tables))
    before = score_requests(spark, old, model, spec, tables).select("request_id", F.col(PROBABILITY).alias("old_probability"))
    joined = after.withColumnRenamed(PROBABILITY, "new_probability").join(before, "request_id")
    turned = (F.col("old_probability") > 0.5) != (F.col("new_probability") > 0.5)
    return joined.select(
        "request_id", "record_id", *LIFESTYLE, "old_probability", "new_probability", turned.alias("prediction_changed")
    )


def score_requests(
    spark: SparkSession, requests: DataFrame, model: FittedModel, spec: TrainingSetSpec, tables: dict[str, DataFrame]
) -> DataFrame:
    """Predictions for scoring requests: looked-up answers, score, probability, class."""
    keyed = requests.withColumn("id", F.col("record_id"))
    # Lifestyle answers are looked up and the score is derived, so the
    # requests must carry every other model input, numbers of any width.
    supplied_later = tuple(LIFESTYLE) + (LIFESTYLE_SCORE,)
    check_inputs(requests, model, skip=supplied_later, widen_numbers=True)
    scored = score_with_spec(
        spark, keyed, model, spec, tables, keep=["request_id", "record_id", *LIFESTYLE, LIFESTYLE_SCORE]
    )
    return scored.select(
        "request_id", "record_id", *LIFESTYLE, F.col(LIFESTYLE_SCORE).cast("int").alias(LIFESTYLE_SCORE), PROBABILITY, "prediction"
    )
