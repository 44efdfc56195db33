"""Training, evaluation, registration and scoring jobs.

Three model variants share one path: the basic model (one-hot categoricals
and unscaled numerics), the probability model (the same fit, scored with its
positive-class probability) and the lookup model (lifestyle answers looked up
by record id plus the derived lifestyle score). Training records a run row,
saves the fitted pipeline and registers a model version that the
``latest-model`` alias resolves to.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxflow.config import (
    CATEGORICAL,
    EXPLORATION_TEST_SIZE,
    LIFESTYLE,
    LIFESTYLE_SCORE,
    NUMERIC,
    SEED,
    TARGET,
    TEST_SIZE,
)
from dxflow.functions.lifestyle import FUNCTION_NAME, FUNCTION_SQL, register_lifestyle_function
from dxflow.operators import metrics
from dxflow.operators.encoding import collect_vocabularies, design_entries, design_names, encoding_stages, index_stages, vocabulary_table
from dxflow.operators.lookup import FeatureFunction, FeatureLookup, TrainingSetSpec, build_training_set
from dxflow.operators.model import FittedModel, complete_rows, fit_logistic, predict
from dxflow.operators.profile import profile
from dxflow.plans.features import MERGED_TABLE, merge_lifestyle_updates
from dxflow.plans.history import register_model_version, schema_check, spark_type_name
from dxflow.plans.preparation import EXACT_SPLIT, prepared_table
from dxflow.session import job_dir
from dxflow.sources import loads
from dxflow.sources.tables import RUNS, read_table

EXPERIMENT = "/experiments/diagnosis"
MODEL_NAMES = {
    "basic": "diagnosis_basic",
    "probability": "diagnosis_custom",
    "lookup": "diagnosis_lookup",
}
LOOKUP_NUMERIC = [*NUMERIC, LIFESTYLE_SCORE]


def _prepared(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    return prepared_table(spark, data_dir, test_size, seed)


def _fitting_rows(prepared: DataFrame) -> DataFrame:
    train = prepared.where(F.col("split") == "train")
    return train.where(complete_rows(train, NUMERIC))


def fit_basic(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED, params=None) -> tuple[FittedModel, DataFrame]:
    """Fit the basic model on the train split; returns it and the prepared rows."""
    prepared = _prepared(spark, data_dir, test_size, seed)
    model = fit_logistic(prepared.where(F.col("split") == "train"), CATEGORICAL, NUMERIC, TARGET, params)
    return model, prepared


def evaluate(model: FittedModel, test: DataFrame) -> DataFrame:
    """One row of counts and class-1 metrics on test rows with complete numerics."""
    usable = test.where(complete_rows(test, model.numeric))
    scored = predict(model, usable, keep=["id", TARGET])
    counts = metrics.with_binary_metrics(metrics.confusion_counts(scored, TARGET, "prediction"))
    return counts.select(F.col("n").alias("n_test"), "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def input_schema_json(model: FittedModel, types: dict[str, str] | None = None) -> str:
    """The model's input columns and types as saved with a run."""
    types = types or {}
    inputs = [{"name": c, "type": "string"} for c in model.categorical]
    inputs += [{"name": c, "type": types.get(c, "double")} for c in model.numeric]
    return json.dumps({"inputs": inputs})


def record_run(
    spark: SparkSession,
    warehouse: str,
    model: FittedModel,
    result: dict,
    data_version: int,
    params: dict,
    experiment: str = EXPERIMENT,
    tags: dict | None = None,
    run_id: str | None = None,
    started: dt.datetime | None = None,
    spec: TrainingSetSpec | None = None,
) -> DataFrame:
    """Save the model and append its run row (tags, parameters, holdout
    metrics, data version, input schema and model path) to the runs table
    under ``warehouse``. Returns the appended row."""
    run_id = run_id or uuid.uuid4().hex
    model_path = f"{warehouse}/models/{run_id}"
    model.save(model_path)
    if spec is not None:
        _save_text(spark, f"{model_path}/training_set_spec", spec.to_json())
    now = dt.datetime.now(dt.timezone.utc)
    row = (
        run_id,
        experiment,
        "FINISHED",
        started or now,
        now,
        dict(tags or {}),
        {k: str(v) for k, v in params.items()},
        {k: float(result[k]) for k in ("precision", "recall", "f1")},
        "train_set",
        int(data_version),
        input_schema_json(model, {c: "int" for c in model.numeric if c == LIFESTYLE_SCORE}),
        model_path,
    )
    return loads.append(spark.createDataFrame([row], RUNS).coalesce(1), warehouse, "runs", loads.new_load())


def _save_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def _load_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def _data_version(spark: SparkSession, data_dir: str) -> int:
    return int(read_table(spark, data_dir, "assessments").agg(F.max("batch_id")).first()[0] or 0)


RESULT_SCHEMA = (
    "n_train long, n_test long, tp long, fp long, fn long, tn long, precision double, recall double, f1 double"
)


def _evaluate_and_record(
    spark, data_dir, warehouse, kind, model, test, params, spec=None, tags=None, split=EXACT_SPLIT, data_version=None
) -> tuple[dict, str]:
    """Evaluate on ``test`` and record the run (saving the model) with the caller's
    ``tags``; returns the metrics row and the run id."""
    started = dt.datetime.now(dt.timezone.utc)
    result = evaluate(model, test).first().asDict()
    result["n_train"] = model.n_fit
    version = _data_version(spark, data_dir) if data_version is None else data_version
    run = record_run(
        spark, warehouse, model, result, version, {**params, "split": split},
        experiment=f"{EXPERIMENT}-{kind}", tags={"model_type": kind, **(tags or {})}, started=started, spec=spec,
    )
    return result, run.first()["run_id"]


def _train_and_record(spark, data_dir, warehouse, kind, model, test, params, spec=None, tags=None) -> tuple[dict, str]:
    """``_evaluate_and_record``, then register the run as the next version."""
    result, run_id = _evaluate_and_record(spark, data_dir, warehouse, kind, model, test, params, spec, tags)
    register_model_version(spark, data_dir, MODEL_NAMES[kind], run_id, warehouse=warehouse, tags=tags)
    return result, run_id


def _result_frame(spark: SparkSession, result: dict) -> DataFrame:
    names = [f.split()[0] for f in RESULT_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(result[n] for n in names)], RESULT_SCHEMA)


def _params(params) -> dict:
    out = {"model_type": "LogisticRegression with OneHotEncoding", "C": 1.0, "max_iter": 10000}
    out.update(params or {})
    return out


def _solver(params: dict) -> dict:
    return {k: v for k, v in params.items() if k != "model_type"}


def train_basic_classifier(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, params=None, tags: dict | None = None
) -> DataFrame:
    """Fit on train, evaluate on test, record the run, save the model and
    register a version. Returns one row of counts and metrics."""
    root = warehouse or job_dir(spark, "train_basic_classifier")
    p = _params(params)
    prepared = _prepared(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_logistic(prepared.where(F.col("split") == "train"), CATEGORICAL, NUMERIC, TARGET, _solver(p), cached=True)
        result, _ = _train_and_record(spark, data_dir, root, "basic", model, prepared.where(F.col("split") == "test"), p, tags=tags)
    finally:
        prepared.unpersist()
    return _result_frame(spark, result)


def record_training_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Train the basic model and return the run row appended to the run log."""
    root = warehouse or job_dir(spark, "record_training_run")
    train_basic_classifier(spark, data_dir, warehouse=root)
    return loads.saved(spark, root, "runs").drop(loads.LOAD)


def train_probability_classifier(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, params=None, tags: dict | None = None
) -> DataFrame:
    """Fit, record and register the model scored by probability, reload it
    as saved, and score every test row with complete numerics."""
    root = warehouse or job_dir(spark, "train_probability_classifier")
    return scored_test_rows(spark, data_dir, root, params, tags).drop(TARGET)


def scored_test_rows(spark: SparkSession, data_dir: str, root: str, params=None, tags: dict | None = None) -> DataFrame:
    """The rows of ``train_probability_classifier`` with their label."""
    p = _params(params)
    prepared = _prepared(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_logistic(prepared.where(F.col("split") == "train"), CATEGORICAL, NUMERIC, TARGET, _solver(p), cached=True)
        test = prepared.where(F.col("split") == "test")
        _, run_id = _train_and_record(spark, data_dir, root, "probability", model, test, p, tags=tags)
        saved = FittedModel.load(spark, f"{root}/models/{run_id}")
        out = f"{root}/test_predictions/{run_id}"
        predict(saved, test.where(complete_rows(test, NUMERIC)), keep=["id", TARGET]).write.mode("errorifexists").parquet(out)
    finally:
        prepared.unpersist()
    return spark.read.parquet(out)


def fit_logistic_coefficients(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Coefficient of every design column, plus the intercept."""
    model, _ = fit_basic(spark, data_dir, params={"C": C, "max_iter": 10000})
    return spark.createDataFrame(model.coefficients(), "feature string, coefficient double")


def _ranked(spark: SparkSession, data_dir: str, k: int, by_magnitude: bool) -> DataFrame:
    coefs = fit_logistic_coefficients(spark, data_dir).where(F.col("feature") != "intercept")
    order = [F.abs("coefficient").desc(), F.col("feature")] if by_magnitude else [F.col("coefficient"), F.col("feature")]
    top = coefs.orderBy(*order).limit(int(k))
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "coefficient")


def rank_coefficients(spark: SparkSession, data_dir: str, k: int = 80) -> DataFrame:
    """The ``k`` smallest signed coefficients, most negative first."""
    return _ranked(spark, data_dir, k, by_magnitude=False)


def rank_coefficients_by_magnitude(spark: SparkSession, data_dir: str, k: int = 80) -> DataFrame:
    """The ``k`` coefficients of largest absolute value."""
    return _ranked(spark, data_dir, k, by_magnitude=True)


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of each categorical feature on the fitting rows, in encoding order."""
    return vocabulary_table(_fitting_rows(_prepared(spark, data_dir)), CATEGORICAL)


def design_matrix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and name of every design column."""
    vocab = collect_vocabularies(one_hot_vocabulary(spark, data_dir), CATEGORICAL)
    names = design_names(vocab, CATEGORICAL, NUMERIC)
    return spark.createDataFrame(list(enumerate(names)), "position int, name string")


def design_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero design entries of every prepared row with complete numerics."""
    prepared = _prepared(spark, data_dir)
    vocab = collect_vocabularies(vocabulary_table(_fitting_rows(prepared), CATEGORICAL), CATEGORICAL)
    rows = prepared.where(complete_rows(prepared, NUMERIC))
    indexer = PipelineModel(stages=index_stages(encoding_stages(vocab, CATEGORICAL, NUMERIC)))
    return design_entries(indexer.transform(rows), vocab, CATEGORICAL, NUMERIC)


def _predict_test(spark: SparkSession, data_dir: str, warehouse: str | None, job: str) -> DataFrame:
    root = warehouse or job_dir(spark, job)
    model, prepared = fit_basic(spark, data_dir)
    path = f"{root}/models/{uuid.uuid4().hex}"
    model.save(path)
    saved = FittedModel.load(spark, path)
    test = prepared.where(F.col("split") == "test")
    check_inputs(test, saved)
    return predict(saved, test, keep=["id"])


NUMERIC_TYPES = ("int", "long", "float", "double")


def check_inputs(
    df: DataFrame,
    model: FittedModel,
    types: dict[str, str] | None = None,
    skip: tuple[str, ...] = (),
    widen_numbers: bool = False,
) -> None:
    """Raise when a model input is missing from ``df`` or has another type.

    ``skip`` names inputs that are supplied later (looked up or derived);
    with ``widen_numbers`` any numeric type is accepted for a numeric input,
    since the encoder reads numbers as doubles.
    """
    spark = df.sparkSession
    inputs = [d for d in json.loads(input_schema_json(model, types))["inputs"] if d["name"] not in skip]
    expected = spark.createDataFrame([(d["name"], d["type"]) for d in inputs], "name string, type string")
    actual = spark.createDataFrame([(f.name, spark_type_name(f.dataType)) for f in df.schema.fields], "name string, type string")
    result = schema_check(expected, actual)
    bad = result.where(F.col("status") == "missing")
    mismatch = result.where(F.col("status") == "type_mismatch")
    if widen_numbers:
        both_numeric = F.col("expected_type").isin(*NUMERIC_TYPES) & F.col("actual_type").isin(*NUMERIC_TYPES)
        mismatch = mismatch.where(~both_numeric)
    problems = bad.unionByName(mismatch).collect()
    if problems:
        raise ValueError(f"input does not match the model's schema: {[tuple(r) for r in problems]}")


def predict_class(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Class of every test row from the saved and reloaded model."""
    return _predict_test(spark, data_dir, warehouse, "predict_class").select("id", "prediction")


def predict_probability(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Positive probability and class of every test row."""
    return _predict_test(spark, data_dir, warehouse, "predict_probability")


def holdout_classification_report(spark: SparkSession, data_dir: str, test_size: float = EXPLORATION_TEST_SIZE) -> DataFrame:
    """Classification report of the model on the exploration holdout."""
    model, prepared = fit_basic(spark, data_dir, test_size=test_size)
    test = prepared.where(F.col("split") == "test")
    scored = predict(model, test.where(complete_rows(test, NUMERIC)), keep=["id", TARGET])
    return metrics.classification_report(scored, TARGET, "prediction")


def explore_assessments(spark: SparkSession, data_dir: str, k: int = 80) -> DataFrame:
    """Exploratory pass as one long table (section, item, statistic, value):
    the profile of the current records, the classification report of a
    model fitted on a 0.33 holdout split, and its ``k`` smallest coefficients."""
    from dxflow.plans.evaluation import _profile_input

    prof = profile(_profile_input(spark, data_dir), NUMERIC, [*CATEGORICAL, TARGET])
    stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max", "unique", "freq"]
    prof_long = prof.select(
        F.lit("profile").alias("section"),
        F.col("column").alias("item"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])),
    ).where(F.col("value").isNotNull())
    # Fitting and testing share the prepared rows; of the report, a few rows are kept.
    prepared = _prepared(spark, data_dir, EXPLORATION_TEST_SIZE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_logistic(prepared.where(F.col("split") == "train"), CATEGORICAL, NUMERIC, TARGET, cached=True)
        test = prepared.where(F.col("split") == "test")
        scored = predict(model, test.where(complete_rows(test, NUMERIC)), keep=["id", TARGET])
        found = metrics.classification_report(scored, TARGET, "prediction")
        report = spark.createDataFrame(found.collect(), found.schema)
    finally:
        prepared.unpersist()
    report_long = report.select(
        F.lit("classification_report").alias("section"),
        F.col("row").alias("item"),
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in ("precision", "recall", "f1", "support")])
        ),
    ).where(F.col("value").isNotNull())
    coefs = spark.createDataFrame(model.coefficients(), "feature string, coefficient double").where(F.col("feature") != "intercept")
    smallest = coefs.orderBy("coefficient", "feature").limit(int(k)).select(
        F.lit("coefficients").alias("section"), F.col("feature").alias("item"), F.lit("coefficient").alias("statistic"), F.col("coefficient").alias("value")
    )
    return prof_long.unionByName(report_long).unionByName(smallest)


# Lookup model ---------------------------------------------------------------------------


def lifestyle_spec() -> TrainingSetSpec:
    """Lookups and functions of the lookup model: the three lifestyle answers by
    id from the warehouse's feature table, and the lifestyle score. The table is
    named, not copied, so a saved model reads the answers as they are now."""
    return TrainingSetSpec(
        lookups=(FeatureLookup(table=MERGED_TABLE, features=tuple(LIFESTYLE), lookup_key="id", table_key="id"),),
        functions=(FeatureFunction(name=FUNCTION_NAME, inputs=("physical_activity_level",), output=LIFESTYLE_SCORE, definition=FUNCTION_SQL),),
        exclude=("update_timestamp_utc",),
        label=TARGET,
    )


def fit_lookup(spark: SparkSession, data_dir: str, warehouse: str, params=None) -> tuple[FittedModel, TrainingSetSpec, DataFrame]:
    """Fit the lookup model; train and test get the same lookups and score.

    The assembled rows come back cached for the evaluation that follows;
    the caller releases them.
    """
    register_lifestyle_function(spark)
    spec = lifestyle_spec()
    tables = {MERGED_TABLE: merge_lifestyle_updates(spark, data_dir, warehouse)}
    assembled = build_training_set(spark, _prepared(spark, data_dir), spec, tables).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_logistic(assembled.where(F.col("split") == "train"), CATEGORICAL, LOOKUP_NUMERIC, TARGET, params, cached=True)
    return model, spec, assembled


def train_lookup_classifier(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, params=None, tags: dict | None = None
) -> DataFrame:
    """Train with looked-up lifestyle answers and the lifestyle score,
    evaluate on test rows prepared the same way, record and register."""
    root = warehouse or job_dir(spark, "train_lookup_classifier")
    with trained_lookup_model(spark, data_dir, root, params, tags) as (_model, _spec, _assembled, result):
        return _result_frame(spark, result)


@contextmanager
def trained_lookup_model(
    spark: SparkSession, data_dir: str, warehouse: str, params=None, tags: dict | None = None
) -> Iterator[tuple[FittedModel, TrainingSetSpec, DataFrame, dict]]:
    """The model that ``train_lookup_classifier`` registers, its spec, the train and test
    rows it was fitted and tested on, cached meanwhile, and its metrics."""
    p = _params(params)
    model, spec, assembled = fit_lookup(spark, data_dir, warehouse, _solver(p))
    try:
        test = assembled.where(F.col("split") == "test")
        result, _ = _train_and_record(spark, data_dir, warehouse, "lookup", model, test, p, spec=spec, tags=tags)
        yield model, spec, assembled, result
    finally:
        assembled.unpersist()
