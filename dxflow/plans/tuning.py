"""Choosing the regularisation strength of the classifier by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, NUMERIC, TARGET
from dxflow.functions.hashing import hash_fold
from dxflow.operators.metrics import confusion_counts, with_binary_metrics
from dxflow.operators.model import PROBABILITY, EncodedRows, encoded_rows
from dxflow.plans.preparation import prepared_table
from dxflow.plans.training import _evaluate_and_record, _params, _solver
from dxflow.session import job_dir

STRENGTHS = (0.001, 0.03, 1.0)
FOLDS = 3
FOLD = "_fold"


def cross_validated(
    rows: DataFrame,
    strengths: Sequence[float],
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    params: dict | None = None,
    folds: int = FOLDS,
) -> DataFrame:
    """How well each inverse regularisation strength ``C`` predicts rows that the model
    has not seen: ``n_rows``, the mean ``log_loss``, ``f1`` of class 1, and ``is_best``
    for the smallest loss (ties to the smallest ``C``).

    A row's fold depends on its ``id`` alone. Category values are learned without the
    fold that is held out: one that only this fold has gets no weight.
    """
    with encoded_rows(with_folds(rows, folds), categorical, numeric, label, keep=[FOLD]) as encoded:
        return compare_strengths(encoded, strengths, params, folds)


def with_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    return rows.withColumn(FOLD, hash_fold(F.col("id"), folds))


def compare_strengths(
    encoded: EncodedRows, strengths: Sequence[float], params: dict | None = None, folds: int = FOLDS
) -> DataFrame:
    """The result of ``cross_validated`` for encoded rows with their fold."""
    scored = []
    for fold in range(folds):
        held_out = encoded.data.where(F.col(FOLD) == fold)
        for C in sorted(set(strengths)):
            model = encoded.fit({**(params or {}), "C": C}, F.col(FOLD) != fold)
            likely = vector_to_array(F.col("_probability"))[1].alias(PROBABILITY)
            scored.append(model.logistic.transform(held_out).select("_label", likely, F.lit(float(C)).alias("C")))
    rows = reduce(DataFrame.unionByName, scored).withColumn("prediction", (F.col(PROBABILITY) > 0.5).cast("long"))
    own = F.when(F.col("_label") == 1, F.col(PROBABILITY)).otherwise(1 - F.col(PROBABILITY))
    log_loss = F.avg(-F.ln(own)).alias("log_loss")
    measured = with_binary_metrics(confusion_counts(rows, "_label", "prediction", ["C"], [log_loss]))
    # One row per strength.
    found = measured.select("C", F.col("n").alias("n_rows"), "log_loss", "f1").collect()
    best = min(found, key=lambda row: (row["log_loss"], row["C"]), default=None)
    return rows.sparkSession.createDataFrame(
        [(*row, row is best) for row in found], "C double, n_rows long, log_loss double, f1 double, is_best boolean"
    )


def tune_regularisation(
    spark: SparkSession,
    data_dir: str,
    strengths: Sequence[float] = STRENGTHS,
    warehouse: str | None = None,
    params: dict | None = None,
    tags: dict | None = None,
) -> DataFrame:
    """Compare regularisation strengths on the train rows, then fit the model with the
    best one on all of them and record the run with its metrics on the test rows, which
    take no part in the choice. Returns the comparison."""
    root = warehouse or job_dir(spark, "tune_regularisation")
    prepared = prepared_table(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = prepared.where(F.col("split") == "train")
        with encoded_rows(with_folds(train), CATEGORICAL, NUMERIC, TARGET, keep=[FOLD], cached=True) as encoded:
            compared = compare_strengths(encoded, strengths, params)
            chosen = _params({**(params or {}), "C": compared.where("is_best").first()["C"]})
            model = encoded.fit(_solver(chosen))
        _evaluate_and_record(spark, data_dir, root, "basic", model, prepared.where("split = 'test'"), chosen, tags=tags)
    finally:
        prepared.unpersist()
    return compared
