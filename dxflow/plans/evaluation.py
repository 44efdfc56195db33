"""Evaluation and profiling jobs over the current records.

The metric jobs score a fixed stand-in rule (a low cognitive test score
predicts a positive diagnosis), so their results depend only on the data and
can be checked exactly; the trained models reuse the same metric operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, NUMERIC, TARGET
from dxflow.functions.labels import binarize_label
from dxflow.functions.numbers import parse_numeric
from dxflow.operators import metrics
from dxflow.operators.latest import current_lines
from dxflow.operators.profile import profile
from dxflow.sources.tables import read_table

# Stand-in rule: a parsed cognitive test score below this predicts class 1.
STAND_IN_SCORE_CUTOFF = 60


def stand_in_prediction(score_text: Column) -> Column:
    """1 when the parsed score is below the cut-off, else 0 (null gives 0)."""
    return F.coalesce((parse_numeric(score_text) < F.lit(STAND_IN_SCORE_CUTOFF)).cast("long"), F.lit(0).cast("long"))


def _scored_current(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_lines(read_table(spark, data_dir, "assessments"))
    return current.select(
        "country",
        binarize_label(F.col(TARGET)).alias("label"),
        stand_in_prediction(F.col("cognitive_test_score")).alias("prediction"),
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of class 1 for the stand-in rule."""
    return metrics.binary_metrics(_scored_current(spark, data_dir), "label", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged metrics of the stand-in rule."""
    return metrics.classification_report(_scored_current(spark, data_dir), "label", "prediction")


def metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary metrics of the stand-in rule per country value as given.

    Country sizes are skewed; the group-by aggregates partially before the
    shuffle, so a large country costs one row per map task.
    """
    counts = metrics.confusion_counts(_scored_current(spark, data_dir), "label", "prediction", by=["country"])
    return metrics.with_binary_metrics(counts).select("country", "n", "tp", "fp", "fn", "precision", "recall", "f1")


def _profile_input(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_lines(read_table(spark, data_dir, "assessments"))
    return current.select(*[parse_numeric(F.col(c)).alias(c) for c in NUMERIC], *CATEGORICAL, TARGET)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every feature column of the current records."""
    return profile(_profile_input(spark, data_dir), NUMERIC, [*CATEGORICAL, TARGET])


def profile_columns_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Bounded-memory profile: approximate quartiles (rank error about
    1/``accuracy``) from fixed-size summaries; the rest exact."""
    return profile(_profile_input(spark, data_dir), NUMERIC, [*CATEGORICAL, TARGET], approx=True, accuracy=accuracy)
