"""L2-regularised binary logistic regression as an MLlib model, with the encoder.

The fitted objective is ``C * sum(log-loss) + 0.5 * |w|^2`` with an
unpenalised intercept. Newton's method finds the optimum in a few passes over the
rows, whatever their number.

Encoders too wide for it are fitted by MLlib's own solver. MLlib minimises
``mean(log-loss) + 0.5 * regParam * |w|^2``; dividing the first objective by ``C * n``
shows they share the optimum when ``regParam = 1 / (C * n)``, ``elasticNetParam = 0``
and ``standardization = False``.

The executors add up derivatives over cached, encoded rows; the driver holds
only the vocabularies, the coefficients and those sums.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dxflow.config import C as DEFAULT_C
from dxflow.config import MAX_ITER
from dxflow.operators import newton
from dxflow.operators.encoding import collect_vocabularies, design_names, encoding_stages, vocabulary_table

TOLERANCE = 1e-10
ROWS_PER_PARTITION = 50_000
PROBABILITY = "positive_diagnosis_probability"
ALLOWED_PARAMS = {"C", "max_iter", "tol", "fit_intercept"}


class SingleClassLabel(ValueError):
    """The fitting rows carry only one label value; the fit has no optimum."""


@dataclass
class FittedModel:
    """A fitted pipeline with the names of its design columns."""

    pipeline: PipelineModel
    names: list[str]
    categorical: list[str]
    numeric: list[str]
    label: str
    n_fit: int

    @property
    def logistic(self):
        return self.pipeline.stages[-1]

    def coefficients(self) -> list[tuple[str, float]]:
        coef = self.logistic.coefficients.toArray().tolist()
        return list(zip(self.names, coef)) + [("intercept", float(self.logistic.intercept))]

    def save(self, path: str) -> None:
        """Save the encoder and classifier as one pipeline, with the design
        names and roles alongside."""
        self.pipeline.write().save(path)
        meta = {
            "names": self.names,
            "categorical": self.categorical,
            "numeric": self.numeric,
            "label": self.label,
            "n_fit": self.n_fit,
        }
        _write_text(path + "/dxflow_model.json", json.dumps(meta))

    @staticmethod
    def load(spark, path: str) -> "FittedModel":
        meta = json.loads(_read_text(spark, path + "/dxflow_model.json"))
        return FittedModel(
            pipeline=PipelineModel.load(path),
            names=meta["names"],
            categorical=meta["categorical"],
            numeric=meta["numeric"],
            label=meta["label"],
            n_fit=meta["n_fit"],
        )


def _write_text(path: str, text: str) -> None:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def _read_text(spark, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def complete_rows(df: DataFrame, numeric: Sequence[str]) -> Column:
    """True when every numeric input is non-null."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull()
    return cond


def solver_params(params: dict | None) -> dict:
    """Translate configured parameters (``C``, ``max_iter``, ``tol``,
    ``fit_intercept``); unknown keys are an error."""
    params = dict(params or {})
    unknown = set(params) - ALLOWED_PARAMS
    if unknown:
        raise ValueError(f"unsupported logistic regression parameters: {sorted(unknown)}")
    return {
        "C": float(params.get("C", DEFAULT_C)),
        "max_iter": int(params.get("max_iter", MAX_ITER)),
        "tol": float(params.get("tol", TOLERANCE)),
        "fit_intercept": bool(params.get("fit_intercept", True)),
    }


def fit_logistic(
    train: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    params: dict | None = None,
    cached: bool = False,
) -> FittedModel:
    """Fit vocabulary, encoder and classifier on the rows with complete numerics.
    ``cached`` tells that ``train`` comes from rows that are cached already.

    Raises ``SingleClassLabel`` when only one label value is present.
    """
    with encoded_rows(train, categorical, numeric, label, cached=cached) as encoded:
        return encoded.fit(params)


@dataclass
class EncodedRows:
    """Cached rows with their design vector in ``features`` and ``_label``, for any
    number of fits."""

    data: DataFrame
    encoder: PipelineModel
    names: list[str]
    categorical: list[str]
    numeric: list[str]
    label: str

    def fit(self, params: dict | None = None, where: Column | None = None) -> FittedModel:
        """The model of the rows that meet ``where``. A category that none of them has
        gets the coefficient 0, as if the encoder didn't know it."""
        p = solver_params(params)
        rows = self.data if where is None else self.data.where(where)
        counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == 1.0).alias("pos")).first()
        n, pos = int(counts["n"]), int(counts["pos"])
        if n == 0 or pos == 0 or pos == n:
            raise SingleClassLabel(f"{n} fitting rows with {pos} positives: both classes are needed")
        if len(self.names) <= newton.WIDEST:
            odds = math.log(pos / (n - pos))
            found = newton.minimise(rows, len(self.names), p["C"], odds, p["fit_intercept"], p["tol"], p["max_iter"])
            classifier = _classifier(rows.sparkSession, _solver(p, n), found[:-1], found[-1])
        else:
            classifier = _solver(p, n).fit(rows.select("features", "_label"))
        stages = [*self.encoder.stages, classifier]
        return FittedModel(PipelineModel(stages=stages), self.names, self.categorical, self.numeric, self.label, n)


@contextmanager
def encoded_rows(
    train: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    keep: Sequence[str] = (),
    cached: bool = False,
) -> Iterator[EncodedRows]:
    """The rows with complete numerics, encoded once with the categories they have, and
    their columns ``keep``."""
    rows = train.where(complete_rows(train, numeric))
    rows = rows.select(*categorical, *numeric, F.col(label).cast("double").alias("_label"), *keep)
    # Read for the count, the vocabulary and the encoding: kept once instead of
    # re-running the plan that produced them.
    if not cached:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    encoded = None
    try:
        n = rows.count()
        vocab = collect_vocabularies(vocabulary_table(rows, categorical), categorical) if categorical else {}
        encoder = Pipeline(stages=encoding_stages(vocab, categorical, numeric)).fit(rows)
        # Partitions sized by rows, so that small fits do not pay per-task
        # overhead on every solver iteration and large ones spread out.
        parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
        encoded = encoder.transform(rows).select("features", "_label", *keep).repartition(parts)
        encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
        # The solver reads the encoded rows only, so the memory of the others is released.
        encoded.count()
        if not cached:
            rows.unpersist()
        yield EncodedRows(encoded, encoder, design_names(vocab, categorical, numeric), list(categorical), list(numeric), label)
    finally:
        if not cached:
            rows.unpersist()
        if encoded is not None:
            encoded.unpersist()


def _solver(p: dict, n: int) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="_label",
        predictionCol="_prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        regParam=1.0 / (p["C"] * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=p["fit_intercept"],
        maxIter=p["max_iter"],
        tol=p["tol"],
        threshold=0.5,
    )


def _classifier(spark: SparkSession, solver: LogisticRegression, coefficients: np.ndarray, intercept: float) -> LogisticRegressionModel:
    """MLlib's model with these coefficients. It has no constructor for them, but a
    solver whose bounds leave no choice returns them, from any rows of both classes."""
    width = len(coefficients)
    exact, constant = Matrices.dense(1, width, coefficients.tolist()), Vectors.dense([intercept])
    fixed = solver.copy().setMaxIter(0).setLowerBoundsOnCoefficients(exact).setUpperBoundsOnCoefficients(exact)
    if solver.getFitIntercept():
        fixed = fixed.setLowerBoundsOnIntercepts(constant).setUpperBoundsOnIntercepts(constant)
    rows = [(Vectors.dense([float(label)] * width), float(label)) for label in (0, 1)]
    return fixed.fit(spark.createDataFrame(rows, ["features", "_label"]).coalesce(1))


def predict(model: FittedModel, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` columns plus the positive probability and the class (1 when
    the probability is strictly above 0.5). Rows with a null numeric get
    null for both; every input row gives one output row."""
    scored = model.pipeline.transform(df)
    ok = complete_rows(df, model.numeric)
    prob = vector_to_array(F.col("_probability"))[1]
    return scored.select(
        *keep,
        F.when(ok, prob).alias(PROBABILITY),
        F.when(ok, (prob > F.lit(0.5)).cast("long")).alias("prediction"),
    )
