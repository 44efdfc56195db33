"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram is weighed by its naive Bayes log-count ratio (how much more
often toxic documents contain it than others) times a coefficient of a
logistic regression fitted on those scaled features.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from dxflow.llm.labelled import fold, sample
from dxflow.llm.words import mix

NGRAM = 5
FEATURES = 3000
REJECT_AT = 0.7


def ngrams(text: str | None, length: int = NGRAM) -> np.ndarray:
    """Hash of every run of ``length`` characters, A-Z lower-cased; the text
    is padded with one space on each side."""
    chars = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    chars = np.where((chars >= 65) & (chars <= 90), chars + np.uint64(32), chars)
    if len(chars) < length:
        return np.zeros(0, dtype=np.uint64)
    count = len(chars) - length + 1
    packed = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        packed = packed * np.uint64(0x5851F42D4C957F2D) + chars[k : k + count]
    return packed


@dataclass
class ToxicityModel:
    """Sorted n-gram hashes with their weights, and the bias."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, text: str | None) -> np.ndarray:
        """Positions of the model's n-grams that the text contains."""
        grams = ngrams(text)
        if not len(self.keys) or not len(grams):
            return np.zeros(0, dtype=np.int64)
        slots = self._slots()
        grams = grams[slots[(grams >> np.uint64(44)).astype(np.int64)]]
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        return np.unique(at[self.keys[at] == grams])

    def _slots(self) -> np.ndarray:
        """Which leading 20 bits occur among the keys; most n-grams end here."""
        if not hasattr(self, "_known"):
            self._known = np.zeros(1 << 20, dtype=bool)
            self._known[(self.keys >> np.uint64(44)).astype(np.int64)] = True
        return self._known

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; an empty text gets the score
        of a text without any known n-gram."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.present(text)].sum(), -40, 40))))


def fit(texts: list[str], labels: list[int], features: int = FEATURES) -> ToxicityModel:
    """Fit the classifier; with only one class, or no rows, every text gets
    that class's share (0 without rows)."""
    y = np.asarray(labels, dtype=np.float64)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 6.0 if len(y) and y[0] else -6.0)
    documents = [np.unique(ngrams(text)) for text in texts]
    toxic = [d for d, label in zip(documents, labels, strict=True) if label]
    keys, counts = np.unique(np.concatenate(documents), return_counts=True)
    bad_keys, bad_counts = np.unique(np.concatenate(toxic), return_counts=True)
    bad = np.zeros(len(keys))
    bad[np.searchsorted(keys, bad_keys)] = bad_counts
    good = counts - bad
    n_bad, n_good = y.sum(), len(y) - y.sum()
    ratio = np.log((bad + 1) / (n_bad + 2)) - np.log((good + 1) / (n_good + 2))
    # Keep the n-grams that tell most about the label (signed root of the chi-squared statistic).
    share = counts / len(y)
    strength = np.abs(bad / n_bad - good / n_good) / np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good) + 1e-12)
    kept = np.sort(np.argsort(-strength, kind="stable")[:features])
    model = ToxicityModel(keys[kept], np.zeros(len(kept)), 0.0)
    x = np.zeros((len(y), len(kept)), dtype=np.float32)
    for row, text in enumerate(texts):
        x[row, model.present(text)] = 1
    x *= ratio[kept].astype(np.float32)
    weight = np.where(y == 1, 0.5 / n_bad, 0.5 / n_good)
    beta, bias = _logistic(x, y, weight)
    return ToxicityModel(keys[kept], beta * ratio[kept], bias)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, l2: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weighted logistic regression with an L2 penalty by accelerated gradient steps."""
    beta = ahead = np.zeros(x.shape[1], dtype=np.float64)
    bias = bias_ahead = 0.0
    direction = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):
        direction = x.T @ (weight.astype(np.float32) * (x @ direction))
        size = float(np.linalg.norm(direction)) or 1.0
        direction /= size
    rate = 1 / (0.25 * (size + 1) + l2)
    for step in range(steps):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32) + bias_ahead, -40, 40))) - y)
        new = ahead - rate * (x.T @ error.astype(np.float32) + l2 * ahead)
        new_bias = bias_ahead - rate * error.sum()
        momentum = step / (step + 3)
        ahead, bias_ahead = new + momentum * (new - beta), new_bias + momentum * (new_bias - bias)
        beta, bias = new, new_bias
    return beta, float(bias)


def scored(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the toxicity probability of every whole text; null counts as empty.
    A column of the same name is replaced."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(text) for text in texts], dtype="float64")

    return docs.withColumn(column, toxicity(F.col("text")))


def fit_on_folds(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> ToxicityModel:
    """Fit on labelled documents outside the held-out fold."""
    return fit(*sample(docs, labels.where(fold(F.col("doc_id"), folds) != held_out), "toxic"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and 0/1 prediction of every document. ``held_out`` marks
    the third of the ids whose labels the model never sees (false for a null id)."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return scored(docs, fit_on_folds(docs, labels)).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"),
    )
