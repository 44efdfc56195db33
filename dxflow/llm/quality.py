"""Quality scores from a small convolutional network over bytes, in numpy.

The text's bytes are cut into chunks that overlap by a filter's width, so no
position is lost. Learned filters slide over each chunk, the strongest
response of every filter in a chunk is kept, and the mean over the chunks is
combined into one probability. The whole document is read, whatever its
length, a few chunks at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from dxflow.llm.labelled import fold, sample
from dxflow.llm.words import as_bytes

WIDTH = 6
FILTERS = 12
CHUNK = 256
BLOCK = 64
GOOD_AT = 0.7


@dataclass
class ByteNetwork:
    """``taps[k]`` has the contribution of each byte value at offset ``k`` of a
    filter; ``combine`` and ``bias`` turn the pooled responses into a logit."""

    taps: np.ndarray
    offset: np.ndarray
    combine: np.ndarray
    bias: float

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk and filter, the largest response and its position."""
        if len(data) < WIDTH:
            data = np.concatenate([data, np.full(WIDTH - len(data), 32, np.uint8)])
        count = len(data) - WIDTH + 1
        best, where = [], []
        for start in range(0, count, CHUNK * BLOCK):
            part = data[start : min(start + CHUNK * BLOCK, count) + WIDTH - 1]
            n = len(part) - WIDTH + 1
            response = self.taps[0].take(part[:n], axis=0)
            for k in range(1, WIDTH):
                response += self.taps[k].take(part[k : k + n], axis=0)
            full = n // CHUNK * CHUNK
            pieces = [response[:full].reshape(-1, CHUNK, FILTERS)] if full else []
            if full < n:
                pieces.append(response[None, full:])
            for piece, first in zip(pieces, [0, full] if full else [full], strict=False):
                at = piece.argmax(axis=1) if self._training else None
                best.append(piece.max(axis=1))
                if at is not None:
                    where.append(at + (start + first + CHUNK * np.arange(len(piece)))[:, None])
        return np.maximum(np.concatenate(best) + self.offset, 0), np.concatenate(where) if where else np.zeros((0, FILTERS), int)

    _training = False

    def score(self, text: str | None) -> float:
        """Probability of good quality; an empty text is scored as blanks."""
        logit = self.pooled(as_bytes(text))[0].mean(axis=0) @ self.combine + self.bias
        return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))


def fit(texts: list[str], labels: list[int], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Train filters and combination together by gradient steps (Adam); only
    the strongest position of each filter in a chunk receives a gradient. With
    one class only, or no rows, every text gets that class."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS), 0.0
    )
    y = np.asarray(labels, dtype=np.float64)
    if not len(y) or y.min() == y.max():
        network.combine[:] = 0
        network.bias = 6.0 if len(y) and y[0] else -6.0
        return network
    network._training = True
    data = [as_bytes(text) for text in texts]
    data = [np.concatenate([d, np.full(max(0, WIDTH - len(d)), 32, np.uint8)]) for d in data]
    groups = [np.flatnonzero(y == value) for value in (0, 1)]
    values = [network.taps, network.offset, network.combine, np.zeros(1)]
    moments = [(np.zeros_like(v, dtype=np.float32), np.zeros_like(v, dtype=np.float32)) for v in values]
    step, batch = 0, 32
    rounds = max(40, -(-len(y) // batch))
    for epoch in range(epochs):
        for _ in range(rounds):
            chosen = np.concatenate([rng.choice(group, batch // 2) for group in groups])
            gradients = [np.zeros_like(v, dtype=np.float32) for v in values]
            for row in chosen:
                piece = data[row]
                if rng.random() < 0.3:  # short texts are rare, so some documents also serve as a short piece
                    length = int(rng.integers(WIDTH, CHUNK))
                    piece = piece[(at := int(rng.integers(0, max(1, len(piece) - length)))) : at + length]
                active, where = network.pooled(piece)
                mean = active.mean(axis=0)
                error = (1 / (1 + np.exp(-np.clip(mean @ network.combine + values[3][0], -40, 40))) - y[row]) / batch
                gradients[2] += error * mean
                gradients[3] += error
                back = (error * network.combine / len(active) * (active > 0)).astype(np.float32)
                gradients[1] += back.sum(axis=0)
                filters = np.broadcast_to(np.arange(FILTERS), where.shape)
                for k in range(WIDTH):
                    np.add.at(gradients[0][k], (piece[where + k], filters), back)
            step += 1
            rate = 0.02 * (1 - epoch / epochs)
            for value, gradient, (first, second) in zip(values, gradients, moments, strict=True):
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                value -= (rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)).astype(value.dtype)
    network.bias = float(values[3][0])
    network._training = False
    return network


def scored(docs: DataFrame, network: ByteNetwork, column: str = "score") -> DataFrame:
    """Add the quality probability of every whole text; null counts as empty.
    A column of the same name is replaced."""

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([network.score(text) for text in texts], dtype="float64")

    return docs.withColumn(column, quality(F.col("text")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and 0/1 prediction of every document. ``held_out`` marks
    the quarter of the ids whose labels the network never sees (false for a null id)."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).where(fold(F.col("doc_id"), 4) != 2)
    network = fit(*sample(docs, labels, "quality", per_class=600, max_chars=20_000))
    return scored(docs, network).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_AT).cast("int").alias("predicted"),
    )
