"""Newton's method for the L2-regularised binary logistic regression.

Every step reads all rows once and solves for the coefficients exactly where the
objective is nearly quadratic. A handful of steps is enough at any number of rows,
while methods that use gradients alone need more and more of them: the more rows, the
less the penalty weighs, which is all that tells one-hot columns and the intercept
apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most design columns: every task holds a matrix with a row and a column for each.
WIDEST = 2_000
# A step that makes the objective worse by more than rounding does is halved.
ROUNDING = 1e-9


def minimise(rows: DataFrame, width: int, C: float, start: float, fit_intercept: bool, tol: float, max_iter: int) -> np.ndarray:
    """The ``width`` coefficients and the intercept that minimise ``C * sum(log-loss) +
    0.5 * |w|^2`` over ``rows`` with a vector ``features`` and a 0/1 ``_label``.

    ``start`` is the first intercept. The last step is one that is expected to improve
    the objective by less than ``tol``.
    """
    free = width + fit_intercept
    penalty = np.append(np.ones(width), 0.0)
    at = np.append(np.zeros(width), start if fit_intercept else 0.0)
    step, before = np.zeros(width + 1), np.inf
    for _ in range(max_iter):
        loss, gradient, curvature = _sums(rows, at)
        now = C * loss + 0.5 * np.sum(penalty * at**2)
        if now > before + ROUNDING * abs(before):
            step = step / 2
            at = at + step
            continue
        gradient = (C * gradient + penalty * at)[:free]
        curvature = (C * curvature + np.diag(penalty))[:free, :free]
        # Columns of very different size, such as ages and rare categories, are scaled alike.
        scale = 1 / np.sqrt(np.diag(curvature))
        step = np.zeros(width + 1)
        step[:free] = scale * np.linalg.solve(curvature * np.outer(scale, scale), scale * gradient)
        before = now
        at = at - step
        if gradient @ step[:free] / 2 <= tol:
            break
    return at


def _sums(rows: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-loss of all rows at the coefficients ``at``, its gradient and its second
    derivatives. Tasks add up their rows, so that only these sums leave them."""
    size = len(at)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            _add(total, at, *_padded(batch, size))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    # Each task returns a matrix, so there are no more tasks than can run at once.
    tasks = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    found = tasks.select("features", "_label").mapInArrow(add_up, "sums binary")
    total = found.rdd.map(lambda row: np.frombuffer(row["sums"])).treeReduce(np.add)
    upper = total[1 + size :].reshape(size, size)
    return total[0], total[1 : 1 + size], upper + upper.T - np.diag(np.diag(upper))


def _padded(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and values of each row's entries and its label. All rows have as many
    entries as the longest, filled up with zeros; the intercept's 1 is the last."""
    vectors, label = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
    values, indices = vectors.field("values"), vectors.field("indices")
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    # A dense vector has no indices: its values are at 0, 1, 2 and so on.
    position = np.where(inside, np.arange(inside.shape[1]), size - 1)
    sparse = vectors.field("type").to_numpy(zero_copy_only=False) == 0
    position[inside & sparse[:, None]] = indices.flatten().to_numpy(zero_copy_only=False)
    value = np.zeros(inside.shape)
    value[inside] = values.flatten().to_numpy(zero_copy_only=False)
    last = np.full((len(label), 1), size - 1)
    return np.hstack([position, last]), np.hstack([value, np.ones(last.shape)]), label


def _add(total: np.ndarray, at: np.ndarray, position: np.ndarray, value: np.ndarray, label: np.ndarray) -> None:
    """Add the sums of one batch to ``total``."""
    size = len(at)
    margin = (at[position] * value).sum(axis=1)
    likely = 1 / (1 + np.exp(-margin))
    total[0] += np.sum(np.logaddexp(0, margin) - label * margin)
    # One row per entry: neighbours in memory belong to the same column of the input.
    position, value = np.ascontiguousarray(position.T), np.ascontiguousarray(value.T)
    total[1 : 1 + size] += np.bincount(position.ravel(), (value * (likely - label)).ravel(), size)
    weighted = value * (likely * (1 - likely))
    # Positions ascend within a row of the input: this fills the upper triangle.
    for i in range(len(position)):
        cells = position[i] * size + position[i:]
        np.add.at(total[1 + size :], cells.ravel(), (weighted[i] * value[i:]).ravel())
