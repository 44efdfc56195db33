"""Prepared training rows: current records, parsed, labelled and split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, NUMERIC, SEED, TARGET, TEST_SIZE
from dxflow.functions.labels import binarize_label
from dxflow.functions.numbers import parse_numeric
from dxflow.operators.latest import current_lines
from dxflow.operators.splits import exact_split, threshold_split

PREPARED_COLUMNS = ["id", *CATEGORICAL, *NUMERIC, TARGET]


def typed_rows(rows: DataFrame) -> DataFrame:
    """Intake rows to model rows: id from record_id, categoricals as given,
    numerics parsed to doubles, a type that no later load can invalidate, and the
    label binarized. The bookkeeping columns ``batch_id`` and ``line_no`` are kept."""
    return rows.select(
        F.col("record_id").alias("id"),
        *CATEGORICAL,
        *[parse_numeric(F.col(c)).alias(c) for c in NUMERIC],
        binarize_label(F.col(TARGET)).alias(TARGET),
        "batch_id",
        "line_no",
    )


def prepared_rows(
    assessments: DataFrame,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    stable: bool = False,
) -> DataFrame:
    """One prepared row per current record with a ``split`` column.

    ``stable=False`` gives the exact-size split; ``stable=True`` the
    append-stable threshold split.
    """
    rows = typed_rows(current_lines(assessments))
    if stable:
        return threshold_split(rows, test_size, seed)
    ids = assessments.select(F.col("record_id").alias("id")).distinct()
    return exact_split(rows, test_size, seed, ids=ids)


def load_time_column(load_time) -> Column:
    """One load time for every row of a run: a fixed value when given,
    otherwise the query's start time (folded once by the optimizer)."""
    if load_time is None:
        return F.current_timestamp()
    return F.lit(load_time).cast("timestamp")
