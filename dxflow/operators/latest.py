"""Newest row per key.

Corrections and late answers arrive as new rows; the current table keeps, per
key, the row that wins an ordering. The window form below is planned by Spark
with a partial ``WindowGroupLimit`` before the shuffle, so each map task keeps
at most one row per key and a hot key cannot overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ["batch_id", "line_no"]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    ``order`` must break every tie that matters; rows still tied are exact
    copies in the columns the caller keeps.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_lines(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Per record, the intake line with the greatest ``(batch_id, line_no)``.

    Exact copies of a line are equal in every column, so keeping any one of
    them is the same as keeping the line once.
    """
    return latest_by(df, [key], [F.col("batch_id").desc(), F.col("line_no").desc()])


def version_counts(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Distinct ``(batch_id, line_no)`` lines per record, as ``n_versions``.

    Copies collapse in a first, partially aggregated group-by on the line, so
    the count is independent of how many copies of a line arrived.
    """
    lines = df.select(key, *LINE_KEY).distinct()
    return lines.groupBy(key).agg(F.count(F.lit(1)).alias("n_versions"))


def current_with_versions(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Current lines plus ``n_versions``; both sides are partitioned on the key,
    so the join adds no shuffle of its own."""
    return current_lines(df, key).join(version_counts(df, key), key, "inner")


def latest_lifestyle(
    updates: DataFrame,
    features: Sequence[str],
    key: str = "record_id",
    updated: str = "updated_at",
    received: str = "received_at",
) -> DataFrame:
    """Current answers per non-null key.

    The winner has the greatest ``updated``, then the greatest ``received``;
    rows still tied resolve to the smallest feature values, nulls first. A
    late row carrying an older answer therefore never replaces a newer one,
    whatever order rows arrive in.
    """
    order = [F.col(updated).desc(), F.col(received).desc()] + [F.col(c).asc_nulls_first() for c in features]
    keyed = updates.where(F.col(key).isNotNull())
    return latest_by(keyed, [key], order)
