"""Running totals over a global order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxflow.session import shared_dir

_POSITION_BITS = 33


def running_totals(df: DataFrame, order: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Add, for each name in ``values``, the sum of its column over all rows before
    this one in ``order``, whose values must be unique.

    The rows are dealt to tasks by ranges of the order and added up there; the
    totals of the ranges (one small row each) give every range its start. The ordered
    rows are checkpointed, so that both steps see the same ranges.
    """
    shared_dir(df.sparkSession)
    place = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint(eager=True)
    ranged = ranged.withColumn("_range", F.shiftright("_place", _POSITION_BITS))
    within = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    between = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(*[F.sum(column).alias(f"_{name}") for name, column in values.items()])
    starts = starts.select("_range", *[F.coalesce(F.sum(f"_{name}").over(between), F.lit(0)).alias(f"_{name}") for name in values])
    summed = ranged.select("*", *[F.coalesce(F.sum(column).over(within), F.lit(0)).alias(name) for name, column in values.items()])
    # One row per range: bounded by the number of partitions.
    placed = summed.join(F.broadcast(starts), "_range")
    return placed.select(*df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in values])
