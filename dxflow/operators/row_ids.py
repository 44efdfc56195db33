"""Dense, consecutive row ids in a global order, without a single-task sort.

The rows are range-partitioned on the ordering columns and sorted within each
partition. ``monotonically_increasing_id`` then encodes the partition index
and the position inside it; the per-partition row counts (one small row per
partition) give each partition its starting offset. This is the
``zipWithIndex`` scheme expressed with DataFrame operations.

A tie-breaking column from the scan goes into the range key, so a group of
equal rows larger than a partition is spread over several partitions instead
of landing in one task. Equal rows still receive consecutive ids.

The ordered rows are checkpointed once to the shared checkpoint folder. Two
plans over the same range exchange would each sample their own partition
bounds; reading both the counts and the ids from one materialised copy keeps
them consistent, and the copy survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxflow.session import shared_dir

_POSITION_BITS = 33


def dense_row_ids(
    df: DataFrame,
    order: Sequence[str],
    start: int = 0,
    id_col: str = "row_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + number of rows before the row in ``order``.

    Ids run densely from ``start`` to ``start + n - 1``. Rows equal in every
    ordering column take consecutive ids in an unspecified order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    # As many ranges as the input has partitions (the scan sizes those by
    # bytes), so the work per range stays the same as the data grows.
    n_parts = num_partitions or max(df.rdd.getNumPartitions(), 1)
    tie = "_scan_tie"
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n_parts, *order, tie)
        .sortWithinPartitions(*order, tie)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_mono"), _POSITION_BITS))
        .withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    # One row per partition: bounded by the partition count, never by the data.
    with_ids = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, F.lit(int(start)).cast("long") + F.col("_before") + F.col("_pos")
    )
    return with_ids.drop(tie, "_mono", "_part", "_pos", "_before")
