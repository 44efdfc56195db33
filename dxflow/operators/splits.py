"""Repeatable train/test splits and seeded samples.

Both splits hash ``'<seed>:<id>'`` with md5, so the side of a record depends
on its id and the seed only, never on partitioning or row order.

``exact_split`` puts exactly ``ceil(n * test_size)`` records in test: those
with the smallest ``(hash, id)``. Instead of sorting all ids in one task, it
counts ids per hash prefix (at most 16^4 small rows), finds the prefix bucket
where the cut falls, and ranks only the ids of that one bucket. The last test id is
then compared with every row, so the rows themselves are read once and not moved.

``threshold_split`` compares the first 8 hex digits of the hash with
``test_size * 2^32``: shuffle-free and stable when rows are appended, with a
test share that is close to, but not exactly, ``test_size``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxflow.functions.hashing import in_threshold_test, split_hash

BUCKET_DIGITS = 4


def exact_split(
    df: DataFrame,
    test_size: float,
    seed: int,
    id_col: str = "id",
    split_col: str = "split",
    ids: DataFrame | None = None,
) -> DataFrame:
    """Label each row ``'test'`` or ``'train'`` with an exact test size.

    ``id_col`` must be unique and non-null. The cut is
    ``ceil(n * test_size)``, computed in double precision. It is found from the ids
    alone; ``ids`` may give them where that is cheaper than reading them from ``df``.
    """
    hashed = df.withColumn("_h", F.coalesce(split_hash(F.col(id_col), seed), F.lit("")))
    ids = (df if ids is None else ids).select(id_col)
    ids = ids.withColumn("_h", F.coalesce(split_hash(F.col(id_col), seed), F.lit("")))
    ids = ids.withColumn("_bucket", F.substring("_h", 1, BUCKET_DIGITS))
    # Per-bucket counts and their running totals: at most 16^BUCKET_DIGITS rows.
    counts = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cuts = counts.select(
        "_bucket",
        "_in_bucket",
        F.coalesce(F.sum("_in_bucket").over(running), F.lit(0)).alias("_before"),
        F.ceil(F.sum("_in_bucket").over(everything).cast("double") * F.lit(float(test_size))).alias("_k"),
    ).where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_in_bucket")))
    # Only the bucket that holds the last test record needs an order among its ids.
    in_bucket = Window.partitionBy("_bucket").orderBy("_h", id_col)
    ranked = ids.join(F.broadcast(cuts), "_bucket").withColumn("_rank", F.row_number().over(in_bucket))
    # One row, or none when no record is in test.
    last = ranked.where(F.col("_before") + F.col("_rank") == F.col("_k")).select(F.struct("_h", id_col).alias("_last"))
    in_test = F.struct("_h", id_col) <= F.col("_last")
    placed = hashed.join(F.broadcast(last), F.lit(True), "left")
    return placed.withColumn(split_col, F.when(in_test, F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_last")


def test_count(n: int, test_size: float) -> int:
    """``ceil(n * test_size)`` in double precision, as the split uses."""
    return int(math.ceil(float(n) * float(test_size)))


def threshold_split(
    df: DataFrame,
    test_size: float,
    seed: int,
    id_col: str = "id",
    split_col: str = "split",
) -> DataFrame:
    """Label each row by its own id hash alone: append-stable, no shuffle."""
    return df.withColumn(
        split_col,
        F.when(in_threshold_test(F.col(id_col), test_size, seed), F.lit("test")).otherwise(F.lit("train")),
    )


def seeded_sample(df: DataFrame, n: int, seed: int, id_col: str = "id") -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows, each id equally likely.

    Rows are ordered by the seeded hash of their id and the first ``n`` kept;
    Spark plans this as a per-partition top-n and a final merge of at most
    ``n`` rows per partition.
    """
    return (
        df.withColumn("_h", split_hash(F.col(id_col), seed))
        .orderBy("_h", id_col)
        .limit(int(n))
        .drop("_h")
    )
