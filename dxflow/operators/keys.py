"""Primary-key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, count_col: str = "n_rows") -> DataFrame:
    """Key values that break a non-null primary key: the null group and every
    value on more than one row, with their row counts.

    A partially aggregated group-by, so a hot key costs one row per map task
    in the shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.where(F.col(key).isNull() | (F.col(count_col) > 1))


def assert_primary_key(df: DataFrame, key: str) -> None:
    """Raise when ``df`` has a null or repeated ``key``."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        raise ValueError(f"primary key {key!r} violated: {[tuple(r) for r in bad]}")


# Bits of the map that tells which keys may occur, and those in one row of it.
MAP_BITS = 27
ROW_BITS = 15


def likely_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows whose values in the columns of ``keys`` occur there (null equal to
    null), and a small part of the others.

    The hashes of the keys are marked in a bit map of at most 16 MB, which every task
    reads, so rows are dropped where they are read instead of after a shuffle. An exact
    join or group-by may follow; without a match it has few rows left to move.
    """
    place = F.xxhash64(*keys.columns).bitwiseAND((1 << MAP_BITS) - 1)
    part, bit = F.shiftright(place, ROW_BITS), place.bitwiseAND((1 << ROW_BITS) - 1)
    marked = keys.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_marked = F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1
    return rows.withColumn("_part", part).join(F.broadcast(marked), "_part").where(is_marked).select(*rows.columns)
