"""Seeded hashes that decide the train/test side of a record.

``md5(seed || ':' || id)`` as lower-case hex orders records reproducibly; the
same expression exists in most SQL engines, so splits can be checked outside
Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_hash(record_id: Column, seed: int) -> Column:
    """Lower-case hex md5 of ``'<seed>:<id>'``."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), record_id))


def hash_prefix_value(hex_hash: Column, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of a hash as an unsigned integer."""
    return F.conv(F.substring(hex_hash, 1, digits), 16, 10).cast("long")


def hash_fold(record_id: Column, folds: int) -> Column:
    """One of ``folds`` numbers from 0, by the id alone and apart from any split."""
    return hash_prefix_value(F.md5(F.concat(F.lit("fold:"), record_id))) % folds


def in_threshold_test(record_id: Column, test_size: float, seed: int) -> Column:
    """True when the first 8 hex digits of the split hash, read as an unsigned
    32-bit integer, fall below ``test_size * 2^32``.

    The side depends on the id alone, so adding rows never moves a record.
    """
    bound = float(test_size) * float(2**32)
    return hash_prefix_value(split_hash(record_id, seed)).cast("double") < F.lit(bound)
