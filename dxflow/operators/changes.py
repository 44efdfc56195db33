"""Row-level changes between two snapshots of a keyed table.

The output follows the change-feed convention: ``insert`` for keys only in
the new snapshot, ``delete`` for keys only in the old one, and an
``update_preimage`` / ``update_postimage`` pair for keys whose compared
values differ (null equal to null). Unchanged keys give nothing. Applying the
changes to the old snapshot gives the new one. Separate snapshots are joined once
with a full outer join on the key; two versions kept in one table need no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_changes(
    old: DataFrame,
    new: DataFrame,
    key: str,
    compare: Sequence[str],
    image: Sequence[str],
    change_col: str = "change_type",
) -> DataFrame:
    """Changes from ``old`` to ``new``: ``key``, ``change_col`` and the ``image``
    columns of the side the row shows. Values in ``compare`` decide whether a
    key present on both sides changed."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, _state(compare, image).alias(name))

    return _changes(side(old, "old").join(side(new, "new"), key, "full_outer"), key, image, change_col)


def version_changes(
    rows: DataFrame,
    key: str,
    rank: Sequence[Column],
    in_old: Column,
    in_new: Column,
    compare: Sequence[str],
    image: Sequence[str],
    change_col: str = "change_type",
) -> DataFrame:
    """Changes between two versions of a table that are both kept in ``rows``.

    A version holds, per key, the first row under ``rank`` among those it includes
    (``in_old``, ``in_new``); rows that tie must be equal. Both are picked in one
    group-by, so the rows are read and shuffled once. Its partial step keeps at most
    two rows per key and task."""
    state = F.struct(F.struct(*rank).alias("rank"), _state(compare, image).alias("state"))
    picked = rows.groupBy(key).agg(F.min(F.when(in_old, state)).alias("old"), F.min(F.when(in_new, state)).alias("new"))
    return _changes(picked.select(key, F.col("old.state").alias("old"), F.col("new.state").alias("new")), key, image, change_col)


def _state(compare: Sequence[str], image: Sequence[str]) -> Column:
    return F.struct(F.struct(*compare).alias("values"), F.struct(*image).alias("image"))


def _changes(pairs: DataFrame, key: str, image: Sequence[str], change_col: str) -> DataFrame:
    """Events of keys with their ``old`` and ``new`` state, null where there is none."""

    def change(kind: str, state: str) -> Column:
        return F.struct(F.lit(kind).alias(change_col), F.col(f"{state}.image").alias("image"))

    events = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), F.array(change("insert", "new")))
        .when(F.col("new").isNull() & F.col("old").isNotNull(), F.array(change("delete", "old")))
        .when(
            ~F.col("old.values").eqNullSafe(F.col("new.values")),
            F.array(change("update_preimage", "old"), change("update_postimage", "new")),
        )
    )
    exploded = pairs.where(events.isNotNull()).select(key, F.inline(events))
    return exploded.select(key, change_col, *[F.col(f"image.{c}").alias(c) for c in image])
