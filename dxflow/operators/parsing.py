"""Typed model inputs from raw intake text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxflow.config import NUMERIC
from dxflow.functions.numbers import parse_integer, parse_numeric


def numeric_types(df: DataFrame, columns: Sequence[str] = NUMERIC) -> DataFrame:
    """Per numeric column: the type it loads as and how many values are missing.

    A column is ``long`` only when every value is non-null integer text;
    one null, one unparseable value, one ``72.0`` or one integer beyond 64 bits
    makes it ``double``. The
    decision reads the original text, never a double. One aggregate pass,
    returned as one row per column.
    """
    aggs = []
    for c in columns:
        integral = parse_integer(F.col(c)).isNotNull()
        aggs.append(F.bool_and(integral).alias(f"{c}__long"))
        aggs.append(F.count_if(parse_numeric(F.col(c)).isNull()).alias(f"{c}__missing"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.when(F.coalesce(F.col(f"{c}__long"), F.lit(True)), F.lit("long")).otherwise(F.lit("double")).alias("type"),
            F.col(f"{c}__missing").cast("long").alias("n_missing"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def decide_numeric_types(df: DataFrame, columns: Sequence[str] = NUMERIC) -> dict[str, dict]:
    """The ``numeric_types`` of each column as ``{"type": ..., "n_missing": ...}``."""
    return {r["column"]: {"type": r["type"], "n_missing": r["n_missing"]} for r in numeric_types(df, columns).collect()}


def bad_number_cells(df: DataFrame, columns: Sequence[str] = NUMERIC, keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-null numeric cell that does not parse: the ``keep``
    columns, ``column`` and ``raw_value`` exactly as given."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")) for c in columns])
    exploded = df.select(*keep, F.inline(cells))
    return exploded.where(F.col("raw_value").isNotNull() & parse_numeric(F.col("raw_value")).isNull())
