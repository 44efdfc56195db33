"""Column profiles: summary statistics for numbers, counts and the most
frequent value for text.

Numbers get count, mean, sample std, min and max in one aggregate, and
linear-interpolation quartiles from running counts of their values. Text gets count, distinct values, the most frequent
value (ties to the smallest) and its count from a single group-by on
(column, value), whose size is the number of distinct values, not rows.
The approximate profile swaps the exact quartiles, which need a count of
every distinct value, for ``percentile_approx`` with a fixed-size summary. Text columns need the grouped counts for the most frequent value
anyway, and those give the distinct count exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dxflow.session import job_dir

PROFILE_COLUMNS = ["column", "count", "mean", "std", "min", "q25", "q50", "q75", "max", "unique", "top", "freq"]
QUARTILES = [0.25, 0.5, 0.75]
# Ranges to which a column's distinct values are dealt.
RANGES = 200


def exact_quartiles(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """``column``, ``q25``, ``q50`` and ``q75`` of each numeric column that has values.

    Distinct values are counted and dealt to ranges cut at approximate
    quantiles. The counts of the ranges before give each value's ranks, so a
    task never holds more than a range of a column's values. The counts are
    written to the shared folder, so the rows are read once.
    """
    cells = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in numeric]))
    ).where(F.col("value").isNotNull())
    path = job_dir(df.sparkSession, "value-counts")
    cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = df.sparkSession.read.schema("column string, value double, n long").parquet(path)

    cuts = counts.groupBy("column").agg(
        F.percentile_approx("value", [k / RANGES for k in range(1, RANGES)], 100 * RANGES).alias("cuts"),
        F.sum("n").alias("total"),
    )
    ranged = counts.join(F.broadcast(cuts), "column").select(
        "column", "value", "n", "total", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("range")
    )
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy("column", "range")
        .agg(F.sum("n").alias("in_range"))
        .select("column", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("column", "range").orderBy("value")
    placed = ranged.withColumn("through", F.sum("n").over(within)).join(F.broadcast(before), ["column", "range"])
    last = F.col("before") + F.col("through") - 1
    value_at = lambda rank: F.max(F.when((last - F.col("n") < rank) & (rank <= last), F.col("value")))
    position = {q: (F.col("total") - 1) * F.lit(q) for q in QUARTILES}
    ends = placed.groupBy("column", "total").agg(
        *[value_at(end(position[q])).alias(f"{end.__name__}{q * 100:.0f}") for q in QUARTILES for end in (F.floor, F.ceil)]
    )

    def between(q: float) -> Column:
        low, high = F.col(f"floor{q * 100:.0f}"), F.col(f"ceil{q * 100:.0f}")
        part = position[q] - F.floor(position[q])
        return F.when(low == high, low).otherwise(low * (1 - part) + high * part).alias(f"q{q * 100:.0f}")

    return ends.select("column", *[between(q) for q in QUARTILES])


def _numeric_profile(df: DataFrame, numeric: Sequence[str], approx: bool, accuracy: int) -> DataFrame:
    aggs = []
    for c in numeric:
        col = F.col(c).cast("double")
        quart = F.percentile_approx(col, QUARTILES, accuracy) if approx else F.lit(None).cast("array<double>")
        aggs += [
            F.count(col).alias(f"{c}__count"),
            F.avg(col).alias(f"{c}__mean"),
            F.stddev_samp(col).alias(f"{c}__std"),
            F.min(col).alias(f"{c}__min"),
            quart.alias(f"{c}__q"),
            F.max(col).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").cast("long").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].cast("double").alias("q25"),
            F.col(f"{c}__q")[1].cast("double").alias("q50"),
            F.col(f"{c}__q")[2].cast("double").alias("q75"),
            F.col(f"{c}__max").alias("max"),
            F.lit(None).cast("long").alias("unique"),
            F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq"),
        )
        for c in numeric
    ]
    stats = wide.select(F.inline(F.array(*rows)))
    if approx:
        return stats
    return stats.drop("q25", "q50", "q75").join(F.broadcast(exact_quartiles(df, numeric)), "column", "left")


def _text_profile(df: DataFrame, text: Sequence[str]) -> DataFrame:
    cells = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in text]))
    ).where(F.col("value").isNotNull())
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    unique = F.count(F.lit(1))
    summary = counts.groupBy("column").agg(
        F.sum("n").cast("long").alias("count"),
        unique.cast("long").alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("top"),
        F.max("n").cast("long").alias("freq"),
    )
    present = F.array(*[F.lit(c) for c in text])
    everything = df.sparkSession.range(1).select(F.explode(present).alias("column"))
    out = everything.join(summary, "column", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("std"),
        F.lit(None).cast("double").alias("min"),
        F.lit(None).cast("double").alias("q25"),
        F.lit(None).cast("double").alias("q50"),
        F.lit(None).cast("double").alias("q75"),
        F.lit(None).cast("double").alias("max"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        "top",
        "freq",
    )
    return out


def profile(
    df: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """One row per column of ``numeric`` then ``text``; nulls are ignored."""
    parts = []
    if numeric:
        parts.append(_numeric_profile(df, numeric, approx, accuracy))
    if text:
        parts.append(_text_profile(df, text))
    if not parts:
        raise ValueError("nothing to profile")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*PROFILE_COLUMNS)
