"""How far the values of groups of rows are from those of reference rows.

Rows are counted per value first; everything after works on these counts. All
functions take columns in long form, one row per cell: ``feature`` and ``value``,
and for the groups the columns in ``by``. They return one row per group and feature
that has values: ``n_values`` and ``distance``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxflow.operators.running import running_totals

# Coefficient of the two-sample Kolmogorov-Smirnov test at the 1% level.
KS_COEFFICIENT = 1.63


def cells(rows: DataFrame, features: Sequence[str], kind: str, by: Sequence[str] = ()) -> DataFrame:
    """The columns ``features``, cast to ``kind``, in long form."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in features]
    return rows.select(*by, F.inline(F.array(*pairs)))


def _counts(long: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    return long.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias(name))


def numeric_distance(groups: DataFrame, reference: DataFrame, by: Sequence[str]) -> DataFrame:
    """The greatest difference in the share of values up to x, over all x; nulls
    don't count.

    Between two values of a group its own share is constant and that of the reference
    only grows, so the difference is greatest at a value of the group or just before
    one. Both shares are known there from running counts.
    """
    own = _counts(groups.where("value IS NOT NULL"), by, "n")
    other = _counts(reference.where("value IS NOT NULL"), [], "m")
    # Every value of either side, with the reference rows below it.
    union = own.select("feature", "value", F.lit(0).cast("long").alias("m")).unionByName(other)
    union = union.groupBy("feature", "value").agg(F.sum("m").alias("m"))
    union = running_totals(union, ["feature", "value"], {"m_below": "m"})
    m_total = union.groupBy("feature").agg(F.sum("m").alias("m_all"), F.min("m_below").alias("m_start"))
    own = running_totals(own, [*by, "feature", "value"], {"n_below": "n"})
    n_total = own.groupBy(*by, "feature").agg(F.sum("n").alias("n_values"), F.min("n_below").alias("n_start"))
    totals = n_total.join(m_total, "feature")
    at = own.join(union, ["feature", "value"]).join(totals, [*by, "feature"])
    below = _difference(F.col("n_below") - F.col("n_start"), F.col("m_below") - F.col("m_start"))
    upto = _difference(F.col("n_below") + F.col("n") - F.col("n_start"), F.col("m_below") + F.col("m") - F.col("m_start"))
    return at.groupBy(*by, "feature", "n_values").agg(F.max(F.greatest(below, upto)).alias("distance"))


def category_distance(groups: DataFrame, reference: DataFrame, by: Sequence[str]) -> DataFrame:
    """The greatest difference in the share of one value; null is a value.

    Every group is compared with all values of the reference. They are categories of
    a model, so there are few of them."""
    own = _counts(groups, by, "n")
    other = _counts(reference, [], "m")
    totals = own.groupBy(*by, "feature").agg(F.sum("n").alias("n_values"))
    absent = totals.drop("n_values").join(other, "feature").withColumn("n", F.lit(0).cast("long"))
    both = own.withColumn("m", F.lit(0).cast("long")).unionByName(absent)
    both = both.groupBy(*by, "feature", "value").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    totals = totals.join(other.groupBy("feature").agg(F.sum("m").alias("m_all")), "feature")
    at = both.join(totals, [*by, "feature"])
    return at.groupBy(*by, "feature", "n_values").agg(F.max(_difference(F.col("n"), F.col("m"))).alias("distance"))


def _difference(n: Column, m: Column) -> Column:
    return F.abs(n / F.col("n_values") - m / F.col("m_all"))


def differs(distance: Column, n: Column, m: Column) -> Column:
    """Whether samples of ``n`` and ``m`` values are too far apart for chance."""
    return distance > KS_COEFFICIENT * F.sqrt(1 / n + 1 / m)
