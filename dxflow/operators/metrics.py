"""Classification metrics as aggregations.

All counts come from one partially aggregated pass; ratios use
``try_divide`` and turn a zero denominator into 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """tp, fp, fn, tn of class 1 (optionally per group), the row count n, and any
    ``more`` aggregates. Rows without a label or a prediction count in n only."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    y0, p0 = F.col(label) != 1, F.col(prediction) != 1
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("tp"),
        F.count_if(y0 & p).alias("fp"),
        F.count_if(y & p0).alias("fn"),
        F.count_if(y0 & p0).alias("tn"),
        *more,
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of class 1 to confusion counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def binary_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: tp, fp, fn, tn, precision, recall, f1."""
    return with_binary_metrics(confusion_counts(df, label, prediction)).select(
        "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and the
    macro and weighted averages (supports as weights).

    Classes are the union of label and prediction values. Only the
    (label, prediction) pair counts are shuffled; everything after works on
    at most classes² rows.
    """
    pairs = df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    per_class = (
        pairs.select(F.col("y").alias("k"), F.col("c").alias("support"), F.lit(0).alias("predicted"), F.when(F.col("y") == F.col("p"), F.col("c")).otherwise(0).alias("tp"))
        .unionByName(pairs.select(F.col("p").alias("k"), F.lit(0).alias("support"), F.col("c").alias("predicted"), F.lit(0).alias("tp")))
        .groupBy("k")
        .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    )
    classes = per_class.select(
        F.col("k").cast("string").alias("row"),
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
        F.col("support").cast("long").alias("support"),
    )
    totals = classes.agg(
        F.sum("support").alias("n"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    accuracy = per_class.agg(F.sum("tp").alias("tp"), F.sum("support").alias("n"))
    acc_row = accuracy.select(
        F.lit("accuracy").alias("row"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        _ratio(F.col("tp"), F.col("n")).alias("f1"),
        F.col("n").cast("long").alias("support"),
    )
    avg_rows = totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("macro avg").alias("row"),
                    F.col("mp").alias("precision"),
                    F.col("mr").alias("recall"),
                    F.col("mf").alias("f1"),
                    F.col("n").cast("long").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("row"),
                    _ratio(F.col("wp"), F.col("n")).alias("precision"),
                    _ratio(F.col("wr"), F.col("n")).alias("recall"),
                    _ratio(F.col("wf"), F.col("n")).alias("f1"),
                    F.col("n").cast("long").alias("support"),
                ),
            )
        )
    )
    return classes.unionByName(acc_row).unionByName(avg_rows)
