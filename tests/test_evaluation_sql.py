"""Evaluation and profile jobs against their SQL statements."""

from __future__ import annotations

import pytest

from dxflow.plans import evaluation

JOBS = {
    "binary_metrics": evaluation.binary_metrics,
    "classification_report": evaluation.classification_report,
    "metrics_by_country": evaluation.metrics_by_country,
    "profile_columns": evaluation.profile_columns,
}


def test_approximate_profile_within_bounds(spark, tiny_dir):
    exact = {r["column"]: r for r in evaluation.profile_columns(spark, tiny_dir).collect()}
    approx = {r["column"]: r for r in evaluation.profile_columns_approx(spark, tiny_dir).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert a["count"] == e["count"] and a["top"] == e["top"] and a["freq"] == e["freq"]
        if e["unique"] is not None:
            assert abs(a["unique"] - e["unique"]) <= 0.05 * e["unique"]
        if e["q25"] is not None:
            assert a["min"] == e["min"] and a["max"] == e["max"]
            assert abs(a["mean"] - e["mean"]) <= 1e-9 * abs(e["mean"])
            for q in ("q25", "q50", "q75"):
                assert e["min"] <= a[q] <= e["max"]


def test_approximate_quartiles_are_values_with_close_ranks(spark, small_dir):
    from dxflow.config import NUMERIC

    approx = {r["column"]: r for r in evaluation.profile_columns_approx(spark, small_dir).collect()}
    values = evaluation._profile_input(spark, small_dir).select(*NUMERIC).toPandas()
    for c in NUMERIC:
        column = sorted(v for v in values[c].tolist() if v == v and v is not None)
        n = len(column)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            got = approx[c][q]
            ranks = [i for i, v in enumerate(column) if v == got]
            assert ranks, (c, q, got)
            target = (n - 1) * p
            assert min(abs(i - target) for i in ranks) <= 0.01 * n, (c, q)
