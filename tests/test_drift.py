"""Distances between distributions against a direct computation."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from dxflow.config import CATEGORICAL, NUMERIC
from dxflow.operators.drift import category_distance, numeric_distance
from dxflow.operators.running import running_totals
from dxflow.plans import monitoring

LONG = "g string, feature string, value {}"


def test_running_totals_over_many_ranges(spark):
    rows = [(f"{i * 7919 % 1000:04}", i % 5) for i in range(1000)]
    found = running_totals(spark.createDataFrame(rows, "k string, n int").repartition(5), ["k"], {"before": "n"})
    total = 0
    for (key, n), row in zip(sorted(rows), sorted(found.collect()), strict=True):
        assert tuple(row) == (key, n, total)
        total += n


def largest_gap(own: list, other: list, shares) -> float:
    return max(abs(sum(shares(v, x) for v in own) / len(own) - sum(shares(v, x) for v in other) / len(other)) for x in {*own, *other})


@pytest.mark.parametrize("numeric", [True, False])
def test_distances_match_a_direct_computation(spark, numeric):
    draw = random.Random(numeric)
    pick = (lambda: draw.choice([None, -2.0, 0.0, 1.5, 3.0, 7.0, math.inf])) if numeric else (lambda: draw.choice([None, "", "a", "A", "b ", "z"]))
    groups = [(g, f, pick()) for g, n in (("p", 40), ("q", 3), ("r", 1)) for f in "xy" for _ in range(n)]
    groups += [("s", "x", None), ("t", "y", 9.0 if numeric else "new")]
    other = [(None, f, pick()) for f in "xy" for _ in range(60)]
    schema = LONG.format("double" if numeric else "string")
    distance = numeric_distance if numeric else category_distance
    found = distance(spark.createDataFrame(groups, schema), spark.createDataFrame(other, schema).drop("g"), ["g"])
    want = {}
    for g, f, _value in groups:
        own, fitted = ([v for a, b, v in side if b == f and a == h and (v is not None or not numeric)] for side, h in ((groups, g), (other, None)))
        if own:
            gap = largest_gap(own, fitted, (lambda v, x: v <= x) if numeric else (lambda v, x: v == x))
            want[g, f] = (len(own), pytest.approx(gap))
    assert {(r.g, r.feature): (r.n_values, r.distance) for r in found.collect()} == want


def test_requests_without_values_have_no_distance(spark):
    schema = ", ".join(["week int", *[f"{c} double" for c in NUMERIC], *[f"{c} string" for c in CATEGORICAL], "prediction long"])
    row = [50.0] * len(NUMERIC) + ["a"] * len(CATEGORICAL)
    fitted = spark.createDataFrame([(0, *row, int(i < 20)) for i in range(100)], schema).drop("week")
    asked = [(1, None, *row[1:], None)] * 3 + [(2, *row, 1)] * 30
    found = {(r.week, r.feature): r for r in monitoring.drift(spark.createDataFrame(asked, schema), fitted, ["week"]).collect()}
    assert len(found) == 2 * 24
    assert found[1, "age"][2:] == (0, None, None, None, 0.2, None)
    assert found[1, "bmi"][2:] == (3, 0.0, False, None, 0.2, None)
    assert found[2, "country"][2:] == (30, 0.0, False, 1.0, 0.2, True)


def test_drift_of_all_channels_and_weeks(spark, tiny_dir):
    found = monitoring.score_drift_by_channel(spark, tiny_dir).collect()
    assert found and len(found) % 24 == 0 and len({r[:3] for r in found}) == len(found)
    assert all(isinstance(r.week, dt.date) and r.week.weekday() == 0 and 0 <= (r.distance or 0) <= 1 for r in found)
    assert len({r.train_positive_rate for r in found}) == 1
