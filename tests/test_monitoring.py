"""Measures of deployed models on small built rows, and jobs that share one
warehouse with the model they registered."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from dxflow.config import LIFESTYLE, TARGET
from dxflow.operators.model import PROBABILITY
from dxflow.plans import history, monitoring, preparation, scoring, training
from dxflow.sources.tables import read_table


def _day(month, day):
    return dt.datetime(2025, month, day, 12)


def test_accuracy_counts_the_newest_diagnosis_only(spark):
    scored = spark.createDataFrame(
        [(1, _day(1, 5), 1, 0.9), (2, _day(1, 6), 0, 0.2), (3, _day(1, 7), 1, 0.8), (4, _day(1, 8), None, None), (5, _day(2, 1), 0, 0.1)],
        f"request_id long, requested_at timestamp, prediction long, {PROBABILITY} double",
    )
    told = [(1, 1, "No"), (1, 2, "Yes"), (1, 2, "Yes"), (2, 1, "Yes"), (3, 1, "Yes"), (3, 2, None), (4, 1, "Yes"), (9, 1, "Yes")]
    confirmed = spark.createDataFrame([(r, _day(3, d), x) for r, d, x in told], "request_id long, confirmed_at timestamp, diagnosis string")
    january, february = monitoring.accuracy_by_month(scored, confirmed).orderBy("month").collect()
    assert january[:10] == (dt.date(2025, 1, 1), 4, 2, 1, 0, 1, 0, 1.0, 0.5, pytest.approx(2 / 3))
    assert january.brier_score == pytest.approx((0.1**2 + 0.8**2) / 2)
    assert february[1:] == (1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, None)


@pytest.mark.parametrize("n", [0, 1, 7, 230])
def test_capacity_table_agrees_with_a_sorted_list(spark, n):
    rows = [(f"{i:04}", (i * 37 % 11) / 11, int(i % 3 == 0)) for i in range(n)]
    found = monitoring.capacity_table(spark.createDataFrame(rows, f"id string, {PROBABILITY} double, {TARGET} long"))
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    want = []
    for percent in range(1, 101 if n else 1):
        top = ordered[: math.ceil(n * percent / 100)]
        hits = sum(r[2] for r in top)
        want.append((percent, len(top), top[-1][1], hits, hits / len(top), hits / sum(r[2] for r in rows)))
    assert [tuple(r) for r in found.orderBy("percent").collect()] == want


def test_a_recorded_run_is_found_by_its_tags_and_can_be_repeated(spark, tiny_dir, scratch_dir):
    result = training.train_basic_classifier(spark, tiny_dir, warehouse=scratch_dir, tags={"branch": "trial"}).first()
    run = history.newest_tagged_run(
        spark, tiny_dir, f"{training.EXPERIMENT}-basic", tag_value="trial", warehouse=scratch_dir
    ).first()
    fitted = preparation.prepared_table(spark, tiny_dir).where("split = 'train'").drop("split")
    again = preparation.reload_run_training_data(spark, tiny_dir, run.run_id, warehouse=scratch_dir)
    assert again.exceptAll(fitted).count() == fitted.exceptAll(again).count() == 0
    for row in monitoring.reproduce_recorded_run(spark, tiny_dir, run.run_id, warehouse=scratch_dir).collect():
        assert row.recorded == pytest.approx(row.reproduced) == pytest.approx(result[row.metric])
        assert (row.n_train, row.n_test) == (result.n_train, result.n_test)
    assert monitoring.reproduce_recorded_run(spark, tiny_dir, "no such run").count() == 0


def test_registered_model_reads_answers_that_arrive_after_training(spark, tiny_dir, scratch_dir, monkeypatch):
    warehouse, later = f"{scratch_dir}/tables", f"{scratch_dir}/later"
    before = {r.request_id: r for r in scoring.score_requests_batch(spark, tiny_dir, warehouse).collect()}
    requests = read_table(spark, tiny_dir, "score_requests")
    one = requests.where("age IS NOT NULL").orderBy("request_id").first()
    feed = read_table(spark, tiny_dir, "lifestyle_updates")
    answer = spark.createDataFrame([(one.record_id, "new", "new", "new", _day(1, 1).replace(year=2030), _day(1, 1).replace(year=2030), "web")], feed.schema)
    for name in ("assessments", "score_requests", "runs", "model_registrations"):
        os.makedirs(later, exist_ok=True)
        os.symlink(f"{tiny_dir}/{name}.parquet", f"{later}/{name}.parquet")
    feed.union(answer).write.parquet(f"{later}/lifestyle_updates.parquet")
    with monkeypatch.context() as patched:
        patched.setattr(scoring, "train_lookup_classifier", lambda *a, **k: pytest.fail("trained again"))
        rescored = {r.request_id: r for r in scoring.rescore_changed_requests(spark, later, warehouse).collect()}
    changed = rescored[one.request_id]
    assert [changed[c] for c in LIFESTYLE] == ["new"] * 3
    now = {r.request_id: r for r in scoring.current_predictions(spark, warehouse).collect()}
    assert now.keys() == before.keys()
    assert now[one.request_id][PROBABILITY] == changed.new_probability
    untouched = requests.select("request_id").where(~F.col("request_id").isin(*rescored)).first()[0]
    assert now[untouched] == before[untouched]
