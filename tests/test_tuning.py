"""Cross-validation against folds that are fitted one by one."""

from __future__ import annotations

import hashlib
import math

import pytest

from dxflow.operators import model as operator
from dxflow.operators.model import PROBABILITY, fit_logistic, predict
from dxflow.plans import history, tuning


def test_folds_are_scored_by_models_that_have_not_seen_them(spark):
    rows = [(f"r{i}", ("new" if i == 5 else "ab"[i % 2]), float(i * 37 % 23), int(i * 37 % 23 + i % 2 * 9 > 14)) for i in range(90)]
    schema = "id string, k string, x double, y long"
    found = {r.C: r for r in tuning.cross_validated(spark.createDataFrame(rows, schema), [1.0, 0.01, 1.0], ["k"], ["x"], "y").collect()}
    fold = {r[0]: int(hashlib.md5(f"fold:{r[0]}".encode()).hexdigest()[:8], 16) % 3 for r in rows}
    losses = {}
    for C in (0.01, 1.0):
        loss = tp = wrong = 0
        for k in range(3):
            model = fit_logistic(spark.createDataFrame([r for r in rows if fold[r[0]] != k], schema), ["k"], ["x"], "y", {"C": C})
            for r in predict(model, spark.createDataFrame([r for r in rows if fold[r[0]] == k], schema), keep=["y"]).collect():
                loss -= math.log(r[PROBABILITY] if r.y else 1 - r[PROBABILITY])
                tp += r.y and r.prediction
                wrong += r.y != r.prediction
        losses[C] = loss / len(rows)
        assert found[C][:4] == (C, 90, pytest.approx(losses[C], rel=1e-6), pytest.approx(2 * tp / (2 * tp + wrong)))
    assert {C for C, r in found.items() if r.is_best} == {min(losses, key=losses.get)}


def test_rows_are_encoded_once_for_all_fits(spark, tiny_dir, scratch_dir, monkeypatch):
    encodings = []
    learn = operator.vocabulary_table
    monkeypatch.setattr(operator, "vocabulary_table", lambda *args: encodings.append(1) or learn(*args))
    tuning.tune_regularisation(spark, tiny_dir, (0.1,), scratch_dir)
    assert len(encodings) == 1


def test_tuned_run_is_recorded_with_its_strength(spark, tiny_dir, scratch_dir):
    found = tuning.tune_regularisation(spark, tiny_dir, (0.001, 0.1), scratch_dir, tags={"purpose": "tuning"}).collect()
    best = [r.C for r in found if r.is_best]
    run = history.all_runs(spark, tiny_dir, scratch_dir).where("tags['purpose'] = 'tuning'").first()
    assert len(found) == 2 and [float(run.params["C"])] == best and set(run.metrics) == {"precision", "recall", "f1"}
    assert history.register_model_version(spark, tiny_dir, "diagnosis_basic", run.run_id, warehouse=scratch_dir).first().run_id == run.run_id
