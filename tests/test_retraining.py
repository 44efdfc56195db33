"""Retraining on saved tables, with a registered model that is loaded and not fitted."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, NUMERIC, TARGET, model_settings
from dxflow.operators.latest import current_lines
from dxflow.operators.model import fit_logistic
from dxflow.operators.preparation import typed_rows
from dxflow.operators.splits import threshold_split
from dxflow.plans import history, retraining
from dxflow.plans.training import evaluate
from dxflow.sources.tables import read_table


def test_settings_name_each_column_once(spark, tmp_path):
    assert (model_settings(spark).numeric, model_settings(spark).categorical) == (NUMERIC, CATEGORICAL)
    path = tmp_path / "model.toml"
    path.write_text('[columns]\nnumeric = ["age"]\ncategorical = ["age", "gender"]')
    with pytest.raises(ValueError, match="age"):
        model_settings(spark, str(path))


def test_models_are_compared_on_the_same_rows(spark, tiny_dir, scratch_dir, monkeypatch, tmp_path):
    fits = []
    monkeypatch.setattr(retraining, "fit_logistic", lambda *args: fits.append(args) or fit_logistic(*args))
    moment = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    path = tmp_path / "small.toml"
    path.write_text('[columns]\nnumeric = ["age", "bmi"]\ncategorical = ["gender"]\n[solver]\nC = 0.5')
    found = retraining.retrain_registered_model(spark, tiny_dir, moment, scratch_dir, str(path), {"branch": "trial"})
    rows = {r.model: r for r in found.collect()}
    assert len(fits) == 2 and set(rows) == {"registered", "new"}

    intake = read_table(spark, tiny_dir, "assessments")
    sides = [threshold_split(typed_rows(current_lines(part)), 0.2, 42) for part in (intake.where(F.col("ingested_at") < F.lit(moment)), intake)]
    for name, side in zip(("registered", "new"), sides, strict=True):
        model = fit_logistic(side.where("split = 'train'"), ["gender"], ["age", "bmi"], TARGET, {"C": 0.5})
        want = evaluate(model, sides[1].where("split = 'test'")).first()
        assert rows[name].n_train == model.n_fit
        assert tuple(rows[name])[2:] == pytest.approx(tuple(want))

    registered = history.registry_view(spark, tiny_dir, scratch_dir).where("tags['branch'] = 'trial'")
    assert registered.count() == 2
    latest = history.resolve_model_alias(spark, tiny_dir, warehouse=scratch_dir).where("model_name = 'diagnosis_basic'").first()
    run = history.all_runs(spark, tiny_dir, scratch_dir).where(F.col("run_id") == latest.run_id).first()
    assert run.metrics["f1"] == rows["new"].f1 and run.params["C"] == "0.5"
