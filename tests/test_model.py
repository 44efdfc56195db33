"""Encoding, fitting and scoring: small built cases, an independent Newton
solve, and the encoding jobs against their SQL statements."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, NUMERIC, TARGET
from dxflow.operators import newton
from dxflow.operators.encoding import design_entries, index_stages
from dxflow.operators.model import FittedModel, SingleClassLabel, complete_rows, encoded_rows, fit_logistic, predict
from dxflow.plans import training
from dxflow.plans.preparation import prepared_table
from tests.newton import newton_logistic


def test_six_point_fit_matches_known_optimum(spark):
    df = spark.createDataFrame([(str(i), float(i), y) for i, y in enumerate([0, 0, 1, 0, 1, 1])], "id string, x double, y long")
    model = fit_logistic(df, [], ["x"], "y")
    coef = dict(model.coefficients())
    assert coef["remainder__x"] == pytest.approx(0.767054, abs=1e-5)
    assert coef["intercept"] == pytest.approx(-1.917634, abs=1e-5)
    probs = [r["positive_diagnosis_probability"] for r in predict(model, df).orderBy("id").collect()]
    assert probs == pytest.approx([0.128126, 0.240383, 0.405277, 0.594723, 0.759617, 0.871874], abs=1e-5)
    assert [r["prediction"] for r in predict(model, df).orderBy("id").collect()] == [0, 0, 0, 1, 1, 1]


def test_passes_over_the_rows_do_not_grow_with_their_number(spark, tiny_dir, monkeypatch):
    """A strength of 10,000 weighs like as many copies of every row."""
    sums, passes = newton._sums, []
    monkeypatch.setattr(newton, "_sums", lambda *given: passes.append(1) or sums(*given))
    train = prepared_table(spark, tiny_dir).where("split = 'train'")
    with encoded_rows(train, CATEGORICAL, NUMERIC, TARGET) as encoded:
        for strength, most in ((1.0, 8), (10_000.0, 16)):
            passes.clear()
            model = encoded.fit({"C": strength})
            assert 0 < len(passes) <= most
        data = encoded.data.select(vector_to_array("features").alias("x"), "_label").toPandas()
    x, y = np.vstack(data["x"].values), data["_label"].values
    w = model.logistic.coefficients.toArray()
    likely = 1 / (1 + np.exp(-(x @ w + model.logistic.intercept)))
    assert np.abs(10_000.0 * x.T @ (likely - y) + w).max() < 1e-3


def test_sparse_dense_and_wide_rows_fit_alike(spark, monkeypatch):
    rows = [(i % 3 * 1.0, i % 5 * 2.0, str(i % 4), i * 7 % 11 % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c string, y int").repartition(3)
    for categorical in ([], ["c"]):
        for params in ({}, {"fit_intercept": False}):
            monkeypatch.setattr(newton, "WIDEST", 2_000)
            found = fit_logistic(df, categorical, ["a", "b"], "y", params).coefficients()
            monkeypatch.setattr(newton, "WIDEST", 0)
            wide = dict(fit_logistic(df, categorical, ["a", "b"], "y", params).coefficients())
            assert dict(found) == pytest.approx(wide, abs=1e-4)


def _encode(model, rows):
    vocab = {c: [] for c in model.categorical}
    for name in model.names:
        for c in model.categorical:
            prefix = f"cat__{c}_"
            if name.startswith(prefix):
                value = name[len(prefix) :]
                vocab[c].append(None if value == "nan" else value)
    indexed = PipelineModel(stages=index_stages(model.pipeline.stages)).transform(rows)
    return design_entries(indexed, vocab, model.categorical, model.numeric)


def test_one_hot_unknown_values_encode_as_zeros(spark):
    train = spark.createDataFrame([("1", "b", 1.0, 1), ("2", "a", 2.0, 0), ("3", "c", 0.0, 1), ("4", "a", 3.0, 0)], "id string, k string, x double, y long")
    model = fit_logistic(train, ["k"], ["x"], "y")
    assert model.names == ["cat__k_a", "cat__k_b", "cat__k_c", "remainder__x"]
    rows = spark.createDataFrame([("a", "a", 0.0), ("c", "c", 0.0), ("z", "z", 0.0), ("n", None, 0.0)], "id string, k string, x double")
    got = {(r["id"], r["position"]) for r in _encode(model, rows).collect()}
    assert got == {("a", 0), ("c", 2)}


def test_null_seen_in_training_is_its_own_last_category(spark):
    train = spark.createDataFrame([("1", "b", 1.0, 1), ("2", "a", 2.0, 0), ("3", None, 0.0, 1), ("4", "a", 3.0, 0)], "id string, k string, x double, y long")
    model = fit_logistic(train, ["k"], ["x"], "y")
    assert model.names == ["cat__k_a", "cat__k_b", "cat__k_nan", "remainder__x"]
    rows = spark.createDataFrame([("n", None, 0.0), ("z", "z", 0.0)], "id string, k string, x double")
    assert {(r["id"], r["position"]) for r in _encode(model, rows).collect()} == {("n", 2)}


def test_single_class_label_is_an_error(spark):
    df = spark.createDataFrame([("1", 1.0, 1), ("2", 2.0, 1)], "id string, x double, y long")
    with pytest.raises(SingleClassLabel):
        fit_logistic(df, [], ["x"], "y")


def test_unknown_solver_parameter_is_an_error(spark):
    df = spark.createDataFrame([("1", 1.0, 1), ("2", 2.0, 0)], "id string, x double, y long")
    with pytest.raises(ValueError):
        fit_logistic(df, [], ["x"], "y", {"penalty": "l1"})


def test_null_numeric_gives_null_prediction_and_keeps_the_row(spark):
    train = spark.createDataFrame([(str(i), float(i), y) for i, y in enumerate([0, 0, 1, 0, 1, 1])], "id string, x double, y long")
    model = fit_logistic(train, [], ["x"], "y")
    rows = spark.createDataFrame([("a", None), ("b", 4.0)], "id string, x double")
    out = {r["id"]: r for r in predict(model, rows).collect()}
    assert out["a"]["prediction"] is None and out["a"]["positive_diagnosis_probability"] is None
    assert out["b"]["prediction"] == 1


def test_fit_matches_newton_and_survives_save_and_load(spark, tiny_dir, scratch_dir):
    prepared = prepared_table(spark, tiny_dir)
    train = prepared.where(F.col("split") == "train")
    model = fit_logistic(train, CATEGORICAL, NUMERIC, TARGET)
    rows = train.where(complete_rows(train, NUMERIC))
    encoder = PipelineModel(stages=model.pipeline.stages[:-1])
    data = encoder.transform(rows).select(vector_to_array("features").alias("x"), F.col(TARGET).cast("double").alias("y")).toPandas()
    w, b = newton_logistic(np.vstack(data["x"].values), data["y"].values)
    got = model.logistic.coefficients.toArray()
    err = np.abs(got - w)
    assert np.all((err <= 1e-4) | (err <= 1e-3 * np.abs(w)))
    assert abs(model.logistic.intercept - b) <= max(1e-4, 1e-3 * abs(b))
    model.save(scratch_dir + "/model")
    again = FittedModel.load(spark, scratch_dir + "/model")
    test = prepared.where(F.col("split") == "test")
    before = {r["id"]: r["prediction"] for r in predict(model, test).collect()}
    after = {r["id"]: r["prediction"] for r in predict(again, test).collect()}
    assert before == after and again.names == model.names


def test_ranked_coefficients_are_ordered(spark, tiny_dir):
    ranked = training.rank_coefficients(spark, tiny_dir, k=10).orderBy("rank").collect()
    values = [r["coefficient"] for r in ranked]
    assert [r["rank"] for r in ranked] == list(range(1, 11)) and values == sorted(values)
    by_size = training.rank_coefficients_by_magnitude(spark, tiny_dir, k=10).orderBy("rank").collect()
    sizes = [abs(r["coefficient"]) for r in by_size]
    assert sizes == sorted(sizes, reverse=True)


def test_input_check_accepts_widened_numbers_and_refuses_missing_columns(spark):
    from dxflow.plans.training import check_inputs

    train = spark.createDataFrame([(str(i), "a" if i % 2 else "b", float(i), i % 2) for i in range(8)], "id string, k string, x double, y long")
    model = fit_logistic(train, ["k"], ["x"], "y")
    as_long = spark.createDataFrame([("1", "a", 3)], "id string, k string, x long")
    check_inputs(as_long, model, widen_numbers=True)
    with pytest.raises(ValueError):
        check_inputs(as_long, model)
    with pytest.raises(ValueError):
        check_inputs(spark.createDataFrame([("1", 3.0)], "id string, x double"), model, widen_numbers=True)
    as_text = spark.createDataFrame([("1", "a", "3")], "id string, k string, x string")
    with pytest.raises(ValueError):
        check_inputs(as_text, model, widen_numbers=True)
