"""Operators on small rows built here, including the awkward ones: nulls,
repeated keys, dirty text and zero denominators."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from dxflow.functions.labels import binarize_label
from dxflow.functions.lifestyle import healthy_lifestyle_score, register_lifestyle_function
from dxflow.functions.numbers import parse_numeric
from dxflow.operators import encoding, metrics
from dxflow.operators.changes import table_changes
from dxflow.operators.keys import key_violations
from dxflow.operators.lookup import feature_lookup
from dxflow.operators.parsing import numeric_types
from dxflow.operators.profile import exact_quartiles, profile
from dxflow.operators.row_ids import dense_row_ids
from dxflow.operators.splits import exact_split, seeded_sample, threshold_split


def test_exact_split_follows_hash_order(spark):
    ids = spark.createDataFrame([(str(i),) for i in range(10)], "id string")
    at_02 = {r["id"] for r in exact_split(ids, 0.2, 42).where("split = 'test'").collect()}
    at_033 = {r["id"] for r in exact_split(ids, 0.33, 42).where("split = 'test'").collect()}
    assert at_02 == {"8", "5"}
    assert at_033 == {"8", "5", "6", "3"}


def test_exact_split_size_and_partition_independence(spark):
    ids = spark.range(0, 1000).select(F.col("id").cast("string").alias("id"))
    a = exact_split(ids.repartition(7), 0.07, 3)
    b = exact_split(ids.repartition(2), 0.07, 3)
    assert a.where("split = 'test'").count() == 70
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert exact_split(ids.limit(100), 0.07, 3).where("split = 'test'").count() == 8


def test_threshold_split_is_stable_under_appends(spark):
    small = spark.createDataFrame([(f"A{i}",) for i in range(50)], "id string")
    big = spark.createDataFrame([(f"A{i}",) for i in range(500)], "id string")
    before = {r["id"]: r["split"] for r in threshold_split(small, 0.2, 42).collect()}
    after = {r["id"]: r["split"] for r in threshold_split(big, 0.2, 42).collect()}
    assert all(after[k] == v for k, v in before.items())


def test_seeded_sample_is_exact_and_repeatable(spark):
    ids = spark.range(0, 200).select(F.col("id").cast("string").alias("id"))
    first = [r["id"] for r in seeded_sample(ids, 10, 7).collect()]
    again = [r["id"] for r in seeded_sample(ids.repartition(5), 10, 7).collect()]
    assert len(set(first)) == 10 and sorted(first) == sorted(again)
    assert seeded_sample(ids.limit(3), 10, 7).count() == 3


def test_parse_rules(spark):
    good = ["1", " 2 ", "3.5", "1e3", "inf", "72.0", "-4"]
    bad = ["abc", "", "NaN", "1,000", "1d", "1f", "0x10", "23,4", "n/a", None]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = [r[0] for r in df.select(parse_numeric(F.col("v"))).collect()]
    assert got[: len(good)] == [1.0, 2.0, 3.5, 1000.0, float("inf"), 72.0, -4.0]
    assert got[len(good) :] == [None] * len(bad)


def test_numeric_type_decision(spark):
    df = spark.createDataFrame([("1", "1", "1", " 7 "), ("2", "2.5", "x", "8")], "a string, b string, c string, d string")
    types = {r["column"]: (r["type"], r["n_missing"]) for r in numeric_types(df, ["a", "b", "c", "d"]).collect()}
    assert types == {"a": ("long", 0), "b": ("double", 0), "c": ("double", 1), "d": ("long", 0)}
    with_null = spark.createDataFrame([("1",), (None,)], "a string")
    assert numeric_types(with_null, ["a"]).first()["type"] == "double"


def test_label_and_lifestyle_score_are_exact_matches(spark):
    df = spark.createDataFrame([("Yes", "Low"), ("yes", "Medium"), (" Yes", "High"), (None, "low"), ("No", None)], "d string, a string")
    out = df.select(binarize_label(F.col("d")).alias("y"), healthy_lifestyle_score(F.col("a")).alias("s")).collect()
    assert [r["y"] for r in out] == [1, 0, 0, 0, 0]
    assert [r["s"] for r in out] == [0, 5, 10, 5, 5]
    name = register_lifestyle_function(spark)
    via_sql = [r[0] for r in df.select(F.call_function(name, F.col("a"))).collect()]
    assert via_sql == [0, 5, 10, 5, 5]


def test_dense_ids_with_copies(spark):
    rows = [(1, 1), (1, 1), (1, 2), (2, 1), (1, 3), (2, 1), (2, 1)]
    df = spark.createDataFrame(rows, "batch_id long, line_no int").repartition(3)
    out = dense_row_ids(df, ["batch_id", "line_no"], start=10, num_partitions=4).collect()
    ids = sorted(r["row_id"] for r in out)
    assert ids == list(range(10, 17))
    by_key = sorted((r["batch_id"], r["line_no"], r["row_id"]) for r in out)
    assert [k[:2] for k in sorted(by_key, key=lambda t: t[2])] == sorted((b, l) for b, l in rows)


def test_key_violations_keep_null_and_repeats(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert sorted(map(tuple, key_violations(df, "k").collect()), key=str) == sorted([("a", 2), (None, 1)], key=str)


def test_table_changes_round_trip(spark):
    old = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, v string")
    new = spark.createDataFrame([(2, "z"), (3, None), (4, "w")], "k int, v string")
    changes = {(r["k"], r["change_type"], r["v"]) for r in table_changes(old, new, "k", ["v"], ["v"]).collect()}
    assert changes == {(1, "delete", "x"), (2, "update_preimage", "y"), (2, "update_postimage", "z"), (4, "insert", "w")}


def test_lookup_keeps_every_base_row(spark):
    base = spark.createDataFrame([("1",), ("9",), (None,)], "id string")
    feats = spark.createDataFrame([("1", "Never")], "id string, smoking_status string")
    out = sorted(map(tuple, feature_lookup(base, feats, "id", ["smoking_status"]).collect()), key=str)
    assert out == sorted([("1", "Never"), ("9", None), (None, None)], key=str)


def test_binary_metrics_and_report(spark):
    y = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]
    p = [1, 1, 1, 0, 1, 1, 0, 0, 0, 0]
    df = spark.createDataFrame(list(zip(y, p)), "y long, p long")
    m = metrics.binary_metrics(df, "y", "p").first()
    assert (m["precision"], m["recall"]) == pytest.approx((0.6, 0.75))
    assert m["f1"] == pytest.approx(0.666667, abs=1e-6)
    report = {r["row"]: r for r in metrics.classification_report(df, "y", "p").collect()}
    assert (report["0"]["precision"], report["0"]["recall"], report["0"]["f1"]) == pytest.approx((0.8, 0.666667, 0.727273), abs=1e-6)
    assert report["0"]["support"] == 6 and report["accuracy"]["f1"] == pytest.approx(0.7)
    assert report["accuracy"]["precision"] is None
    assert report["macro avg"]["f1"] == pytest.approx(0.696970, abs=1e-6)
    assert report["weighted avg"]["f1"] == pytest.approx(0.703030, abs=1e-6)
    none_positive = spark.createDataFrame([(1, 0), (0, 0)], "y long, p long")
    zero = metrics.binary_metrics(none_positive, "y", "p").first()
    assert (zero["precision"], zero["recall"], zero["f1"]) == (0.0, 0.0, 0.0)


def test_vocabularies_are_ordered_and_bounded(spark, monkeypatch):
    df = spark.createDataFrame([("b", None), ("a", "x"), (None, "x")], "p string, q string")
    vocab = encoding.vocabulary_table(df, ["p", "q"])
    assert encoding.collect_vocabularies(vocab, ["p", "q"]) == {"p": ["a", "b", None], "q": ["x", None]}
    monkeypatch.setattr(encoding, "MOST_VALUES", 4)
    with pytest.raises(ValueError, match="more than 4"):
        encoding.collect_vocabularies(vocab, ["p", "q"])


def test_exact_quartiles_match_sorted_positions(spark):
    values = {"a": [float((k * k) % 997) / 7 for k in range(1501)], "b": [5.0] * 900 + [float(k) for k in range(601)]}
    df = spark.createDataFrame([*zip(values["a"], values["b"], strict=True), (None, None)], "a double, b double").withColumn("c", F.lit(None).cast("double"))
    found = {r["column"]: r for r in exact_quartiles(df, ["a", "b", "c"]).collect()}
    assert set(found) == {"a", "b"}
    for column, column_values in values.items():
        expected = statistics.quantiles(column_values, n=4, method="inclusive")
        assert [found[column][q] for q in ("q25", "q50", "q75")] == pytest.approx(expected)


def test_profile_examples(spark):
    df = spark.createDataFrame([(1.0, "y"), (2.0, "x"), (3.0, "x"), (10.0, "y"), (None, None)], "n double, t string")
    rows = {r["column"]: r for r in profile(df, ["n"], ["t"]).collect()}
    n, t = rows["n"], rows["t"]
    assert n["count"] == 4 and n["mean"] == pytest.approx(4.0) and n["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (n["min"], n["q25"], n["q50"], n["q75"], n["max"]) == pytest.approx((1, 1.75, 2.5, 4.75, 10))
    assert (t["count"], t["unique"], t["top"], t["freq"]) == (4, 2, "x", 2)
    single = spark.createDataFrame([(5.0,)], "n double")
    assert profile(single, ["n"], []).first()["std"] is None
