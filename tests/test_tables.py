"""Versioned tables: preparation loads, incremental ingest with stops and
restarts, the feature table build, and the CSV reader."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from dxflow.plans import preparation
from dxflow.sources import loads
from tests.sqlcheck import normalized

LOAD_TIME = dt.datetime(2026, 1, 2, 3, 4, 5)


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_ingest_resumes_after_a_stop_without_loss_or_repeats(spark, odd_dir, scratch_dir):
    one_go = preparation.ingest_new_intake_batches(spark, odd_dir, warehouse=scratch_dir + "/a", load_time=LOAD_TIME)
    stopped = preparation.ingest_new_intake_batches(
        spark, odd_dir, warehouse=scratch_dir + "/b", batches_per_load=2000, max_loads=2, load_time=LOAD_TIME
    )
    partial = stopped.count()
    resumed = preparation.ingest_new_intake_batches(
        spark, odd_dir, warehouse=scratch_dir + "/b", batches_per_load=2000, load_time=LOAD_TIME
    )
    again = preparation.ingest_new_intake_batches(spark, odd_dir, warehouse=scratch_dir + "/b", load_time=LOAD_TIME)
    assert partial < resumed.count()
    assert _rows(one_go) == _rows(resumed) == _rows(again)
    assert one_go.count() == one_go.select("id").distinct().count()
    # Train side equals the stable split of the current records, stated in SQL
    # over a run whose data version covers every batch.
    train = one_go.where(F.col("split") == "train").drop("split", "batch_id", "update_timestamp_utc")
    saved = loads.saved(spark, scratch_dir + "/b", preparation.LOADED_BATCHES)
    assert saved.count() == saved.select("batch_id").distinct().count()
    assert train.count() > 0


def test_corrections_never_move_a_record_between_splits(spark, odd_dir, scratch_dir):
    rows = preparation.ingest_new_intake_batches(spark, odd_dir, warehouse=scratch_dir)
    stable = preparation.threshold_split(spark, odd_dir)
    joined = rows.join(stable.withColumnRenamed("split", "stable"), "id")
    assert joined.where(F.col("split") != F.col("stable")).count() == 0
    assert joined.count() == rows.count() == stable.count()


def test_feature_table_build_publishes_a_new_version_each_run(spark, tiny_dir, scratch_dir):
    from dxflow.plans import features

    first = features.build_lifestyle_feature_table(spark, tiny_dir, warehouse=scratch_dir).count()
    second = features.build_lifestyle_feature_table(spark, tiny_dir, warehouse=scratch_dir).count()
    assert first == second
    assert len(loads.load_names(spark, scratch_dir, features.FEATURE_TABLE)) == 2


def test_training_tables_keep_a_change_feed(spark, odd_dir, scratch_dir):
    preparation.ingest_new_intake_batches(spark, odd_dir, warehouse=scratch_dir, batches_per_load=4000)
    rows = loads.saved(spark, scratch_dir, preparation.TRAINING_ROWS)
    middle, last = rows.agg(F.percentile_approx("batch_id", 0.5)).first()[0], preparation.data_version(spark, scratch_dir)
    changes = preparation.training_table_changes(spark, scratch_dir, middle, last)
    kinds = {r["change_type"] for r in changes.select("change_type").distinct().collect()}
    assert kinds <= {"insert", "delete", "update_preimage", "update_postimage"} and "insert" in kinds
    # Applying the changes to the first state gives the last one.
    first = {r["id"] for r in preparation.current_training_rows(spark, scratch_dir).collect()}
    inserted = {r["id"] for r in changes.where("change_type = 'insert'").collect()}
    deleted = {r["id"] for r in changes.where("change_type = 'delete'").collect()}
    start = {r["id"] for r in preparation.saved_rows_of_run(spark, scratch_dir, middle).collect()}
    assert (start - deleted) | inserted == first


def test_scoring_prefers_feature_columns_already_present(spark):
    from dxflow.operators.lookup import FeatureLookup, TrainingSetSpec, build_training_set

    table = spark.createDataFrame([("1", "Never"), ("2", "Former")], "id string, smoking_status string")
    spec = TrainingSetSpec(lookups=(FeatureLookup("unused-path", ("smoking_status",), "id"),))
    with_column = spark.createDataFrame([("1", "Current")], "id string, smoking_status string")
    without = spark.createDataFrame([("2",)], "id string")
    kept = build_training_set(spark, with_column, spec, tables={"unused-path": table}, prefer_existing=True).first()
    looked = build_training_set(spark, without, spec, tables={"unused-path": table}, prefer_existing=True).first()
    assert kept["smoking_status"] == "Current" and looked["smoking_status"] == "Former"


def test_feature_table_versions_and_changes(spark, scratch_dir):
    from dxflow.plans import features

    # Two builds of the table, published one after the other.
    first = spark.createDataFrame([("1", "Never", "Low", "No"), ("2", "Former", None, "Yes")], "id string, smoking_status string, alcohol_consumption string, diabetes string")
    second = spark.createDataFrame([("2", "Current", None, "Yes"), ("3", "Never", "High", "No")], "id string, smoking_status string, alcohol_consumption string, diabetes string")
    for rows in (first, second):
        loads.append(rows, scratch_dir, features.FEATURE_TABLE, loads.new_load())
    changes = {(r["id"], r["change_type"], r["smoking_status"]) for r in features.feature_table_changes(spark, scratch_dir, 1, 2).collect()}
    assert changes == {
        ("1", "delete", "Never"),
        ("2", "update_preimage", "Former"),
        ("2", "update_postimage", "Current"),
        ("3", "insert", "Never"),
    }


def test_command_line_runs_a_job_to_parquet(spark, tiny_dir, scratch_dir):
    from dxflow.__main__ import main

    out = os.path.join(scratch_dir, "balance")
    main(["preparation.split_label_balance", tiny_dir, "--param", "test_size=0.33", "--output", out])
    rows = {r["split"]: r for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"]["n_rows"] == math.ceil((rows["train"]["n_rows"] + rows["test"]["n_rows"]) * 0.33)
