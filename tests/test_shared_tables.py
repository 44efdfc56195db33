"""Tables that several jobs and streams keep in one warehouse."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dxflow.functions.numbers import parse_numeric
from dxflow.operators.parsing import decide_numeric_types
from dxflow.plans import features, history, preparation
from dxflow.sources import loads
from dxflow.sources.tables import read_table
from dxflow.streaming.intake import start_intake_stream


def _part(spark, data_dir, path, condition):
    read_table(spark, data_dir, "assessments").where(condition).write.parquet(path)


def test_streams_load_everything_after_a_batch_load_and_with_new_checkpoints(spark, tiny_dir, scratch_dir):
    middle = read_table(spark, tiny_dir, "assessments").agg(F.percentile_approx("batch_id", [0.33, 0.66])).first()[0]
    first, second, third = (os.path.join(scratch_dir, name) for name in ("a", "b", "c"))
    _part(spark, tiny_dir, f"{first}/assessments.parquet", F.col("batch_id") <= middle[0])
    _part(spark, tiny_dir, second, (F.col("batch_id") > middle[0]) & (F.col("batch_id") <= middle[1]))
    _part(spark, tiny_dir, third, F.col("batch_id") > middle[1])
    warehouse = os.path.join(scratch_dir, "warehouse")
    preparation.prepare_training_tables(spark, first, warehouse=warehouse)
    for source in (second, third):
        for _ in range(2):  # the second start finds nothing new
            start_intake_stream(spark, source, warehouse, f"{source}-checkpoint").awaitTermination()
    ids = read_table(spark, tiny_dir, "assessments").select("record_id").distinct().count()
    kept = preparation.train_set(spark, warehouse).union(preparation.test_set(spark, warehouse))
    assert kept.count() == ids == kept.select("id").distinct().count()


def test_a_load_that_stops_half_way_can_be_repeated(spark, tiny_dir, scratch_dir, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        append = loads.append
        patched.setattr(loads, "append", lambda df, root, table, load: stop() if table == preparation.LOADED_BATCHES else append(df, root, table, load))
        preparation.prepare_training_tables(spark, tiny_dir, warehouse=scratch_dir)
    rows = preparation.prepare_training_tables(spark, tiny_dir, warehouse=scratch_dir)
    assert rows.count() == rows.select("id").distinct().count() == preparation.current_training_rows(spark, scratch_dir).count()


def test_feature_jobs_share_a_warehouse(spark, tiny_dir, scratch_dir):
    built = features.build_lifestyle_feature_table(spark, tiny_dir, warehouse=scratch_dir).count()
    merged = features.merge_lifestyle_updates(spark, tiny_dir, warehouse=scratch_dir)
    assert "updated_at" in merged.columns and merged.count() > 0
    assert features.feature_table_version(spark, scratch_dir, 1).count() == built


def test_a_new_registration_is_what_the_alias_returns(spark, tiny_dir, scratch_dir):
    new = history.register_model_version(spark, tiny_dir, warehouse=scratch_dir).first()
    found = history.resolve_model_alias(spark, tiny_dir, warehouse=scratch_dir).where(F.col("model_name") == new.model_name).first()
    assert (found.version, found.run_id) == (new.version, new.run_id)


def test_schema_check_sees_the_columns_of_the_file(spark, tiny_dir, scratch_dir):
    for name in ("runs", "score_requests"):
        table = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        table.drop("bmi").write.parquet(f"{scratch_dir}/{name}.parquet")
    found = {r["column"]: r["status"] for r in history.input_schema_check(spark, scratch_dir).collect()}
    assert found["bmi"] == "missing"


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("72\r",), ("72\n",), (" 72 ",)], "x string")
    assert [r[0] for r in rows.select(parse_numeric(F.col("x"))).collect()] == [None, None, 72.0]
    large = spark.createDataFrame([("123456789012345678901234567890",), ("1",)], "x string")
    assert decide_numeric_types(large, ["x"])["x"]["type"] == "double"
