"""Physical-plan checks: the jobs stay in the JVM, never funnel data rows
through one task, and let pruning and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from dxflow.plans import evaluation, features, intake, preparation, training

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

ROW_LEVEL_JOBS = {
    "current_assessments": intake.current_assessments,
    "coerce_numeric_values": intake.coerce_numeric_values,
    "exact_duplicate_lines": intake.exact_duplicate_lines,
    "corrected_records": intake.corrected_records,
    "category_frequencies": preparation.category_frequencies,
    "label_rate_by_site": preparation.label_rate_by_site,
    "merge_lifestyle_updates": features.merge_lifestyle_updates,
    "lifestyle_lookup": features.lifestyle_lookup,
    "assessment_table_changes": features.assessment_table_changes,
    "metrics_by_country": evaluation.metrics_by_country,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ROW_LEVEL_JOBS))
def test_row_level_jobs_stay_in_the_jvm_and_spread_rows(spark, tiny_dir, name):
    plan = _plan(ROW_LEVEL_JOBS[name](spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_split_only_funnels_bounded_bucket_counts(spark, tiny_dir):
    plan = _plan(preparation.train_test_split(spark, tiny_dir))
    for line in plan.splitlines():
        if "Exchange SinglePartition" in line:
            # The only single-partition exchange carries per-bucket counts.
            index = plan.splitlines().index(line)
            assert "HashAggregate(keys=[_bucket" in plan.splitlines()[index + 1]


def test_split_sorts_the_whole_rows_once(spark, tiny_dir):
    scans = [line for line in _plan(preparation.prepared_table(spark, tiny_dir)).splitlines() if "FileScan" in line and "country" in line]
    assert len(scans) == 1


def test_exploration_does_not_split_again_when_its_report_is_read(spark, tiny_dir):
    assert "md5(" not in _plan(training.explore_assessments(spark, tiny_dir))


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(intake.current_assessments(spark, tiny_dir))
    assert "ReadSchema: struct<record_id:string,batch_id:bigint,line_no:int,ingested_at:timestamp>" in plan
    assert "clinician_note" not in plan


def test_version_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(preparation.reload_run_training_data(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(batch_id), LessThanOrEqual(batch_id," in plan


def test_model_scoring_has_no_python_udf(spark, tiny_dir):
    plan = _plan(training.predict_probability(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_point_in_time_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(features.lifestyle_features_as_of(spark, tiny_dir))
    assert "LessThanOrEqual(received_at," in plan
