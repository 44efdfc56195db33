"""Run-history jobs against their SQL statements, plus registration rules."""

from __future__ import annotations


import pytest

from dxflow.plans import history, job_sql
from tests.sqlcheck import assert_same

JOBS = {
    "run_metrics_long": history.run_metrics_long,
    "run_params_long": history.run_params_long,
    "newest_tagged_run": history.newest_tagged_run,
    "model_version_numbers": history.model_version_numbers,
    "resolve_model_alias": history.resolve_model_alias,
    "experiment_metric_summary": history.experiment_metric_summary,
    "input_schema_check": history.input_schema_check,
    "register_model_version": history.register_model_version,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), job_sql(name), odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_tiny_scale(spark, tiny_dir, name):
    assert_same(JOBS[name](spark, tiny_dir), job_sql(name), tiny_dir)


def test_register_moves_alias_and_numbers_next_version(spark, tiny_dir, scratch_dir):
    first = history.register_model_version(spark, tiny_dir, warehouse=scratch_dir).collect()
    assert len(first) == 1 and first[0]["alias"] == "latest-model"
    name, version, run = first[0]["model_name"], first[0]["version"], first[0]["run_id"]
    before = [r for r in history.model_version_numbers(spark, tiny_dir).collect() if r["model_name"] == name]
    assert version == len(before) + 1
    second = history.register_model_version(spark, tiny_dir, model_name=name, run_id=run, warehouse=scratch_dir).first()
    assert second["version"] == version + 1
    from dxflow.operators.runs import resolve_alias
    from dxflow.sources.tables import read_table

    view = history.registry_view(spark, tiny_dir, scratch_dir)
    resolved = {r["model_name"]: r for r in resolve_alias(view, read_table(spark, tiny_dir, "runs")).collect()}
    assert resolved[name]["version"] == version + 1


def test_register_refuses_unknown_and_unfinished_runs(spark, tiny_dir, scratch_dir):
    with pytest.raises(ValueError):
        history.register_model_version(spark, tiny_dir, model_name="m", run_id="no-such-run", warehouse=scratch_dir)
    runs = history.all_runs(spark, tiny_dir)
    unfinished = runs.where("status <> 'FINISHED'").select("run_id").limit(1).collect()
    if unfinished:
        with pytest.raises(ValueError):
            history.register_model_version(
                spark, tiny_dir, model_name="m", run_id=unfinished[0]["run_id"], warehouse=scratch_dir
            )


def test_input_schema_check_statuses(spark, tiny_dir):
    rows = {r["column"]: r for r in history.input_schema_check(spark, tiny_dir).collect()}
    assert rows["request_id"]["status"] == "extra"
    assert rows["age"]["status"] in {"ok", "type_mismatch"}
    assert all(r["status"] in {"ok", "missing", "extra", "type_mismatch"} for r in rows.values())
