"""Intake jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dxflow.operators.keys import likely_matches
from dxflow.plans import intake, job_sql
from dxflow.sources.tables import read_table
from tests.conftest import data_root
from tests.sqlcheck import assert_same, duckdb_rows

JOBS = {
    "normalize_header_names": intake.normalize_header_names,
    "header_name_collisions": intake.header_name_collisions,
    "coerce_numeric_values": intake.coerce_numeric_values,
    "numeric_column_types": intake.numeric_column_types,
    "binarize_diagnosis": intake.binarize_diagnosis,
    "assign_dense_row_ids": intake.assign_dense_row_ids,
    "preprocess_assessments": intake.preprocess_assessments,
    "quarantine_bad_numbers": intake.quarantine_bad_numbers,
    "current_assessments": intake.current_assessments,
    "exact_duplicate_lines": intake.exact_duplicate_lines,
    "corrected_records": intake.corrected_records,
    "late_arriving_assessments": intake.late_arriving_assessments,
    "intake_batch_summary": intake.intake_batch_summary,
    "site_intake_quality": intake.site_intake_quality,
    "site_category_quality": intake.site_category_quality,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), job_sql(name), odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_tiny_scale(spark, tiny_dir, name):
    assert_same(JOBS[name](spark, tiny_dir), job_sql(name), tiny_dir)


@pytest.mark.parametrize(("name", "count"), [("exact_duplicate_lines", 2), ("corrected_records", 2)])
def test_lines_without_a_batch_or_number_are_compared_too(spark, scratch_dir, name, count):
    schema = read_table(spark, os.path.join(data_root(), "sf0.001"), "assessments").schema
    lines = [("a", None, 1, "Low"), ("a", None, 1, "Low"), ("a", 2, 1, "High"), ("b", 1, None, "Low"), ("b", 1, None, "Low"), ("b", 1, 5, "High")]
    values = [{"record_id": r, "batch_id": b, "line_no": n, "stress_levels": v} for r, b, n, v in lines]
    spark.createDataFrame([[v.get(f) for f in schema.names] for v in values], schema).write.parquet(f"{scratch_dir}/assessments.parquet")
    found = JOBS[name](spark, scratch_dir)
    assert found.count() == count
    assert_same(found, job_sql(name), scratch_dir)


@pytest.mark.parametrize("name", ["exact_duplicate_lines", "corrected_records"])
def test_texts_are_dropped_before_a_shuffle_where_no_key_repeats(spark, tiny_dir, name):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "100"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = JOBS[name](spark, tiny_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for key in settings:
            spark.conf.unset(key)
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "clinician_note" in line]
    assert scans
    for i in scans:
        above = next(line for line in reversed(plan[:i]) if "Exchange" in line or "Join" in line)
        assert "BroadcastHashJoin" in above


def test_likely_matches_keep_every_match_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    keys = rows.where("a IS NULL OR a % 100 = 0")
    found = likely_matches(rows, keys)
    assert found.intersect(keys).count() == 200 and found.count() < 220
    assert likely_matches(rows, keys.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_counts_are_exact_when_small_and_close_when_large(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {r["column"]: r["n_distinct"] for r in intake.distinct_values_approx(spark, path).collect()}
    columns = list(got)
    sql = "SELECT " + ", ".join(f'count(DISTINCT "{c}")' for c in columns) + " FROM assessments"
    exact = dict(zip(columns, duckdb_rows(sql, path)[1][0]))
    for c in columns:
        if exact[c] < 100:
            assert got[c] == exact[c], c
        else:
            assert abs(got[c] - exact[c]) <= 0.05 * exact[c], c


def test_raising_the_lag_limit_never_adds_rows(spark, odd_dir):
    def keys(limit):
        rows = intake.late_arriving_assessments(spark, odd_dir, max_lag_days=limit).select("batch_id", "line_no").collect()
        return {tuple(r) for r in rows}

    at_30, at_90, at_400 = keys(30), keys(90), keys(400)
    assert at_400 <= at_90 <= at_30 and len(at_30) > len(at_400)


def test_quarantine_writes_its_own_table(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "quarantine")
    written = intake.quarantine_bad_numbers(spark, odd_dir, output_path=out)
    assert written.count() == intake.quarantine_bad_numbers(spark, odd_dir).count() > 0
    assert set(spark.read.parquet(out).columns) == {"batch_id", "line_no", "record_id", "column", "raw_value"}


def test_variants_differ_from_the_usual_spelling_by_case_or_spaces(spark, scratch_dir):
    schema = read_table(spark, os.path.join(data_root(), "sf0.001"), "assessments").schema
    rows = [("a", 1, "Low"), ("a", 2, "Low"), ("b", 3, "low"), ("b", 4, " Low "), ("b", 5, "High"), ("b", 5, "High"), ("c", 6, None)]
    values = [{"batch_id": 1, "site_id": s, "line_no": n, "stress_levels": v} for s, n, v in rows]
    spark.createDataFrame([[v.get(f) for f in schema.names] for v in values], schema).write.parquet(f"{scratch_dir}/assessments.parquet")
    found = {tuple(r) for r in intake.site_category_quality(spark, scratch_dir).collect()}
    assert found == {("a", 2, 0, 0.0), ("b", 3, 2, 2 / 3), ("c", 0, 0, None)}
