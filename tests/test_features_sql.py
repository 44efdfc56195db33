"""Lifestyle feature jobs against their SQL statements."""

from __future__ import annotations

import pytest

from dxflow.plans import features, job_sql
from tests.sqlcheck import assert_same

JOBS = {
    "merge_lifestyle_updates": features.merge_lifestyle_updates,
    "key_violations": features.key_violations,
    "lifestyle_features_as_of": features.lifestyle_features_as_of,
    "lifestyle_table_changes": features.lifestyle_table_changes,
    "assessment_table_changes": features.assessment_table_changes,
    "lifestyle_lookup": features.lifestyle_lookup,
    "answers_for_requests": features.answers_for_requests,
    "lookup_coverage": features.lookup_coverage,
    "build_lifestyle_feature_table": features.build_lifestyle_feature_table,
    "assemble_training_set": features.assemble_training_set,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), job_sql(name), odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_tiny_scale(spark, tiny_dir, name):
    assert_same(JOBS[name](spark, tiny_dir), job_sql(name), tiny_dir)
