"""Tables saved in buckets: joins leave them in place, and other sessions find them."""

from __future__ import annotations

import pytest

from dxflow.operators.lookup import feature_lookup
from dxflow.plans import features
from dxflow.sources import buckets


@pytest.fixture()
def without_broadcast(spark):
    """Joins as for tables that are too large to be sent to every task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "40"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    return plan.count("Exchange hashpartitioning")


def test_lookups_do_not_shuffle_the_saved_table(spark, scratch_dir, without_broadcast):
    answers = spark.createDataFrame([("a", "x"), ("b", None), ("é'", "y")], "id string, answer string")
    asked = spark.createDataFrame([("a", 1), ("a", 2), ("c", 3), (None, 4), ("é'", 5)], "record string, n int")
    saved = buckets.save(answers, scratch_dir, "answers", "id", 16)
    found = feature_lookup(asked, saved, "record", ["answer"])
    assert exchanges(found) == 1 and exchanges(feature_lookup(asked, answers, "record", ["answer"])) == 2
    assert {r.n: r.answer for r in found.collect()} == {1: "x", 2: "x", 3: None, 4: None, 5: "y"}


def test_another_session_reads_the_newest_load_in_its_buckets(spark, scratch_dir, without_broadcast):
    assert buckets.newest(spark, scratch_dir, "answers", "id", 16) is None
    for answer in ("old", "new"):
        name = buckets.save(spark.createDataFrame([("a", answer)], "id string, answer string"), scratch_dir, "answers", "id", 16)
    assert name.collect() == [("a", "new")]
    # A session with a catalog of its own knows none of the tables.
    for table in spark.catalog.listTables():
        if table.name.startswith("answers_by_id_16_"):
            spark.sql(f"DROP TABLE {table.name}")
    read = buckets.newest(spark, scratch_dir, "answers", "id", 16)
    assert read.collect() == [("a", "new")]
    assert exchanges(feature_lookup(spark.range(5).selectExpr("string(id) AS record"), read, "record", ["answer"])) == 1
    assert buckets.newest(spark, scratch_dir, "answers", "id", 8) is None


def test_requests_reuse_the_saved_answers(spark, tiny_dir, scratch_dir, without_broadcast):
    first = features.answers_for_requests(spark, tiny_dir, scratch_dir, 16)
    again = features.answers_for_requests(spark, tiny_dir, scratch_dir, 16)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert first.inputFiles() == again.inputFiles()
    features.save_lookup_table(spark, tiny_dir, scratch_dir, 16)
    assert features.answers_for_requests(spark, tiny_dir, scratch_dir, 16).inputFiles() != first.inputFiles()
