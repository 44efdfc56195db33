"""Streaming jobs on rows built here: the final tables equal the batch jobs,
late and repeated rows change nothing, and a restart neither loses nor
repeats rows."""

from __future__ import annotations

import datetime as dt
import os


from dxflow.config import CATEGORICAL, TARGET
from dxflow.plans.features import current_lifestyle
from dxflow.plans.preparation import current_training_rows
from dxflow.operators.latest import current_lines
from dxflow.operators.preparation import typed_rows
from dxflow.operators.splits import threshold_split
from dxflow.sources.tables import ASSESSMENTS, LIFESTYLE_UPDATES
from dxflow.streaming.intake import start_intake_stream
from dxflow.streaming.lifestyle import feature_table, start_lifestyle_stream

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _run(start, *args):
    query = start(*args)
    query.awaitTermination()


def test_lifestyle_stream_equals_batch_merge_across_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    first = [
        ("r1", "Never", "Low", "No", _t(1), _t(1), "intake_form"),
        ("r1", "Never", "Low", "No", _t(1), _t(1), "intake_form"),  # exact copy
        ("r2", "Former", None, "Yes", _t(2), _t(2), "ehr_sync"),
        (None, "Current", "High", "No", _t(3), _t(3), "intake_form"),  # no key
    ]
    second = [
        ("r1", "Current", "High", "Yes", _t(0.5), _t(10), "followup_call"),  # late and older: no change
        ("r2", "Current", "Low", "No", _t(5), _t(11), "followup_call"),  # newer answer wins
        ("r3", "never", " Low", "No ", _t(6), _t(12), "intake_form"),  # dirty values kept as given
        ("r2", "Former", None, "Yes", _t(5), _t(11), "ehr_sync"),  # tie on times: smallest values win
    ]
    spark.createDataFrame(first, LIFESTYLE_UPDATES).write.mode("append").parquet(source)
    _run(start_lifestyle_stream, spark, source, scratch_dir + "/wh", scratch_dir + "/ckpt")
    spark.createDataFrame(second, LIFESTYLE_UPDATES).write.mode("append").parquet(source)
    _run(start_lifestyle_stream, spark, source, scratch_dir + "/wh", scratch_dir + "/ckpt")
    _run(start_lifestyle_stream, spark, source, scratch_dir + "/wh", scratch_dir + "/ckpt")

    streamed = sorted(tuple(r) for r in feature_table(spark, scratch_dir + "/wh").collect())
    everything = spark.createDataFrame(first + second, LIFESTYLE_UPDATES)
    batch = sorted(tuple(r) for r in current_lifestyle(everything).collect())
    assert streamed == batch
    by_id = {r[0]: r for r in streamed}
    assert by_id["r1"][1:4] == ("Never", "Low", "No")
    assert by_id["r2"][1:4] == ("Current", "Low", "No") or by_id["r2"][1:4] == ("Former", None, "Yes")
    assert set(by_id) == {"r1", "r2", "r3"}


def _intake_row(record, batch, line, age="70", diagnosis="Yes", ingested=0.0):
    values = {c: "x" for c in CATEGORICAL}
    row = {
        "record_id": record,
        "batch_id": batch,
        "source_file": f"site-0001/week-{batch}.csv",
        "line_no": line,
        "layout_id": 1,
        "site_id": "site-0001",
        "ingested_at": _t(ingested),
        "visit_date": dt.date(2025, 2, 1),
        "age": age,
        "education_level": "12",
        "bmi": "23,4",
        "cognitive_test_score": " 55 ",
        **values,
        TARGET: diagnosis,
        "clinician_note": None,
    }
    return tuple(row[f.name] for f in ASSESSMENTS.fields)


def test_intake_stream_keeps_newest_version_per_record(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    early = [
        _intake_row("A1", 200, 1, age="71", ingested=1),  # correction arrives before the original
        _intake_row("A2", 100, 2, age="n/a", diagnosis="yes", ingested=1),
    ]
    late = [
        _intake_row("A1", 100, 1, age="70", ingested=5),
        _intake_row("A2", 100, 2, age="n/a", diagnosis="yes", ingested=5),  # exact copy
        _intake_row("A3", 150, 7, age="1e2", ingested=6),
    ]
    spark.createDataFrame(early, ASSESSMENTS).write.mode("append").parquet(source)
    _run(start_intake_stream, spark, source, scratch_dir + "/wh", scratch_dir + "/ckpt")
    spark.createDataFrame(late, ASSESSMENTS).write.mode("append").parquet(source)
    _run(start_intake_stream, spark, source, scratch_dir + "/wh", scratch_dir + "/ckpt")

    streamed = current_training_rows(spark, scratch_dir + "/wh").drop("update_timestamp_utc")
    all_rows = spark.createDataFrame(early + late, ASSESSMENTS)
    batch = threshold_split(typed_rows(current_lines(all_rows)), 0.2, 42).select(*streamed.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    got = {r["id"]: r for r in streamed.collect()}
    assert got["A1"]["age"] == 71.0 and got["A1"]["batch_id"] == 200
    assert got["A2"]["age"] is None and got["A2"][TARGET] == 0
    assert got["A3"]["age"] == 100.0 and got["A3"]["bmi"] is None and got["A3"]["cognitive_test_score"] == 55.0
    quarantined = spark.read.parquet(scratch_dir + "/wh/quarantine").select("record_id", "column", "raw_value").distinct()
    cells = {(r[0], r[1]) for r in quarantined.collect()}
    assert ("A2", "age") in cells and ("A1", "bmi") in cells


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    from dxflow.sources import loads
    from dxflow.streaming.lifestyle import ANSWER_LOG, merge_batch

    rows = spark.createDataFrame([("r1", "Never", "Low", "No", _t(1), _t(1), "intake_form")], LIFESTYLE_UPDATES)
    merge_batch(rows, 0, scratch_dir)
    merge_batch(rows, 0, scratch_dir)  # the same micro-batch delivered again
    assert loads.saved(spark, scratch_dir, ANSWER_LOG).count() == 1
    assert feature_table(spark, scratch_dir).count() == 1


def test_a_load_is_written_once_and_completed_after_a_stop(spark, scratch_dir):
    from dxflow.sources import loads

    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    assert loads.saved(spark, scratch_dir, "t") is None and loads.newest(spark, scratch_dir, "t") is None
    os.makedirs(f"{scratch_dir}/t/load=a/_temporary")  # left by a run that stopped
    assert loads.saved(spark, scratch_dir, "t") is None
    for _ in range(2):
        assert loads.append(rows, scratch_dir, "t", "a").collect() == [("a", 1)]
    loads.append(rows.limit(0), scratch_dir, "t", "b")
    assert loads.saved(spark, scratch_dir, "t").count() == 1 and loads.load_names(spark, scratch_dir, "t") == ["a", "b"]
    assert loads.newest(spark, scratch_dir, "t").count() == 0


def test_scoring_stream_emits_each_request_once_across_restarts(spark, scratch_dir):
    from dxflow.config import LIFESTYLE_SCORE
    from dxflow.functions.lifestyle import FUNCTION_NAME, FUNCTION_SQL, register_lifestyle_function
    from dxflow.operators.lookup import FeatureFunction, FeatureLookup, TrainingSetSpec
    from dxflow.operators.model import fit_logistic
    from dxflow.sources.tables import SCORE_REQUESTS
    from dxflow.streaming.scoring import start_scoring_stream

    register_lifestyle_function(spark)
    kept = [c for c in CATEGORICAL if c not in ("smoking_status", "alcohol_consumption", "diabetes")]
    numeric = ["age", "education_level", "bmi", "cognitive_test_score", LIFESTYLE_SCORE]

    def features(i):
        return {c: ("A" if i % 2 else "B") for c in CATEGORICAL}

    train_rows = []
    for i in range(40):
        row = features(i)
        row.update({"age": 60.0 + i, "education_level": float(i % 5), "bmi": 20.0 + i % 7,
                    "cognitive_test_score": 90.0 - i, LIFESTYLE_SCORE: 5, TARGET: 1 if i > 20 else 0})
        train_rows.append(row)
    train = spark.createDataFrame(train_rows)
    model = fit_logistic(train, CATEGORICAL, numeric, TARGET)
    answers = spark.createDataFrame([("R1", "Never", "Low", "No")], "id string, smoking_status string, alcohol_consumption string, diabetes string")
    tables = {"answers": answers}
    spec = TrainingSetSpec(
        lookups=(FeatureLookup("answers", ("smoking_status", "alcohol_consumption", "diabetes"), "id"),),
        functions=(FeatureFunction(FUNCTION_NAME, ("physical_activity_level",), LIFESTYLE_SCORE, FUNCTION_SQL),),
    )

    def request(request_id, record, hours, age=70):
        values = {"request_id": request_id, "record_id": record, "requested_at": _t(hours), "channel": "api",
                  "age": age, "education_level": 3, "bmi": 25.0, "cognitive_test_score": 60}
        values.update({c: "A" for c in kept})
        return tuple(values[f.name] for f in SCORE_REQUESTS.fields)

    source = scratch_dir + "/requests"
    out, ckpt = scratch_dir + "/predictions", scratch_dir + "/ckpt"
    spark.createDataFrame([request(1, "R1", 1), request(2, "R9", 2, age=None), request(1, "R1", 1)], SCORE_REQUESTS).write.mode("append").parquet(source)
    _run(start_scoring_stream, spark, source, model, spec, tables, out, ckpt)
    # A retry of request 1 arrives in a later micro-batch, after a restart.
    spark.createDataFrame([request(3, "R1", 5), request(1, "R1", 1)], SCORE_REQUESTS).write.mode("append").parquet(source)
    _run(start_scoring_stream, spark, source, model, spec, tables, out, ckpt)
    _run(start_scoring_stream, spark, source, model, spec, tables, out, ckpt)

    rows = {r["request_id"]: r for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert spark.read.parquet(out).count() == 3
    assert rows[1]["smoking_status"] == "Never" and rows[2]["smoking_status"] is None
    assert rows[2]["prediction"] is None and rows[2]["positive_diagnosis_probability"] is None
    assert rows[1]["prediction"] in (0, 1) and rows[1][LIFESTYLE_SCORE] == 5
