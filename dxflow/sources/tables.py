"""Declared schemas of the flow's input tables and a reader that applies them.

Reading with a declared schema fixes the types a job relies on (the raw
numeric text stays text, keys stay strings) and lets Spark skip inference.
Column pruning and filter pushdown reach the Parquet scan as usual, because
each job selects only what it needs from the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dxflow.config import CATEGORICAL, LIFESTYLE, NUMERIC, TARGET


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_STR = StringType()

ASSESSMENTS = _struct(
    ("record_id", _STR),
    ("batch_id", LongType()),
    ("source_file", _STR),
    ("line_no", IntegerType()),
    ("layout_id", IntegerType()),
    ("site_id", _STR),
    ("ingested_at", TimestampType()),
    ("visit_date", DateType()),
    *[(c, _STR) for c in NUMERIC],
    *[(c, _STR) for c in CATEGORICAL],
    (TARGET, _STR),
    ("clinician_note", _STR),
)

LIFESTYLE_UPDATES = _struct(
    ("record_id", _STR),
    *[(c, _STR) for c in LIFESTYLE],
    ("updated_at", TimestampType()),
    ("received_at", TimestampType()),
    ("source", _STR),
)

SCORE_REQUESTS = _struct(
    ("request_id", LongType()),
    ("record_id", _STR),
    ("requested_at", TimestampType()),
    ("channel", _STR),
    ("age", LongType()),
    ("education_level", LongType()),
    ("bmi", DoubleType()),
    ("cognitive_test_score", LongType()),
    *[(c, _STR) for c in CATEGORICAL if c not in LIFESTYLE],
)

CONFIRMED_DIAGNOSES = _struct(
    ("request_id", LongType()),
    ("confirmed_at", TimestampType()),
    ("diagnosis", _STR),
)

RUNS = _struct(
    ("run_id", _STR),
    ("experiment", _STR),
    ("status", _STR),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("tags", MapType(_STR, _STR)),
    ("params", MapType(_STR, _STR)),
    ("metrics", MapType(_STR, DoubleType())),
    ("train_table", _STR),
    ("data_version", LongType()),
    ("input_schema", _STR),
    ("model_path", _STR),
)

MODEL_REGISTRATIONS = _struct(
    ("model_name", _STR),
    ("run_id", _STR),
    ("registered_at", TimestampType()),
    ("alias", _STR),
    ("tags", MapType(_STR, _STR)),
)

INTAKE_HEADERS = _struct(
    ("layout_id", IntegerType()),
    ("position", IntegerType()),
    ("header", _STR),
)

SCHEMAS: dict[str, StructType] = {
    "assessments": ASSESSMENTS,
    "lifestyle_updates": LIFESTYLE_UPDATES,
    "score_requests": SCORE_REQUESTS,
    "confirmed_diagnoses": CONFIRMED_DIAGNOSES,
    "runs": RUNS,
    "model_registrations": MODEL_REGISTRATIONS,
    "intake_headers": INTAKE_HEADERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the flow's tables from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
