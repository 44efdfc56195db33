"""Splits and ids against brute-force versions computed in plain Python."""

from __future__ import annotations

import hashlib
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dxflow.operators.row_ids import dense_row_ids
from dxflow.operators.splits import exact_split, threshold_split

IDS = st.lists(st.text(alphabet="AB0123456789 é", min_size=1, max_size=6), min_size=1, max_size=60, unique=True)
SIZES = st.sampled_from([0.07, 0.2, 0.33, 0.5])
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _hash(seed: int, value: str) -> str:
    return hashlib.md5(f"{seed}:{value}".encode("utf-8")).hexdigest()


@SLOW
@given(ids=IDS, size=SIZES, seed=st.integers(min_value=0, max_value=99))
def test_exact_split_equals_sorting_all_ids(spark, ids, size, seed):
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(3)
    got = {r["id"]: r["split"] for r in exact_split(df, size, seed).collect()}
    k = math.ceil(len(ids) * size)
    ordered = sorted(ids, key=lambda v: (_hash(seed, v), v.encode("utf-8")))
    expected = {v: ("test" if i < k else "train") for i, v in enumerate(ordered)}
    assert got == expected


@SLOW
@given(ids=IDS, size=SIZES)
def test_threshold_split_equals_hash_prefix_rule(spark, ids, size):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["split"] for r in threshold_split(df, size, 42).collect()}
    expected = {v: ("test" if int(_hash(42, v)[:8], 16) < size * 2**32 else "train") for v in ids}
    assert got == expected


@SLOW
@given(keys=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 6)), min_size=1, max_size=40), start=st.integers(0, 1000))
def test_dense_ids_follow_file_order(spark, keys, start):
    df = spark.createDataFrame(keys, "batch_id long, line_no int").repartition(2)
    rows = dense_row_ids(df, ["batch_id", "line_no"], start=start, num_partitions=3).collect()
    by_id = sorted(rows, key=lambda r: r["row_id"])
    assert [r["row_id"] for r in by_id] == list(range(start, start + len(keys)))
    assert [(r["batch_id"], r["line_no"]) for r in by_id] == sorted(keys)
    # A second load that starts where the first ended reuses no id.
    again = dense_row_ids(df, ["batch_id", "line_no"], start=start + len(keys)).agg(F.min("row_id")).first()[0]
    assert again == start + len(keys)
