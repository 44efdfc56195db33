"""Compare a Spark job's result with the same result stated in SQL.

The SQL runs in DuckDB over views named after the input tables. Rows are
compared as multisets after normalising values: floats to 9 significant
digits, timestamps to UTC, lists and maps to sorted tuples.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "assessments",
    "lifestyle_updates",
    "score_requests",
    "runs",
    "model_registrations",
    "intake_headers",
    "orders",
    "customer",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    # Spark returns naive local datetimes for timestamps; convert via UTC session.
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, data_dir)
    assert [n.lower() for n in s_names] == [n.lower() for n in d_names], (s_names, d_names)
    left, right = normalized(s_rows), normalized(d_rows)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_sql = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} spark rows vs {sum(right.values())} sql rows; "
            f"only in spark: {only_spark}; only in sql: {only_sql}"
        )
