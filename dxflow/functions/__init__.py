"""Column expressions used across the flow.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation; none is a Python UDF.
"""

from dxflow.functions.labels import binarize_label
from dxflow.functions.lifestyle import healthy_lifestyle_score, register_lifestyle_function
from dxflow.functions.numbers import is_integer_literal, parse_numeric, parse_integer
from dxflow.functions.hashing import split_hash, in_threshold_test

__all__ = [
    "binarize_label",
    "healthy_lifestyle_score",
    "register_lifestyle_function",
    "is_integer_literal",
    "parse_numeric",
    "parse_integer",
    "split_hash",
    "in_threshold_test",
]
