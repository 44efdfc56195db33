"""Reusable DataFrame operators.

Each operator takes and returns DataFrames and column names; none collects
rows to the driver beyond bounded summaries (vocabularies, per-bucket or
per-partition counts, coefficients).
"""
