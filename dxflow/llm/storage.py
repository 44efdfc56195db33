"""Intermediate tables in the cluster's shared folder, and names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dxflow.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared folder and read them back, so that
    later steps neither repeat the work nor depend on lost executors."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names with as many leading underscores as none of the table's columns
    has, for helper columns beside columns that the caller chose."""
    taken, mark = {column.lower() for column in df.columns}, "_"
    while any(mark + name.lower() in taken for name in names):
        mark += "_"
    return [mark + name for name in names]
