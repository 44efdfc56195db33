"""Saved tables: plain Parquet folders with one partition per load.

Every load appends a partition under its own name and never touches another. Spark
marks a partition that is complete; a load that is repeated under its name skips
what is complete already and writes the rest again. Readers pick the newest row per
key, or the newest load of a table that is always written whole, so copies left by
an interrupted write change nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOAD = "load"


def new_load() -> str:
    """A new name; later ones sort after earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def stream_load(spark: SparkSession, batch_id: int) -> str:
    """Name of a micro-batch's load: the id that its query keeps in its checkpoint, and
    the batch's number. A replayed batch has the same name; batches of other queries and
    of a new checkpoint have others."""
    return f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or ''}-{int(batch_id):012}"


def partition(root: str, table: str, load: str) -> str:
    """Folder of one load of a table."""
    return f"{root}/{table}/{LOAD}={load}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds the path, and the path in its terms."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def is_complete(spark: SparkSession, root: str, table: str, load: str) -> bool:
    """Whether the load has been written to the table."""
    files, marker = _file_system(spark, f"{partition(root, table, load)}/_SUCCESS")
    return files.exists(marker)


def append(df: DataFrame, root: str, table: str, load: str) -> DataFrame:
    """Write the rows as the load's partition, unless it is complete; returns it."""
    path = partition(root, table, load)
    if not is_complete(df.sparkSession, root, table, load):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All rows of a table with the name of their ``load``; None when there is none."""
    try:
        return spark.read.parquet(f"{root}/{table}")
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def load_names(spark: SparkSession, root: str, table: str) -> list[str]:
    """Complete loads of a table, from the oldest on."""
    files, folder = _file_system(spark, f"{root}/{table}")
    if not files.exists(folder):
        return []
    names = sorted(entry.getPath().getName().removeprefix(f"{LOAD}=") for entry in files.listStatus(folder))
    return [name for name in names if is_complete(spark, root, table, name)]


def rows_of(spark: SparkSession, root: str, table: str, load: str) -> DataFrame:
    """The rows of one load."""
    return spark.read.parquet(partition(root, table, load))


def newest(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of the newest complete load, for tables that are written whole."""
    names = load_names(spark, root, table)
    return rows_of(spark, root, table, names[-1]) if names else None
