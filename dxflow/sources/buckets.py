"""Saved tables in buckets of a key, for tables that are joined again and again.

Rows are written in the order and the groups that a join on the key needs, so every
later join reads them as they are and shuffles its other side only. Loads are kept as
in ``loads``; each is also a table of the session's catalog, since Spark takes the
layout of buckets from there and not from the files.

Spark can split a hot key between tasks only where it shuffles both sides of a join. If
one key gets a large share of all lookups, a plain table serves them better.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from dxflow.sources import loads


def _folder(table: str, key: str, buckets: int) -> str:
    """The layout is part of the name, so files are never read by another one."""
    return f"{table}_by_{key}_{buckets}"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def save(df: DataFrame, root: str, table: str, key: str, buckets: int) -> DataFrame:
    """Write the rows as a new load, one file for each bucket of ``key``; returns it."""
    folder, load = _folder(table, key, buckets), loads.new_load()
    files = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    files.option("path", loads.partition(root, folder, load)).saveAsTable(_catalog_name(folder, load))
    return df.sparkSession.table(_catalog_name(folder, load))


def newest(spark: SparkSession, root: str, table: str, key: str, buckets: int) -> DataFrame | None:
    """The newest complete load, also one that another session saved; None when there is none."""
    folder = _folder(table, key, buckets)
    names = loads.load_names(spark, root, folder)
    if not names:
        return None
    name = _catalog_name(folder, names[-1])
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in loads.rows_of(spark, root, folder, names[-1]).schema)
        location = loads.partition(root, folder, names[-1]).replace("\\", "\\\\").replace("'", "\\'")
        layout = f"CLUSTERED BY ({_quoted(key)}) SORTED BY ({_quoted(key)}) INTO {int(buckets)} BUCKETS"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{location}'")
    return spark.table(name)


def _catalog_name(folder: str, load: str) -> str:
    return re.sub(r"\W", "_", f"{folder}_{load}").lower()
