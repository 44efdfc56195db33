"""The keyed lifestyle feature table: merging the answer feed, point-in-time
views, change feeds, key checks, lookups and training-set assembly."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, DATA_COLUMNS, LIFESTYLE, NUMERIC, TARGET
from dxflow.functions.lifestyle import healthy_lifestyle_score
from dxflow.operators.changes import table_changes, version_changes
from dxflow.operators.keys import key_violations as violations
from dxflow.operators.latest import current_lines, latest_lifestyle
from dxflow.operators.lookup import feature_lookup
from dxflow.plans.preparation import prepared_table
from dxflow.session import job_dir
from dxflow.sources import buckets, loads
from dxflow.sources.tables import read_table

FEATURE_TABLE = "lifestyle_features"
MERGED_TABLE = "merged_lifestyle_answers"
# Files of the table that repeated lookups read; as many tasks join it.
LOOKUP_BUCKETS = 64
FEATURE_COLUMNS = ["id", *LIFESTYLE, "updated_at"]


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lifestyle_updates")


def current_lifestyle(updates: DataFrame) -> DataFrame:
    """Current answers per record from the feed: (id, three answers, updated_at)."""
    return latest_lifestyle(updates, LIFESTYLE).select(F.col("record_id").alias("id"), *LIFESTYLE, "updated_at")


def merge_lifestyle_updates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, publish: bool = True
) -> DataFrame:
    """Merge the answer feed into the keyed feature table: per record, the row
    with the newest answer time, then the newest arrival, exact copies once.

    Late rows carrying older answers do not win, so the result equals applying
    the feed row by row in arrival order. With ``publish``, rows without a
    key go to a quarantine table and the merged table is written as a new
    load, which readers see whole; otherwise the merged table is returned lazily.
    """
    updates = _updates(spark, data_dir)
    merged = current_lifestyle(updates)
    if not publish:
        return merged
    root = warehouse or job_dir(spark, "merge_lifestyle_updates")
    load = loads.new_load()
    loads.append(updates.where(F.col("record_id").isNull()), root, "unkeyed_lifestyle_updates", load)
    return loads.append(merged, root, MERGED_TABLE, load)


def lookup_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The feature tables of a warehouse that models look up by name, as last merged."""
    merged = loads.newest(spark, warehouse, MERGED_TABLE)
    if merged is None:
        raise ValueError(f"no lifestyle answers merged under {warehouse}")
    return {MERGED_TABLE: merged.select(*FEATURE_COLUMNS)}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed keys that break a non-null primary key: nulls and repeats."""
    return violations(_updates(spark, data_dir).select("record_id"), "record_id")


def _received_bounds(updates: DataFrame) -> tuple[int, int]:
    row = updates.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    return int(row[0] or 0), int(row[1] or 0)


def _as_micros(t) -> int:
    if isinstance(t, dt.datetime):
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return int(t.timestamp() * 1_000_000)
    return int(t)


def default_moments(updates: DataFrame) -> tuple[int, int]:
    """Default (t1, t2) in microseconds: the midpoint and the end of the
    feed's arrival span."""
    lo, hi = _received_bounds(updates)
    return (lo + hi) // 2, hi


def features_as_of(updates: DataFrame, t_micros: int) -> DataFrame:
    """The feature table as it stood at ``t``: only rows received by then."""
    # A timestamp literal (folded from the micros) keeps the filter pushable
    # to the Parquet scan.
    known = updates.where(F.col("received_at") <= F.timestamp_micros(F.lit(int(t_micros))))
    return current_lifestyle(known)


def lifestyle_features_as_of(spark: SparkSession, data_dir: str, t=None) -> DataFrame:
    """Point-in-time feature table at ``t`` (a datetime or epoch microseconds;
    default the midpoint of the feed's arrival span)."""
    updates = _updates(spark, data_dir)
    micros = default_moments(updates)[0] if t is None else _as_micros(t)
    return features_as_of(updates, micros)


def lifestyle_table_changes(spark: SparkSession, data_dir: str, t1=None, t2=None) -> DataFrame:
    """Changes of the feature table between two moments (default: the midpoint
    and the end of the arrival span). A newer row with equal values is no
    change."""
    updates = _updates(spark, data_dir)
    d1, d2 = default_moments(updates)
    m1 = d1 if t1 is None else _as_micros(t1)
    m2 = d2 if t2 is None else _as_micros(t2)
    received = F.unix_micros("received_at")
    # As in ``latest_lifestyle``: newest answer, then newest arrival, then smallest values.
    newest = [(-F.unix_micros("updated_at")).alias("updated"), (-received).alias("received"), *[F.col(c) for c in LIFESTYLE]]
    keyed = updates.where("record_id IS NOT NULL").withColumnRenamed("record_id", "id")
    return version_changes(keyed, "id", newest, received <= m1, received <= m2, LIFESTYLE, LIFESTYLE)


def _version_bounds(assessments: DataFrame) -> tuple[int, int]:
    row = assessments.agg(F.min("batch_id"), F.max("batch_id")).first()
    lo, hi = int(row[0] or 0), int(row[1] or 0)
    mid = (lo + hi) // 2
    v1 = assessments.where(F.col("batch_id") <= F.lit(mid)).agg(F.max("batch_id")).first()[0]
    return int(v1 if v1 is not None else lo), hi


def assessment_table_changes(spark: SparkSession, data_dir: str, v1: int | None = None, v2: int | None = None) -> DataFrame:
    """Changes of the current-records table between data versions ``v1`` and
    ``v2`` (defaults: the last batch in the first half of the batch-id range,
    and the last batch). A version holds the newest line per record among
    rows with ``batch_id <= v``; records compare on their data columns as
    text."""
    raw = read_table(spark, data_dir, "assessments")
    if v1 is None or v2 is None:
        d1, d2 = _version_bounds(raw)
        v1 = d1 if v1 is None else v1
        v2 = d2 if v2 is None else v2
    rows = raw.select("record_id", "batch_id", "line_no", *[F.col(c).cast("string").alias(c) for c in DATA_COLUMNS])
    rows = rows.where(F.col("batch_id") <= F.lit(max(int(v1), int(v2))))
    newest = [(-F.col("batch_id")).alias("batch"), (-F.col("line_no")).alias("line")]
    in_old, in_new = (F.col("batch_id") <= F.lit(int(v)) for v in (v1, v2))
    return version_changes(rows, "record_id", newest, in_old, in_new, DATA_COLUMNS, ["batch_id", "line_no"])


def lifestyle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lifestyle answers of every current record; records without
    answers keep null features, feed keys without a record are ignored."""
    current = current_lines(read_table(spark, data_dir, "assessments")).select(F.col("record_id").alias("id"))
    features = current_lifestyle(_updates(spark, data_dir))
    return feature_lookup(current, features, "id", LIFESTYLE).select("id", *LIFESTYLE)


def save_lookup_table(spark: SparkSession, data_dir: str, warehouse: str, n_buckets: int = LOOKUP_BUCKETS) -> DataFrame:
    """Save the current lifestyle answers in buckets of the record id, so that later
    lookups shuffle only the rows that ask. Large tables need more buckets: one is
    read by one task."""
    return buckets.save(current_lifestyle(_updates(spark, data_dir)), warehouse, MERGED_TABLE, "id", n_buckets)


def answers_for_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, n_buckets: int = LOOKUP_BUCKETS
) -> DataFrame:
    """Every scoring request, retries once, with the current answers of its record and
    when they were given; null where the record has none.

    The answers come from the bucketed table of the warehouse, which is saved first
    where there is none. Call ``save_lookup_table`` after new answers arrived.
    """
    root = warehouse or job_dir(spark, "answers_for_requests")
    answers = buckets.newest(spark, root, MERGED_TABLE, "id", n_buckets)
    if answers is None:
        answers = save_lookup_table(spark, data_dir, root, n_buckets)
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates().select("request_id", "record_id")
    found = feature_lookup(requests, answers, "record_id", [*LIFESTYLE, "updated_at"])
    return found.select("request_id", "record_id", *LIFESTYLE, F.col("updated_at").alias("answered_at"))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current records find features, how many do not, how many feed
    keys match no record, and how many feed rows have no key. One shuffle on
    the key and one final aggregate."""
    records = read_table(spark, data_dir, "assessments").select(
        F.col("record_id").alias("k"), F.lit(1).alias("in_a"), F.lit(0).alias("in_f"), F.lit(0).alias("null_rows")
    )
    feed = _updates(spark, data_dir).select(
        F.col("record_id").alias("k"),
        F.lit(0).alias("in_a"),
        F.lit(1).alias("in_f"),
        F.col("record_id").isNull().cast("int").alias("null_rows"),
    )
    per_key = records.unionByName(feed).groupBy("k").agg(
        F.max("in_a").alias("in_a"), F.max("in_f").alias("in_f"), F.sum("null_rows").alias("null_rows")
    )
    keyed = F.col("k").isNotNull()
    summary = per_key.agg(
        F.count_if(keyed & (F.col("in_a") == 1)).alias("n_records"),
        F.count_if(keyed & (F.col("in_a") == 1) & (F.col("in_f") == 1)).alias("n_matched"),
        F.count_if(keyed & (F.col("in_a") == 0) & (F.col("in_f") == 1)).alias("n_orphan_keys"),
        F.coalesce(F.sum(F.when(~keyed, F.col("null_rows"))), F.lit(0)).cast("long").alias("n_null_key_rows"),
    )
    return summary.select(
        "n_records",
        "n_matched",
        (F.col("n_records") - F.col("n_matched")).alias("n_missing"),
        "n_orphan_keys",
        "n_null_key_rows",
    )


def build_lifestyle_feature_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create or replace the keyed feature table from the prepared train and
    test rows: id and the three lifestyle answers as prepared.

    The rows are checked for key violations (null or repeated ids) and then written as
    a new load, which replaces the previous one for readers, while that one stays
    available for change queries.
    """
    root = warehouse or job_dir(spark, "build_lifestyle_feature_table")
    rows = prepared_table(spark, data_dir).select(F.col("id").cast("string").alias("id"), *LIFESTYLE)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = violations(rows.select("id"), "id").limit(5).collect()
        if bad:
            raise ValueError(f"feature table key violated, not published: {[tuple(r) for r in bad]}")
        return loads.append(rows, root, FEATURE_TABLE, loads.new_load())
    finally:
        rows.unpersist()


def feature_table_version(spark: SparkSession, warehouse: str, version: int) -> DataFrame:
    """The feature table as its build number ``version``, from 1, published it."""
    load = loads.load_names(spark, warehouse, FEATURE_TABLE)[version - 1]
    return loads.rows_of(spark, warehouse, FEATURE_TABLE, load).select("id", *LIFESTYLE)


def feature_table_changes(spark: SparkSession, warehouse: str, from_version: int, to_version: int) -> DataFrame:
    """Row-level changes between two published versions of the feature table."""
    old = feature_table_version(spark, warehouse, from_version)
    new = feature_table_version(spark, warehouse, to_version)
    return table_changes(old, new, "id", LIFESTYLE, LIFESTYLE)


def assemble_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows with lifestyle answers looked up by id (replacing the intake
    values), the lifestyle score added, and split and load time left out."""
    base = prepared_table(spark, data_dir).where(F.col("split") == "train").drop("split", *LIFESTYLE)
    features = current_lifestyle(_updates(spark, data_dir))
    looked_up = feature_lookup(base, features, "id", LIFESTYLE)
    scored = looked_up.withColumn("healthy_lifestyle_score", healthy_lifestyle_score(F.col("physical_activity_level")))
    return scored.select("id", *CATEGORICAL, *NUMERIC, TARGET, "healthy_lifestyle_score")
