"""Preparing training tables: current records, parsed, labelled, split and
written as versioned train and test tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, LIFESTYLE, NUMERIC, SEED, TARGET, TEST_SIZE
from dxflow.functions.labels import binarize_label
from dxflow.functions.lifestyle import healthy_lifestyle_score as lifestyle_score
from dxflow.operators.changes import version_changes
from dxflow.operators.latest import current_lines, latest_by
from dxflow.operators.parsing import numeric_types
from dxflow.operators.preparation import PREPARED_COLUMNS, load_time_column, prepared_rows, typed_rows
from dxflow.operators.splits import exact_split, seeded_sample, threshold_split as stable_split
from dxflow.plans.history import all_runs, newest_run
from dxflow.session import job_dir
from dxflow.sources import loads
from dxflow.sources.tables import read_table

TRAINING_ROWS = "training_rows"
LOADED_BATCHES = "loaded_batches"
# Value of a run's ``split`` parameter when it was fitted on the exact-size split.
EXACT_SPLIT = "exact"
# Table with the type that each numeric column of a load would have by itself.
COLUMN_TYPES = "column_types"


def _assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessments")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_lines(_assessments(spark, data_dir))


def prepared_table(
    spark: SparkSession,
    data_dir: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """The rows ``prepare_training_tables`` writes, without the load time."""
    return prepared_rows(_assessments(spark, data_dir), test_size, seed).select(*PREPARED_COLUMNS, "split")


def train_set(spark: SparkSession, warehouse: str) -> DataFrame:
    """Saved train rows of a warehouse written by the preparation jobs."""
    return _split_rows(spark, warehouse, "train")


def test_set(spark: SparkSession, warehouse: str) -> DataFrame:
    """Saved test rows of a warehouse written by the preparation jobs."""
    return _split_rows(spark, warehouse, "test")


def _split_rows(spark: SparkSession, warehouse: str, side: str) -> DataFrame:
    """Newest saved row per id, of one side of the split."""
    return _resolved_training_rows(spark, warehouse).where(F.col("split") == side)


def _refuse_loaded_batches(spark: SparkSession, warehouse: str, incoming: DataFrame) -> None:
    loaded = loads.saved(spark, warehouse, LOADED_BATCHES)
    if loaded is None:
        return
    clash = incoming.select("batch_id").distinct().join(loaded.select("batch_id"), "batch_id", "left_semi")
    first = clash.limit(1).collect()
    if first:
        raise ValueError(f"batch {first[0]['batch_id']} is already loaded under {warehouse}")


def prepare_training_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    load_time=None,
) -> DataFrame:
    """Read intake, keep the current row per record, parse, label and split
    exactly, then append train and test rows to their tables in one write.

    The load is refused when any of its batch ids was loaded before. The greatest
    loaded batch id is the tables' ``data_version``. Rows of earlier versions stay
    readable, which is what ``training_table_changes`` compares. The type that each numeric column would
    have by itself goes to the ``column_types`` table. Returns the written rows.
    """
    root = warehouse or job_dir(spark, "prepare_training_tables")
    raw = _assessments(spark, data_dir)
    _refuse_loaded_batches(spark, root, raw)
    load = loads.new_load()
    loads.append(numeric_types(raw), root, COLUMN_TYPES, load)
    rows = prepared_rows(raw, test_size, seed).withColumn("update_timestamp_utc", load_time_column(load_time))
    written = loads.append(rows, root, TRAINING_ROWS, load)
    # Written last: until then the batches count as new.
    loads.append(raw.select("batch_id").distinct(), root, LOADED_BATCHES, load)
    return written.select(*PREPARED_COLUMNS, "split", "update_timestamp_utc")


def ingest_new_intake_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    batches_per_load: int | None = None,
    max_loads: int | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    load_time=None,
) -> DataFrame:
    """Load intake files not loaded yet, in batch-id order, and upsert their
    records into the train and test tables.

    Each load holds ``batches_per_load`` files (all pending files when
    None). Already loaded batch ids are skipped, so a rerun or a restart
    after a stop resumes from the last loaded batch without loss or
    repeats; ``max_loads`` stops a run early. The split is the
    append-stable threshold rule, so a correction never moves a record
    between train and test. Numerics are stored as doubles, a type that later
    batches cannot invalidate. Returns the current tables: one row per id
    from its newest line, with the split and the source batch.
    """
    root = warehouse or job_dir(spark, "ingest_new_intake_batches")
    raw = _assessments(spark, data_dir)
    pending = raw.select("batch_id").distinct()
    loaded = loads.saved(spark, root, LOADED_BATCHES)
    if loaded is not None:
        pending = pending.join(loaded.select("batch_id"), "batch_id", "left_anti")
    # One id per intake file: bounded by the number of files, not rows.
    pending_ids = sorted(r["batch_id"] for r in pending.collect())
    size = batches_per_load or max(len(pending_ids), 1)
    chunks = [pending_ids[i : i + size] for i in range(0, len(pending_ids), size)]
    if max_loads is not None:
        chunks = chunks[: int(max_loads)]
    for chunk in chunks:
        incoming = raw.where(F.col("batch_id").between(chunk[0], chunk[-1]))
        if batches_per_load is not None:
            incoming = incoming.where(F.col("batch_id").isin(chunk))
        elif loaded is not None:
            incoming = incoming.join(loaded.select("batch_id"), "batch_id", "left_anti")
        append_intake_rows(spark, incoming, root, test_size, seed, load_time)
    return current_training_rows(spark, root)


def append_intake_rows(
    spark: SparkSession, incoming: DataFrame, warehouse: str, test_size: float = TEST_SIZE, seed: int = SEED, load_time=None
) -> None:
    """Append the newest line per record of raw intake rows to the train and test tables
    in one load; the side of a record depends on its id alone."""
    load = loads.new_load()
    rows = stable_split(typed_rows(current_lines(incoming)), test_size, seed)
    loads.append(rows.withColumn("update_timestamp_utc", load_time_column(load_time)), warehouse, TRAINING_ROWS, load)
    # Written last: until then the batches count as new.
    loads.append(incoming.select("batch_id").distinct(), warehouse, LOADED_BATCHES, load)


def data_version(spark: SparkSession, warehouse: str) -> int:
    """The greatest batch id that the train and test tables have loaded, 0 without any."""
    loaded = loads.saved(spark, warehouse, LOADED_BATCHES)
    return 0 if loaded is None else int(loaded.agg(F.max("batch_id")).first()[0] or 0)


def saved_rows_of_run(spark: SparkSession, warehouse: str, data_version: int) -> DataFrame:
    """The saved training tables as a run at ``data_version`` saw them: per id, the row
    of the newest line among the intake files up to that one."""
    return _resolved_training_rows(spark, warehouse, data_version)


def _resolved_training_rows(spark: SparkSession, warehouse: str, data_version: int | None = None) -> DataFrame:
    rows = loads.saved(spark, warehouse, TRAINING_ROWS)
    if rows is None:
        raise ValueError(f"no training rows under {warehouse}")
    if data_version is not None:
        rows = rows.where(F.col("batch_id") <= F.lit(int(data_version)))
    return latest_by(rows.drop(loads.LOAD), ["id"], [F.col("batch_id").desc(), F.col("line_no").desc()])


def current_training_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Newest saved row per id."""
    newest = _resolved_training_rows(spark, warehouse)
    return newest.select(*PREPARED_COLUMNS, "split", "batch_id", "update_timestamp_utc")


def training_table_changes(spark: SparkSession, warehouse: str, from_version: int, to_version: int) -> DataFrame:
    """Row-level changes of the train and test tables between two data versions
    (greatest batch ids): the change feed of the tables, read from the rows they keep."""
    rows = loads.saved(spark, warehouse, TRAINING_ROWS)
    newest = [(-F.col("batch_id")).alias("batch"), (-F.col("line_no")).alias("line")]
    in_old, in_new = (F.col("batch_id") <= F.lit(int(version)) for version in (from_version, to_version))
    compare = [c for c in PREPARED_COLUMNS if c != "id"] + ["split"]
    return version_changes(rows, "id", newest, in_old, in_new, compare, ["split", "batch_id", "line_no"])


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Exact-size seeded split of the current records: (id, split)."""
    ids = _current(spark, data_dir).select(F.col("record_id").alias("id"))
    return exact_split(ids, test_size, seed).select("id", "split")


def threshold_split(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Append-stable split of the current records: (id, split)."""
    ids = _current(spark, data_dir).select(F.col("record_id").alias("id"))
    return stable_split(ids, test_size, seed).select("id", "split")


def _per_split(rows: DataFrame, aggs: dict[str, object]) -> DataFrame:
    """One row for each of 'train' and 'test', also when a side is empty."""
    wide = rows.agg(
        *[
            expr(F.col("split") == F.lit(side)).alias(f"{side}__{name}")
            for side in ("train", "test")
            for name, expr in aggs.items()
        ]
    )
    sides = [
        F.struct(F.lit(side).alias("split"), *[F.col(f"{side}__{name}").alias(name) for name in aggs])
        for side in ("train", "test")
    ]
    return wide.select(F.inline(F.array(*sides)))


def split_shapes(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Rows and columns of the train and test tables before the load time."""
    prepared = prepared_table(spark, data_dir, test_size, seed)
    counted = _per_split(prepared, {"n_rows": lambda on: F.count_if(on).cast("long")})
    return counted.select("split", "n_rows", F.lit(len(PREPARED_COLUMNS)).cast("int").alias("n_columns"))


def split_label_balance(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Positive rate of each split, to check the unstratified split."""
    prepared = prepared_table(spark, data_dir, test_size, seed)
    counted = _per_split(
        prepared,
        {
            "n_rows": lambda on: F.count_if(on).cast("long"),
            "n_positive": lambda on: F.count_if(on & (F.col(TARGET) == 1)).cast("long"),
        },
    )
    return counted.select(
        "split",
        "n_rows",
        "n_positive",
        F.try_divide(F.col("n_positive").cast("double"), F.col("n_rows")).alias("positive_rate"),
    )


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10, seed: int = SEED) -> DataFrame:
    """``min(n, records)`` distinct current records drawn by a seeded hash,
    with their raw features and diagnosis."""
    current = _current(spark, data_dir).select(
        F.col("record_id").alias("id"), "batch_id", "line_no", *NUMERIC, *CATEGORICAL, TARGET
    )
    return seeded_sample(current, n, seed)


def take_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` scoring requests, for a quick scoring check."""
    return read_table(spark, data_dir, "score_requests").limit(int(n))


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows with the model's inputs in order: numerics, categoricals, label."""
    prepared = prepared_table(spark, data_dir)
    return prepared.where(F.col("split") == "train").select("id", *NUMERIC, *CATEGORICAL, TARGET)


def scoring_input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows shaped as batch-scoring input: no lifestyle columns, no label."""
    prepared = prepared_table(spark, data_dir)
    kept = [c for c in CATEGORICAL if c not in LIFESTYLE]
    return prepared.where(F.col("split") == "test").select(F.col("id").cast("string").alias("id"), *kept, *NUMERIC)


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric or categorical role of each prepared column, from its type."""
    prepared = prepared_table(spark, data_dir).withColumn("update_timestamp_utc", F.current_timestamp())
    skip = {"id", TARGET, "split", "update_timestamp_utc"}
    numeric_types = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    rows = []
    for position, field in enumerate(prepared.schema.fields, start=1):
        if field.name in skip:
            continue
        kind = field.dataType.simpleString()
        role = "numeric" if kind in numeric_types or kind.startswith("decimal") else "categorical"
        rows.append((field.name, position, role))
    return spark.createDataFrame(rows, "column string, position int, role string")


def reload_run_training_data(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    warehouse: str | None = None,
) -> DataFrame:
    """The train rows a recorded run used, rebuilt from its data version.

    Only intake rows with ``batch_id <= data_version`` count (a partition
    and row-group prunable filter). Without ``run_id``, the newest run is
    used; runs recorded under ``warehouse`` count as well. A version of 0 or an
    unknown run gives no rows.
    """
    runs = all_runs(spark, data_dir, warehouse)
    chosen = newest_run(runs) if run_id is None else runs.where(F.col("run_id") == F.lit(run_id))
    run = chosen.select("data_version", "params").first()
    prepared = run_rows(spark, data_dir, *(run or (0, None)), test_size, seed)
    return prepared.where(F.col("split") == "train").select(*PREPARED_COLUMNS)


def run_rows(
    spark: SparkSession, data_dir: str, data_version: int, params: dict | None, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Prepared rows, with their side of the split, as a run at ``data_version``
    saw them. Runs split by the append-stable rule unless their parameters say
    that the split was exact."""
    known = _assessments(spark, data_dir).where(F.col("batch_id") <= F.lit(int(data_version or 0)))
    exact = (params or {}).get("split") == EXACT_SPLIT
    return prepared_rows(known, test_size, seed, stable=not exact)


def healthy_lifestyle_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifestyle score of every current record."""
    current = _current(spark, data_dir)
    return current.select(
        F.col("record_id").alias("id"),
        "physical_activity_level",
        lifestyle_score(F.col("physical_activity_level")).alias("healthy_lifestyle_score"),
    )


def label_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-diagnosis rate per collecting site over current records."""
    current = _current(spark, data_dir).select("site_id", binarize_label(F.col(TARGET)).alias("label"))
    counts = current.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("label").cast("long").alias("n_positive")
    )
    return counts.withColumn("positive_rate", F.col("n_positive") / F.col("n_records"))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per value of each categorical feature, values exactly as given."""
    current = _current(spark, data_dir)
    cells = current.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL]))
    )
    return cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
