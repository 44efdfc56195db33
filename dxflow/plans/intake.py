"""Jobs over raw intake files: headers, parsing, validation and delivery checks."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, DATA_COLUMNS, NUMERIC, TARGET
from dxflow.functions.labels import binarize_label
from dxflow.functions.names import normalize_name
from dxflow.functions.numbers import parse_numeric
from dxflow.operators.dates import utc_date
from dxflow.operators.keys import likely_matches
from dxflow.operators.latest import current_with_versions, LINE_KEY
from dxflow.operators.parsing import bad_number_cells, decide_numeric_types, numeric_types
from dxflow.operators.row_ids import dense_row_ids
from dxflow.session import job_dir
from dxflow.sources.tables import read_table


def _assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessments")


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-safe column name of every raw intake header."""
    headers = read_table(spark, data_dir, "intake_headers")
    return headers.select("layout_id", "position", "header", normalize_name(F.col("header")).alias("name"))


def header_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts where two or more headers normalise to one name; such a
    layout cannot be loaded, because two columns would share a name."""
    named = normalize_header_names(spark, data_dir)
    grouped = named.groupBy("layout_id", "name").agg(
        F.count(F.lit(1)).alias("n_headers"),
        F.sort_array(F.collect_list("header")).alias("headers"),
    )
    return grouped.where(F.col("n_headers") >= 2)


def coerce_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four numeric texts of each intake line parsed to doubles; text that
    does not parse becomes null. Copies of a line give one row."""
    lines = _assessments(spark, data_dir).select(*LINE_KEY, *NUMERIC).distinct()
    return lines.select(*LINE_KEY, *[parse_numeric(F.col(c)).alias(c) for c in NUMERIC])


def numeric_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature, ``long`` or ``double`` and the count of missing values."""
    return numeric_types(_assessments(spark, data_dir), NUMERIC)


def binarize_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw diagnosis of each intake line and its 0/1 label."""
    lines = _assessments(spark, data_dir).select(*LINE_KEY, F.col(TARGET).alias("raw")).distinct()
    return lines.select(*LINE_KEY, "raw", binarize_label(F.col("raw")).alias("label"))


def assign_dense_row_ids(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Positional ids in file order ``(batch_id, line_no)``, dense from ``start``."""
    rows = _assessments(spark, data_dir).select("batch_id", "line_no", "record_id")
    with_ids = dense_row_ids(rows, LINE_KEY, start=start)
    return with_ids.select("row_id", "batch_id", "line_no", "record_id")


def preprocess_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning step on every intake row, copies included: numerics parsed
    to doubles, categoricals kept as given, the label binarized and a positional id
    added. No row is dropped and nothing is imputed. The metadata of each numeric
    column tells the ``type`` it would have by itself and how many values are missing
    (``n_missing``), as in ``numeric_column_types``."""
    raw = _assessments(spark, data_dir)
    types = decide_numeric_types(raw, NUMERIC)
    with_ids = dense_row_ids(raw.select(*LINE_KEY, *CATEGORICAL, *NUMERIC, TARGET), LINE_KEY, start=0)
    return with_ids.select(
        F.col("row_id").cast("string").alias("id"),
        *CATEGORICAL,
        *[parse_numeric(F.col(c)).alias(c, metadata=types[c]) for c in NUMERIC],
        binarize_label(F.col(TARGET)).alias(TARGET),
    )


def quarantine_bad_numbers(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the numeric cells that are present but do not parse, with their raw
    text, as a table of their own at ``output_path`` (by default a new folder of
    this run) and return it."""
    lines = _assessments(spark, data_dir).select(*LINE_KEY, "record_id", *NUMERIC).distinct()
    cells = bad_number_cells(lines, NUMERIC, keep=[*LINE_KEY, "record_id"])
    path = output_path or f"{job_dir(spark, 'quarantine_bad_numbers')}/cells"
    cells.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def current_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the winning line (greatest batch, then line) and how many
    distinct lines carried the record."""
    raw = _assessments(spark, data_dir).select("record_id", *LINE_KEY, "ingested_at")
    return current_with_versions(raw).select("record_id", *LINE_KEY, "ingested_at", "n_versions")


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows equal in every column, with how many copies arrived. Hardly any
    rows but those whose line key repeats are compared in full."""
    raw = _assessments(spark, data_dir)
    repeated = raw.groupBy(*LINE_KEY).count().where("count >= 2").select(*LINE_KEY)
    groups = likely_matches(raw, repeated).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(*LINE_KEY, "record_id", "copies")


def _as_text(column: str):
    return F.col(column).cast("string")


def corrected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records re-sent with changes and the data columns whose newest value
    differs from the first one (text comparison, null equal to null). The keys
    tell which records have several versions; hardly any texts but theirs are moved."""
    raw = _assessments(spark, data_dir)
    varies = [(F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1) for c in LINE_KEY]
    several = raw.groupBy("record_id").agg(reduce(or_, [F.coalesce(v, F.lit(False)) for v in varies]).alias("_several"))
    raw = likely_matches(raw, several.where("_several").select("record_id"))
    versions = (
        raw.select("record_id", *LINE_KEY)
        .distinct()
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )
    version = F.struct(*[F.col(c) for c in LINE_KEY], *[_as_text(c).alias(c) for c in DATA_COLUMNS])
    ends = raw.groupBy("record_id").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c))
                for c in sorted(DATA_COLUMNS)
            ]
        )
    )
    return versions.join(ends, "record_id").select(
        "record_id",
        "n_versions",
        F.col("first.batch_id").alias("first_batch_id"),
        F.col("last.batch_id").alias("last_batch_id"),
        changed.alias("changed_columns"),
    )


def late_arriving_assessments(spark: SparkSession, data_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Lines ingested more than ``max_lag_days`` after the visit (UTC dates).

    Such lines change data versions that were already published."""
    raw = _assessments(spark, data_dir)
    lag = F.date_diff(utc_date(F.col("ingested_at")), F.col("visit_date"))
    late = raw.select(*LINE_KEY, "record_id", "visit_date", "ingested_at", lag.alias("lag_days")).where(
        F.col("lag_days") > F.lit(int(max_lag_days))
    )
    return late.distinct().select(*LINE_KEY, "record_id", "visit_date", "ingested_at", F.col("lag_days").cast("int"))


def intake_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per intake file: rows, lines, lines with unparseable
    numbers, positive and unlabelled lines."""
    raw = _assessments(spark, data_dir)
    bad = None
    for c in NUMERIC:
        cell_bad = F.col(c).isNotNull() & parse_numeric(F.col(c)).isNull()
        bad = cell_bad if bad is None else (bad | cell_bad)
    # Copies of a line are equal in every column, so per-line flags are
    # constant within the group; max just picks the shared value.
    lines = raw.groupBy("batch_id", "site_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(bad.cast("int")).alias("bad"),
        F.max(binarize_label(F.col(TARGET)).cast("int")).alias("positive"),
        F.max(F.col(TARGET).isNull().cast("int")).alias("unlabelled"),
    )
    return lines.groupBy("batch_id", "site_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("bad").cast("long").alias("n_bad_number_lines"),
        F.sum("positive").cast("long").alias("n_positive"),
        F.sum("unlabelled").cast("long").alias("n_unlabelled"),
    )


def distinct_values_approx(spark: SparkSession, data_dir: str, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct non-null values per intake column in one pass.

    Each column gets a Theta sketch of ``2^lg_nom_entries`` entries: counts
    below that size are exact, larger ones carry a relative error of about
    ``1/sqrt(2^lg_nom_entries)`` (under 1% at the default). Sketches merge
    across partitions, so memory stays fixed whatever the table size.
    """
    raw = _assessments(spark, data_dir)
    # Sketches skip empty strings; a fixed prefix keeps '' a value of its own
    # while leaving distinct values distinct.
    keyed = [F.concat(F.lit("v"), F.col(c).cast("string")) for c in raw.columns]
    sketches = raw.agg(*[F.theta_sketch_agg(k, lg_nom_entries).alias(c) for k, c in zip(keyed, raw.columns)])
    rows = [
        F.struct(F.lit(c).alias("column"), F.theta_sketch_estimate(F.col(c)).cast("long").alias("n_distinct"))
        for c in raw.columns
    ]
    return sketches.select(F.inline(F.array(*rows)))


def site_intake_quality(spark: SparkSession, data_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Data quality of each collecting site's intake lines, to show which
    sources need fixing: lines, and the share of lines with an unparseable
    number, a missing label, a label outside the exact ``Yes``/``No`` text,
    or a visit more than ``max_lag_days`` before ingestion. Copies of a line
    count once.

    Lines are first reduced per (site, batch, line), then rolled up per site;
    both group-bys aggregate partially, so a site holding a large share of
    the rows costs one row per map task in each shuffle.
    """
    raw = _assessments(spark, data_dir)
    bad = None
    for c in NUMERIC:
        cell_bad = F.col(c).isNotNull() & parse_numeric(F.col(c)).isNull()
        bad = cell_bad if bad is None else (bad | cell_bad)
    label = F.col(TARGET)
    lag = F.date_diff(utc_date(F.col("ingested_at")), F.col("visit_date"))
    lines = raw.groupBy("site_id", "batch_id", "line_no").agg(
        F.max(bad.cast("int")).alias("bad_number"),
        F.max(label.isNull().cast("int")).alias("unlabelled"),
        F.max((label.isNotNull() & ~label.isin("Yes", "No")).cast("int")).alias("odd_label"),
        F.max(F.coalesce((lag > F.lit(int(max_lag_days))).cast("int"), F.lit(0))).alias("late"),
    )
    per_site = lines.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("bad_number").alias("bad_number"),
        F.sum("unlabelled").alias("unlabelled"),
        F.sum("odd_label").alias("odd_label"),
        F.sum("late").alias("late"),
    )
    return per_site.select(
        "site_id",
        "n_lines",
        *[(F.col(c) / F.col("n_lines")).alias(f"{c}_share") for c in ("bad_number", "unlabelled", "odd_label", "late")],
    )


def site_category_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how many categorical values are written differently from the
    usual spelling, to find the sites whose files need fixing.

    Two values of a column are spellings of each other when they are equal without
    spaces (no-break spaces included) and case. The usual one stands on most lines
    of all sites, ties to the smallest by code point. Copies of a line count once.
    Lines are first counted per site, column and value; everything after works on
    those few counts, so a site or value on many lines costs no more.
    """
    lines = _assessments(spark, data_dir).select(*LINE_KEY, "site_id", *CATEGORICAL).dropDuplicates(LINE_KEY)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL])
    counts = lines.select("site_id", F.inline(cells)).groupBy("site_id", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    folded = F.lower(F.translate("value", " \u00a0", ""))
    spellings = counts.where("value IS NOT NULL").groupBy("column", "value").agg(F.sum("n").alias("n"))
    usual = (
        spellings.groupBy("column", folded.alias("folded"))
        .agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("value"))
        .select("column", "value", F.lit(True).alias("usual"))
    )
    present = F.col("value").isNotNull()
    per_site = counts.join(usual, ["column", "value"], "left").groupBy("site_id").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("n_values"),
        F.coalesce(F.sum(F.when(present & F.col("usual").isNull(), F.col("n"))), F.lit(0)).alias("n_variants"),
    )
    return per_site.withColumn("variant_share", F.try_divide(F.col("n_variants").cast("double"), F.col("n_values")))
