"""How well trained and deployed models do: against diagnoses confirmed later, at
each share of patients that can be followed up, and when a run is repeated; and
whether what they are asked still looks like what they learned from."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxflow.config import CATEGORICAL, LIFESTYLE, NUMERIC, TARGET
from dxflow.functions.labels import binarize_label
from dxflow.operators.dates import utc_date
from dxflow.operators.drift import category_distance, cells, differs, numeric_distance
from dxflow.operators.latest import latest_by
from dxflow.operators.metrics import confusion_counts, with_binary_metrics
from dxflow.operators.model import PROBABILITY, complete_rows, fit_logistic, predict
from dxflow.operators.row_ids import dense_row_ids
from dxflow.plans.features import lookup_tables, merge_lifestyle_updates
from dxflow.plans.history import all_runs, newest_run
from dxflow.plans.preparation import run_rows
from dxflow.plans.scoring import load_lookup_model, registered_lookup_run, score_requests_batch, score_with_spec
from dxflow.plans.training import EXPERIMENT, evaluate, scored_test_rows, trained_lookup_model
from dxflow.session import job_dir
from dxflow.sources.tables import read_table


def deployed_model_accuracy(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per month of the requests (UTC), how the predictions of the registered model
    compare with the diagnosis confirmed last for each request."""
    root = warehouse or job_dir(spark, "deployed_model_accuracy")
    scored = score_requests_batch(spark, data_dir, root).select("request_id", "prediction", PROBABILITY)
    requests = read_table(spark, data_dir, "score_requests").select("request_id", "requested_at").dropDuplicates(["request_id"])
    return accuracy_by_month(requests.join(scored, "request_id"), read_table(spark, data_dir, "confirmed_diagnoses"))


def accuracy_by_month(scored: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Metrics per month of ``requested_at``. A request whose newest diagnosis is
    null is not confirmed; it and requests without a prediction count only in
    ``n_requests``."""
    newest = latest_by(confirmed, ["request_id"], [F.col("confirmed_at").desc()]).where("diagnosis IS NOT NULL")
    truth = newest.select("request_id", binarize_label(F.col("diagnosis")).alias("truth"))
    rows = scored.join(truth, "request_id", "left").withColumn("month", F.trunc(utc_date(F.col("requested_at")), "month"))
    error = F.avg(F.pow(F.col(PROBABILITY) - F.col("truth"), 2)).alias("brier_score")
    counts = with_binary_metrics(confusion_counts(rows, "truth", "prediction", ["month"], [error]))
    return counts.select(
        "month",
        F.col("n").alias("n_requests"),
        F.expr("tp + fp + fn + tn").alias("n_confirmed"),
        *["tp", "fp", "fn", "tn", "precision", "recall", "f1", "brier_score"],
    )


def screening_capacity_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """For each percent of the test rows, likeliest first: the probability that
    still gets a follow-up, and how many positive diagnoses are among them."""
    root = warehouse or job_dir(spark, "screening_capacity_table")
    return capacity_table(scored_test_rows(spark, data_dir, root))


def capacity_table(scored: DataFrame) -> DataFrame:
    """The table for rows with ``id``, a probability and a 0/1 label.

    Rows are ranked without a single sorted task and counted per percent, the
    smallest one that calls them; totals run over those 100 counts. No rows give
    no output."""
    ranked = dense_row_ids(scored.withColumn("_unlikely", -F.col(PROBABILITY)), ["_unlikely", "id"])
    total = ranked.agg(F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("positive")).where("n > 0")
    percent = F.expr("CAST(100 * row_id DIV n + 1 AS INT)").alias("percent")
    steps = (
        ranked.join(F.broadcast(total))  # one row
        .groupBy(percent)
        .agg(F.count(F.lit(1)).alias("called"), F.sum(TARGET).alias("found"), F.min(PROBABILITY).alias("lowest"))
    )
    percents = scored.sparkSession.range(1, 101).select(F.col("id").cast("int").alias("percent"))
    upto = Window.orderBy("percent")
    running = percents.join(steps, "percent", "left").select(
        "percent",
        F.sum("called").over(upto).alias("n_called"),
        F.min("lowest").over(upto).alias("threshold"),
        F.sum("found").over(upto).alias("n_found"),
        F.sum("found").over(Window.partitionBy()).alias("_positive"),
    )
    return running.where("n_called > 0").select(
        "percent",
        "n_called",
        "threshold",
        "n_found",
        (F.col("n_found") / F.col("n_called")).alias("precision"),
        F.coalesce(F.try_divide(F.col("n_found").cast("double"), F.col("_positive")), F.lit(0.0)).alias("recall"),
    )


def reproduce_recorded_run(
    spark: SparkSession, data_dir: str, run_id: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Fit the basic model again on the rows and with the regularisation of a
    recorded run (by default the newest finished basic run that names its data) and
    set the metrics beside the recorded ones. Runs recorded under ``warehouse``
    count as well. No run, or none with training rows, gives no rows."""
    runs = all_runs(spark, data_dir, warehouse)
    if run_id is None:
        usable = (F.col("experiment") == f"{EXPERIMENT}-basic") & (F.col("status") == "FINISHED") & (F.col("data_version") > 0)
        run = newest_run(runs.where(usable)).first()
    else:
        run = runs.where(F.col("run_id") == run_id).first()
    schema = "run_id string, metric string, recorded double, reproduced double, n_train long, n_test long"
    if run is None:
        return spark.createDataFrame([], schema)
    params, recorded = run["params"] or {}, run["metrics"] or {}
    rows = run_rows(spark, data_dir, run["data_version"], params).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.where("split = 'train'")
        if train.isEmpty():
            return spark.createDataFrame([], schema)
        model = fit_logistic(train, CATEGORICAL, NUMERIC, TARGET, {"C": float(params.get("C") or 1.0)})
        again = evaluate(model, rows.where("split = 'test'")).first()
    finally:
        rows.unpersist()
    names = ("precision", "recall", "f1")
    return spark.createDataFrame(
        [(run["run_id"], name, recorded.get(name), again[name], model.n_fit, again["n_test"]) for name in names], schema
    )


def score_drift_by_channel(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per channel, week (its Monday, UTC) and model input, how far the scoring requests
    are from the rows that the registered lookup model was fitted on, and how far their
    share of positive predictions is."""
    root = warehouse or job_dir(spark, "score_drift_by_channel")
    out = f"{root}/drift/{uuid.uuid4().hex}"
    inputs = [*NUMERIC, *CATEGORICAL]

    def kept(scored: DataFrame, name: str) -> DataFrame:
        """Both sides are read several times, so they are scored once and kept."""
        scored.drop(PROBABILITY).write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    run = registered_lookup_run(spark, data_dir, root)
    if run is None:
        # The rows of a new model are at hand, with the answers looked up a moment ago.
        with trained_lookup_model(spark, data_dir, root) as (model, spec, rows, _result):
            rows = rows.where("split = 'train'")
            fitted = kept(predict(model, rows.where(complete_rows(rows, NUMERIC)), keep=inputs), "fitted")
        tables = lookup_tables(spark, root)
    else:
        model, spec = load_lookup_model(spark, run["model_path"])
        merge_lifestyle_updates(spark, data_dir, root)
        tables = lookup_tables(spark, root)
        rows = run_rows(spark, data_dir, run["data_version"], run["params"]).where("split = 'train'")
        rows = rows.where(complete_rows(rows, NUMERIC)).drop(*LIFESTYLE)
        fitted = kept(score_with_spec(spark, rows, model, spec, tables, keep=inputs), "fitted")
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    week = F.trunc(utc_date(F.col("requested_at")), "week")
    requests = requests.withColumn("id", F.col("record_id")).withColumn("week", week)
    by = ["channel", "week"]
    return drift(kept(score_with_spec(spark, requests, model, spec, tables, keep=[*by, *inputs]), "requests"), fitted, by)


def drift(scored: DataFrame, fitted: DataFrame, by: list[str]) -> DataFrame:
    """The drift of each group of scored rows from the fitted ones, for every model
    input; both carry the inputs and a prediction. A difference is flagged when chance
    explains it in fewer than about 1 of 100 cases. Measures without values are null."""
    numeric = numeric_distance(cells(scored, NUMERIC, "double", by), cells(fitted, NUMERIC, "double"), by)
    categorical = category_distance(cells(scored, CATEGORICAL, "string", by), cells(fitted, CATEGORICAL, "string"), by)
    whole = fitted.agg(F.count(F.lit(1)).alias("m"), F.avg("prediction").alias("train_positive_rate")).first()
    m, train_rate = F.lit(whole["m"]), F.lit(whole["train_positive_rate"]).cast("double")
    rates = scored.groupBy(*by).agg(F.avg("prediction").alias("positive_rate"), F.count("prediction").alias("n_predicted"))
    features = F.explode(F.array(*[F.lit(c) for c in [*NUMERIC, *CATEGORICAL]])).alias("feature")
    n_predicted = F.when(F.col("n_predicted") > 0, F.col("n_predicted"))
    return (
        rates.select("*", features)
        .join(numeric.unionByName(categorical), [*by, "feature"], "left")
        .select(
            *by,
            "feature",
            F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
            "distance",
            differs(F.col("distance"), F.col("n_values"), m).alias("input_drifted"),
            "positive_rate",
            train_rate.alias("train_positive_rate"),
            differs(F.abs(F.col("positive_rate") - train_rate), n_predicted, m).alias("rate_drifted"),
        )
    )
