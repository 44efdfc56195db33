"""Column roles of the intake data and the fixed values the flow relies on.

Operators take column names as arguments; these lists are the defaults the
jobs in ``dxflow.plans`` pass in. ``model_settings`` reads the roles and the solver
settings of a model from a file instead.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import SparkSession

# Numeric model inputs, in configured order.
NUMERIC = ["age", "education_level", "bmi", "cognitive_test_score"]

# Categorical model inputs, in configured order.
CATEGORICAL = [
    "country",
    "gender",
    "physical_activity_level",
    "smoking_status",
    "alcohol_consumption",
    "diabetes",
    "hypertension",
    "cholesterol_level",
    "family_history_of_alzheimers",
    "depression_level",
    "sleep_quality",
    "dietary_habits",
    "air_pollution_exposure",
    "employment_status",
    "marital_status",
    "genetic_risk_factor__apoe__4_allele_",
    "social_engagement_level",
    "income_level",
    "stress_levels",
    "urban_vs_rural_living",
]

# The diagnosis column and the one raw value that counts as positive.
TARGET = "alzheimers_diagnosis"
POSITIVE_LABEL = "Yes"

# Lifestyle answers that come from the keyed feature table rather than intake.
LIFESTYLE = ["smoking_status", "alcohol_consumption", "diabetes"]

# Derived numeric feature of the lookup model and its source column.
LIFESTYLE_SCORE = "healthy_lifestyle_score"
ACTIVITY = "physical_activity_level"

# Columns of an intake line that carry assessment data (as opposed to
# delivery bookkeeping such as batch, file, line, layout, site, ingest time).
DATA_COLUMNS = NUMERIC + CATEGORICAL + [TARGET, "clinician_note", "visit_date"]

# Default split settings: holdout share and seed.
TEST_SIZE = 0.2
EXPLORATION_TEST_SIZE = 0.33
SEED = 42

# Logistic regression settings: inverse regularisation strength and the
# solver iteration cap.
C = 1.0
MAX_ITER = 10000

# Alias that scoring resolves to the newest registered model version.
LATEST_ALIAS = "latest-model"


@dataclass(frozen=True)
class ModelSettings:
    """Columns that a model reads, and the parameters of its solver."""

    numeric: list[str]
    categorical: list[str]
    solver: dict[str, float]


def model_settings(spark: SparkSession, path: str | None = None) -> ModelSettings:
    """Settings from a TOML file, which Spark reads, so it may lie on shared storage.
    Without a path, those of ``model.toml`` in this package. Columns without a role
    are not read by the model; a column with two roles is an error."""
    if path is None:
        text = resources.files("dxflow").joinpath("model.toml").read_text(encoding="utf-8")
    else:
        text = spark.read.text(path, wholetext=True).first()[0]
    read = tomllib.loads(text)
    columns = read["columns"]
    settings = ModelSettings(columns["numeric"], columns["categorical"], read.get("solver", {}))
    names = [*settings.numeric, *settings.categorical]
    repeated = sorted({name for name in names if names.count(name) > 1})
    if repeated:
        raise ValueError(f"columns with more than one role: {repeated}")
    return settings
