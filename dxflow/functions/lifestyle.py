"""The lifestyle score feature function.

The score maps the physical activity level to a number. It exists both as a
``Column`` expression and as a named SQL function, so that it can be used from
SQL and saved with a model by its definition rather than as opaque code.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Score per exact activity level; anything else, null included, scores 5.
ACTIVITY_SCORES = {"Low": 0, "Medium": 5, "High": 10}
DEFAULT_SCORE = 5

FUNCTION_NAME = "healthy_lifestyle_score"

FUNCTION_SQL = (
    f"CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(physical_activity_level STRING) "
    "RETURNS INT RETURN CASE physical_activity_level "
    "WHEN 'Low' THEN 0 WHEN 'Medium' THEN 5 WHEN 'High' THEN 10 ELSE 5 END"
)


def healthy_lifestyle_score(level: Column) -> Column:
    """0 for exactly ``Low``, 5 for ``Medium``, 10 for ``High``, else 5."""
    expr = F.when(level == F.lit("Low"), F.lit(ACTIVITY_SCORES["Low"]))
    expr = expr.when(level == F.lit("Medium"), F.lit(ACTIVITY_SCORES["Medium"]))
    expr = expr.when(level == F.lit("High"), F.lit(ACTIVITY_SCORES["High"]))
    return expr.otherwise(F.lit(DEFAULT_SCORE)).cast("int")


def register_lifestyle_function(spark: SparkSession) -> str:
    """Create the score as a temporary SQL function; returns its name.

    The SQL body inlines into the calling query's generated code.
    """
    spark.sql(FUNCTION_SQL)
    return FUNCTION_NAME
