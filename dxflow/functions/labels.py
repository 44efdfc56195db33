"""The 0/1 training label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dxflow.config import POSITIVE_LABEL


def binarize_label(raw: Column, positive: str = POSITIVE_LABEL) -> Column:
    """1 when the text is exactly ``positive`` (case and spaces matter), else 0.

    Null gives 0, so ``yes``, `` Yes`` and missing diagnoses are all negative.
    """
    return F.when(raw == F.lit(positive), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
