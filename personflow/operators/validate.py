"""Name checks reported as rows instead of errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personflow.functions import name_problem


def validate_full_names(analytics: DataFrame, *, name_col: str = "fullName") -> DataFrame:
    """The rows whose name fails the strict two-part rule, with a ``reason``:
    'null', 'blank' or 'one_part'. Other columns are copied unchanged."""
    reason = name_problem(F.col(name_col))
    return analytics.withColumn("reason", reason).where(F.col("reason").isNotNull())
