"""Row validation that the optimizer cannot skip.

A validation error raised from an ordinary projected column runs after any
filter Catalyst pushes below the projection, and a filter on ``age`` can even
reach the Parquet scan, so a bad row describing a minor would vanish instead
of failing the job. Producing the checked row through a generator
(``inline(array(...))``) is a barrier: predicates on the generator's output
stay above it, and the generator itself is kept even under ``count()``
because it may change the row count. The parse or conversion below the
barrier is also computed once instead of being copied into each pushed
predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR_FAIL = "fail"
ON_ERROR_DROP = "drop"
ON_ERROR_MODES = (ON_ERROR_FAIL, ON_ERROR_DROP)


def check_on_error(on_error: str) -> str:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    return on_error


def select_valid(
    df: DataFrame,
    columns: Sequence[Column],
    problem: Column,
    *,
    on_error: str,
    what: str,
) -> DataFrame:
    """Project ``columns`` for the rows whose ``problem`` is null.

    ``columns`` must be aliased. With ``on_error="drop"`` invalid rows are
    filtered out and Catalyst may push the filter and later ones down to the
    scan. With ``on_error="fail"`` the first invalid row stops the job with an
    error naming ``what`` and the problem, even if a later filter would have
    dropped the row.
    """
    check_on_error(on_error)
    if on_error == ON_ERROR_DROP:
        return df.where(problem.isNull()).select(*columns)
    checked = F.when(problem.isNull(), F.struct(*columns)).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), problem))
    )
    return df.select(F.inline(F.array(checked)))
