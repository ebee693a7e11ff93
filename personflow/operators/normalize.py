"""Convert each input feed to person rows (id, firstName, lastName, age)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personflow.functions import (
    as_date_column,
    completed_years,
    first_name,
    id_text,
    is_convertible_name,
    last_name,
    name_problem,
    utc_date,
)
from personflow.operators.guards import ON_ERROR_FAIL, select_valid

# Conversion problems, also used as quarantine reasons.
MISSING_BIRTHDAY = "missing_birthday"
BAD_NAME = "bad_name"


def cms_problem(birth_day: Column | None = None) -> Column:
    """Why a CMS record cannot become a person: a null birthday."""
    birth_day = F.col("birthDay") if birth_day is None else birth_day
    return F.when(birth_day.isNull(), F.lit(MISSING_BIRTHDAY))


def analytics_problem(full_name: Column | None = None, *, strict_names: bool = False) -> Column:
    """Why an analytics record cannot become a person: a null or only-space
    name, or with ``strict_names`` any name with fewer than two parts."""
    full_name = F.col("fullName") if full_name is None else full_name
    if strict_names:
        return F.when(name_problem(full_name).isNotNull(), F.lit(BAD_NAME))
    return F.when(~is_convertible_name(full_name), F.lit(BAD_NAME))


def derive_age(
    df: DataFrame,
    *,
    as_of: Column | dt.date | str | None = None,
    birth_col: str = "birthDay",
    age_col: str = "age",
) -> DataFrame:
    """Add the completed years from ``birth_col`` to ``as_of`` (today when
    None). A null birthday gives a null age."""
    return df.withColumn(age_col, completed_years(F.col(birth_col), as_date_column(as_of)))


def cms_person_columns(as_of: Column | dt.date | str | None = None) -> list[Column]:
    """Person columns of a CMS record: id and names as they are, the age in
    completed years from the birthday to ``as_of``."""
    return [
        F.col("id").alias("id"),
        F.col("firstName").alias("firstName"),
        F.col("lastName").alias("lastName"),
        completed_years(F.col("birthDay"), as_date_column(as_of)).alias("age"),
    ]


def analytics_person_columns() -> list[Column]:
    """Person columns of an analytics record: the id as decimal text, the
    name split in two, the age as it is."""
    full = F.col("fullName")
    return [
        id_text(F.col("id")).alias("id"),
        first_name(full).alias("firstName"),
        last_name(full).alias("lastName"),
        F.col("age").cast("int").alias("age"),
    ]


def normalize_cms(
    cms: DataFrame,
    *,
    as_of: Column | dt.date | str | None = None,
    on_error: str = ON_ERROR_FAIL,
) -> DataFrame:
    """CMS records to person rows: id and names copied unchanged (nulls and
    padding included), the birthday replaced by the age in completed years.
    A null birthday is invalid: ``on_error="fail"`` stops the job,
    ``"drop"`` leaves the row out."""
    return select_valid(cms, cms_person_columns(as_of), cms_problem(), on_error=on_error, what="CMS record (birthDay)")


def normalize_analytics(
    analytics: DataFrame,
    *,
    strict_names: bool = False,
    on_error: str = ON_ERROR_FAIL,
) -> DataFrame:
    """Analytics records to person rows: the id as decimal text, the full
    name split into first and last name, the age copied unchecked.

    A null or only-space name is invalid; with ``strict_names`` so is any
    name with fewer than two space-separated parts.
    """
    return select_valid(
        analytics,
        analytics_person_columns(),
        analytics_problem(strict_names=strict_names),
        on_error=on_error,
        what="analytics record (fullName)",
    )


def derive_utc_date(df: DataFrame, *, instant_col: str = "produced_at", out_col: str = "produced_date") -> DataFrame:
    """Add the UTC calendar date of a TIMESTAMP column, whatever the session
    time zone."""
    return df.withColumn(out_col, utc_date(F.col(instant_col)))


def split_full_name(analytics: DataFrame, *, name_col: str = "fullName") -> DataFrame:
    """Add ``firstName`` and ``lastName`` split from ``name_col``; both are
    null when the name is null or made only of spaces."""
    full = F.col(name_col)
    return analytics.withColumn("firstName", first_name(full)).withColumn("lastName", last_name(full))


def stringify_id(analytics: DataFrame, *, id_col: str = "id", out_col: str = "id_text") -> DataFrame:
    """Add the decimal text of a BIGINT id column."""
    return analytics.withColumn(out_col, id_text(F.col(id_col)))
