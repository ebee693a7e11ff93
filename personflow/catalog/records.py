"""Jobs over the typed record tables ``cms_records`` and ``analytics_records``.

All of them are map-only plans: Parquet scan, projection, filter and, for
the merged results, a union. Nothing is shuffled or collected, so the work is
split by input file splits and grows linearly with the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personflow.catalog.common import SAMPLE_AS_OF
from personflow.operators import (
    ON_ERROR_DROP,
    filter_adults,
    merge_streams,
    normalize_analytics,
    normalize_cms,
    split_full_name,
    stringify_id,
    validate_full_names,
    derive_age,
)
from personflow.plans import import_persons
from personflow.sources import read_table

CMS_RECORDS = "cms_records"
ANALYTICS_RECORDS = "analytics_records"


def _cms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CMS_RECORDS)


def _analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ANALYTICS_RECORDS)


def adult_persons(
    spark: SparkSession, tables_dir: str, *, as_of: dt.date = SAMPLE_AS_OF, min_age: int = 18
) -> DataFrame:
    """Both record tables imported as persons, adults only; invalid records
    (null birthday, null or only-space name) are left out."""
    return import_persons(
        _cms(spark, tables_dir),
        _analytics(spark, tables_dir),
        as_of=as_of,
        min_age=min_age,
        on_error=ON_ERROR_DROP,
    )


def adult_persons_strict_names(
    spark: SparkSession, tables_dir: str, *, as_of: dt.date = SAMPLE_AS_OF, min_age: int = 18
) -> DataFrame:
    """As :func:`adult_persons`, but analytics names with fewer than two
    space-separated parts are invalid too."""
    return import_persons(
        _cms(spark, tables_dir),
        _analytics(spark, tables_dir),
        as_of=as_of,
        min_age=min_age,
        strict_names=True,
        on_error=ON_ERROR_DROP,
    )


def merged_persons(spark: SparkSession, tables_dir: str, *, as_of: dt.date = SAMPLE_AS_OF) -> DataFrame:
    """Every valid record of both tables as a person row, minors included."""
    return merge_streams(
        _cms(spark, tables_dir),
        _analytics(spark, tables_dir),
        left_map=lambda df: normalize_cms(df, as_of=as_of, on_error=ON_ERROR_DROP),
        right_map=lambda df: normalize_analytics(df, on_error=ON_ERROR_DROP),
    )


def cms_persons(spark: SparkSession, tables_dir: str, *, as_of: dt.date = SAMPLE_AS_OF) -> DataFrame:
    """CMS records with a birthday, converted to person rows."""
    return normalize_cms(_cms(spark, tables_dir), as_of=as_of, on_error=ON_ERROR_DROP)


def analytics_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics records with a usable name, converted to person rows."""
    return normalize_analytics(_analytics(spark, tables_dir), on_error=ON_ERROR_DROP)


def adult_analytics_records(spark: SparkSession, tables_dir: str, *, min_age: int = 18) -> DataFrame:
    """Analytics records aged ``min_age`` or over, unchanged."""
    return filter_adults(_analytics(spark, tables_dir), min_age=min_age)


def cms_ages(spark: SparkSession, tables_dir: str, *, as_of: dt.date = SAMPLE_AS_OF) -> DataFrame:
    """Every CMS record's id and birthday with its age in completed years."""
    return derive_age(_cms(spark, tables_dir).select("id", "birthDay"), as_of=as_of)


def split_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every analytics record's id and name with the name split in two."""
    return split_full_name(_analytics(spark, tables_dir).select("id", "fullName"))


def analytics_id_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every analytics id with its decimal text."""
    return stringify_id(_analytics(spark, tables_dir).select("id"))


def invalid_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics names failing the strict two-part rule, with the reason."""
    return validate_full_names(_analytics(spark, tables_dir).select("id", "fullName")).select(
        "id", "fullName", F.col("reason")
    )


# Completed years to 2026-07-01 and the name split, as DuckDB expressions.
_AGE_SQL = "CAST((20260701 - (year(birthDay) * 10000 + month(birthDay) * 100 + day(birthDay))) // 10000 AS INTEGER)"
_TRIMMED_SQL = "rtrim(fullName, ' ')"
_CONVERTIBLE_SQL = f"(fullName IS NOT NULL AND (fullName = '' OR {_TRIMMED_SQL} <> ''))"
_FIRST_SQL = (
    f"CASE WHEN strpos({_TRIMMED_SQL}, ' ') = 0 THEN {_TRIMMED_SQL} "
    f"ELSE substr({_TRIMMED_SQL}, 1, strpos({_TRIMMED_SQL}, ' ') - 1) END"
)
_LAST_SQL = (
    f"CASE WHEN strpos({_TRIMMED_SQL}, ' ') = 0 THEN '' "
    f"ELSE substr({_TRIMMED_SQL}, strpos({_TRIMMED_SQL}, ' ') + 1) END"
)

CMS_PERSONS_SQL = f"""
SELECT id, firstName, lastName, {_AGE_SQL} AS age
FROM cms_records
WHERE birthDay IS NOT NULL
"""

ANALYTICS_PERSONS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS id, {_FIRST_SQL} AS firstName, {_LAST_SQL} AS lastName, age
FROM analytics_records
WHERE {_CONVERTIBLE_SQL}
"""

MERGED_PERSONS_SQL = f"""
{CMS_PERSONS_SQL}
UNION ALL
{ANALYTICS_PERSONS_SQL}
"""

ADULT_PERSONS_SQL = f"""
SELECT * FROM ({MERGED_PERSONS_SQL}) WHERE age >= 18
"""

ADULT_PERSONS_STRICT_NAMES_SQL = f"""
SELECT * FROM (
  {CMS_PERSONS_SQL}
  UNION ALL
  SELECT CAST(id AS VARCHAR) AS id, {_FIRST_SQL} AS firstName, {_LAST_SQL} AS lastName, age
  FROM analytics_records
  WHERE fullName IS NOT NULL AND strpos({_TRIMMED_SQL}, ' ') > 0
) WHERE age >= 18
"""

ADULT_ANALYTICS_RECORDS_SQL = """
SELECT id, fullName, age FROM analytics_records WHERE age >= 18
"""

CMS_AGES_SQL = f"""
SELECT id, birthDay, {_AGE_SQL} AS age FROM cms_records
"""

SPLIT_NAMES_SQL = f"""
SELECT id, fullName,
       CASE WHEN {_CONVERTIBLE_SQL} THEN {_FIRST_SQL} END AS firstName,
       CASE WHEN {_CONVERTIBLE_SQL} THEN {_LAST_SQL} END AS lastName
FROM analytics_records
"""

ANALYTICS_ID_TEXTS_SQL = """
SELECT id, CAST(id AS VARCHAR) AS id_text FROM analytics_records
"""

INVALID_FULL_NAMES_SQL = f"""
SELECT id, fullName,
       CASE WHEN fullName IS NULL THEN 'null'
            WHEN {_TRIMMED_SQL} = '' THEN 'blank'
            ELSE 'one_part' END AS reason
FROM analytics_records
WHERE fullName IS NULL OR strpos({_TRIMMED_SQL}, ' ') = 0
"""
