"""Reading named Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from personflow.schemas import ANALYTICS_PERSON, CMS_PERSON, MESSAGE, NAME_WORD

# Known layouts of the person tables; reading with them skips schema
# inference from Parquet footers.
TABLE_SCHEMAS = {
    "cms_records": CMS_PERSON,
    "analytics_records": ANALYTICS_PERSON,
    "cms_messages": MESSAGE,
    "analytics_messages": MESSAGE,
    "name_words": NAME_WORD,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``, with the table's known
    schema when it has one. Column selection and filters applied later are
    pushed into the scan by Spark."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))
