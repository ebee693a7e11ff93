"""Jobs over the raw topic tables ``cms_messages`` and ``analytics_messages``.

Each message table is one topic's contents: partition, offset, producer
time and the JSON bytes. Decoding is map-only (one JSON parse per message,
no shuffle); the batch import writes its person topic and quarantine in a
single pass to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from personflow.catalog.common import SAMPLE_AS_OF
from personflow.operators import ON_ERROR_DROP, derive_utc_date
from personflow.operators.codec import decode_analytics, decode_cms, encode_cms, encode_records
from personflow.operators.quarantine import quarantine_messages
from personflow.plans.messages import import_topics_batch, read_persons
from personflow.sources import read_table
from personflow.sources.tables import table_path
from personflow.sources.topics import FileTopic, spread_messages
from personflow.sources.workspace import new_run_folder

CMS_MESSAGES = "cms_messages"
ANALYTICS_MESSAGES = "analytics_messages"


def topic_messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic's messages. Its table may be a single file with few row
    groups; it is spread over the cluster's cores before parsing."""
    return spread_messages(read_table(spark, tables_dir, name), spark.sparkContext.defaultParallelism)


def decoded_cms_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cms_person messages as typed CMS records, keyed by partition
    and offset."""
    decoded = decode_cms(topic_messages(spark, tables_dir, CMS_MESSAGES), on_error=ON_ERROR_DROP)
    return decoded.select("topic_partition", "topic_offset", "id", "firstName", "lastName", "birthDay")


def decoded_analytics_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid analytics_person messages as typed analytics records, keyed by
    partition and offset."""
    decoded = decode_analytics(topic_messages(spark, tables_dir, ANALYTICS_MESSAGES), on_error=ON_ERROR_DROP)
    return decoded.select("topic_partition", "topic_offset", "id", "fullName", "age")


def invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of both topics the importer cannot take, with the
    reason. The rejects are kept aside, with their time and original bytes,
    in a folder under the shared checkpoint folder; the listing is read
    from there."""
    rejected = quarantine_messages(
        topic_messages(spark, tables_dir, CMS_MESSAGES), topic_messages(spark, tables_dir, ANALYTICS_MESSAGES)
    )
    side_output = f"{new_run_folder(spark, 'quarantine')}/rejects"
    rejected.write.mode("errorifexists").parquet(side_output)
    return spark.read.parquet(side_output).select("topic", "topic_partition", "topic_offset", "reason")


def encoded_analytics_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each analytics record as one compact JSON message."""
    return encode_records(read_table(spark, tables_dir, "analytics_records").select("id", "fullName", "age"))


def encoded_cms_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CMS record as one compact JSON message, birthday as yyyy-MM-dd."""
    return encode_cms(read_table(spark, tables_dir, "cms_records"))


def cms_produced_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cms_person message's producer time with its UTC calendar date."""
    messages = read_table(spark, tables_dir, CMS_MESSAGES).select("topic_partition", "topic_offset", "produced_at")
    return derive_utc_date(messages)


def imported_topic_persons(
    spark: SparkSession, tables_dir: str, *, as_of: dt.date = SAMPLE_AS_OF, min_age: int = 18
) -> DataFrame:
    """A bounded importer run over both whole topic tables: the person
    messages it writes, read back and decoded. The quarantine is written
    beside them."""
    out = new_run_folder(spark, "import-topics")
    person_topic, _ = import_topics_batch(
        spark,
        FileTopic(table_path(tables_dir, CMS_MESSAGES)),
        FileTopic(table_path(tables_dir, ANALYTICS_MESSAGES)),
        out,
        as_of=as_of,
        min_age=min_age,
        min_partitions=spark.sparkContext.defaultParallelism,
    )
    return read_persons(spark, person_topic)


CMS_PRODUCED_DATES_SQL = """
SELECT topic_partition, topic_offset,
       timezone('UTC', produced_at) AS produced_at,
       CAST(timezone('UTC', produced_at) AS DATE) AS produced_date
FROM cms_messages
"""

ENCODED_ANALYTICS_RECORDS_SQL = """
SELECT CAST(json_object('id', id, 'fullName', fullName, 'age', age) AS VARCHAR) AS value
FROM analytics_records
"""

ENCODED_CMS_RECORDS_SQL = """
SELECT CAST(json_object('id', id, 'firstName', firstName, 'lastName', lastName,
                        'birthDay', strftime(birthDay, '%Y-%m-%d')) AS VARCHAR) AS value
FROM cms_records
"""
