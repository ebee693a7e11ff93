"""Synthetic-data jobs driven by the ``name_words`` dictionary.

Sizes follow the sample tables so the work grows with them: a generated
feed has as many rows as the matching record or message table. Streaming
flows run at a rate that publishes their rows in about
:data:`FLOW_SECONDS` seconds (the continuous generator's own default is one
row per second), and stop once every index has been published.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personflow.catalog.common import SAMPLE_AS_OF, SAMPLE_SEED
from personflow.plans.feeds import generate_feeds_batch, read_feeds
from personflow.plans.messages import OUTPUT_PERSON, OUTPUT_QUARANTINE, read_persons
from personflow.schemas import TOPIC_ANALYTICS_PERSON, TOPIC_CMS_PERSON
from personflow.sources import read_table
from personflow.sources.rate import Rate, index_range, index_stream
from personflow.sources.synthetic import NameDictionary, generate_analytics_persons, generate_cms_persons
from personflow.sources.topics import FileTopic, read_topic, routed_file_topics
from personflow.sources.workspace import new_run_folder
from personflow.streaming.datagen import run_until_produced, start_analytics_flow, start_cms_flow, start_datagen
from personflow.streaming.importer import start_importer
from personflow.streaming.runner import AVAILABLE_NOW, await_all

FLOW_SECONDS = 4
FLOW_TIMEOUT_S = 3600


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_words")


def _rows(spark: SparkSession, tables_dir: str, table: str) -> int:
    return read_table(spark, tables_dir, table).count()


def _flow_rate(n: int) -> float:
    return float(max(1, math.ceil(n / FLOW_SECONDS)))


def index_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexes 0..n-1 from the rate-limited stream, n being the dictionary
    size, drained into a checkpointed sink and read back."""
    n = _rows(spark, tables_dir, "name_words")
    rate = Rate.per_second(_flow_rate(n))
    run = new_run_folder(spark, "rate-sequence")
    query = (
        index_stream(spark, rate)
        .where(F.col("index") < F.lit(n))
        .writeStream.format("parquet")
        .option("path", f"{run}/indexes")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(**rate.trigger)
        .start()
    )
    run_until_produced([query], n, timeout=FLOW_TIMEOUT_S)
    return spark.read.parquet(f"{run}/indexes")


def generated_cms_persons(
    spark: SparkSession, tables_dir: str, *, seed: int = SAMPLE_SEED, as_of: dt.date = SAMPLE_AS_OF
) -> DataFrame:
    """As many synthetic CMS people as cms_records has rows."""
    n = _rows(spark, tables_dir, "cms_records")
    words = NameDictionary.from_table(_words(spark, tables_dir))
    return generate_cms_persons(index_range(spark, n), words, seed=seed, as_of=as_of)


def generated_analytics_persons(spark: SparkSession, tables_dir: str, *, seed: int = SAMPLE_SEED) -> DataFrame:
    """As many synthetic analytics people as analytics_records has rows."""
    n = _rows(spark, tables_dir, "analytics_records")
    words = NameDictionary.from_table(_words(spark, tables_dir))
    return generate_analytics_persons(index_range(spark, n), words, seed=seed)


def generated_feeds(
    spark: SparkSession, tables_dir: str, *, seed: int = SAMPLE_SEED, as_of: dt.date = SAMPLE_AS_OF
) -> DataFrame:
    """Both feeds generated in bulk at the size of the message tables,
    written as topic folders and read back as (topic, value)."""
    run = new_run_folder(spark, "feeds")
    cms_topic, analytics_topic = FileTopic(f"{run}/{TOPIC_CMS_PERSON}"), FileTopic(f"{run}/{TOPIC_ANALYTICS_PERSON}")
    generate_feeds_batch(
        spark,
        _words(spark, tables_dir),
        cms_topic,
        analytics_topic,
        n_cms=_rows(spark, tables_dir, "cms_messages"),
        n_analytics=_rows(spark, tables_dir, "analytics_messages"),
        seed=seed,
        as_of=as_of,
    )
    return read_feeds(spark, cms_topic, analytics_topic)


def cms_flow_topic(
    spark: SparkSession, tables_dir: str, *, seed: int = SAMPLE_SEED, as_of: dt.date = SAMPLE_AS_OF
) -> DataFrame:
    """The CMS generator flow run for as many rows as cms_records has; the
    topic it wrote, as message text."""
    n = _rows(spark, tables_dir, "cms_records")
    run = new_run_folder(spark, "cms-flow")
    topic = FileTopic(f"{run}/{TOPIC_CMS_PERSON}")
    words = NameDictionary.from_table(_words(spark, tables_dir))
    query = start_cms_flow(
        spark, topic, words, checkpoint=f"{run}/checkpoint", seed=seed, as_of=as_of, rows_per_second=_flow_rate(n), n=n
    )
    run_until_produced([query], n, timeout=FLOW_TIMEOUT_S)
    return read_topic(spark, topic, streaming=False).select(F.col("value").cast("string").alias("value"))


def analytics_flow_topic(spark: SparkSession, tables_dir: str, *, seed: int = SAMPLE_SEED) -> DataFrame:
    """The analytics generator flow run for as many rows as
    analytics_records has; the topic it wrote, as message text."""
    n = _rows(spark, tables_dir, "analytics_records")
    run = new_run_folder(spark, "analytics-flow")
    topic = FileTopic(f"{run}/{TOPIC_ANALYTICS_PERSON}")
    words = NameDictionary.from_table(_words(spark, tables_dir))
    query = start_analytics_flow(
        spark, topic, words, checkpoint=f"{run}/checkpoint", seed=seed, rows_per_second=_flow_rate(n), n=n
    )
    run_until_produced([query], n, timeout=FLOW_TIMEOUT_S)
    return read_topic(spark, topic, streaming=False).select(F.col("value").cast("string").alias("value"))


def datagen_topics(
    spark: SparkSession, tables_dir: str, *, seed: int = SAMPLE_SEED, as_of: dt.date = SAMPLE_AS_OF
) -> DataFrame:
    """Both generator flows run together for as many rows per topic as
    cms_records has; both topics as (topic, value)."""
    n = _rows(spark, tables_dir, "cms_records")
    run = new_run_folder(spark, "datagen")
    cms_topic, analytics_topic = FileTopic(f"{run}/{TOPIC_CMS_PERSON}"), FileTopic(f"{run}/{TOPIC_ANALYTICS_PERSON}")
    queries = start_datagen(
        spark, cms_topic, analytics_topic, _words(spark, tables_dir), checkpoint=f"{run}/checkpoint",
        seed=seed, as_of=as_of, rows_per_second=_flow_rate(n), n=n,
    )
    run_until_produced(queries, n, timeout=FLOW_TIMEOUT_S)
    return read_feeds(spark, cms_topic, analytics_topic)


def generated_then_imported(
    spark: SparkSession,
    tables_dir: str,
    *,
    seed: int = SAMPLE_SEED,
    as_of: dt.date = SAMPLE_AS_OF,
    min_age: int = 18,
) -> DataFrame:
    """End to end: generate both feeds (as many rows each as cms_records
    has), publish them as topic folders, run the streaming importer over
    them and return the persons it published."""
    n = _rows(spark, tables_dir, "cms_records")
    run = new_run_folder(spark, "generate-import")
    cms_topic, analytics_topic = FileTopic(f"{run}/{TOPIC_CMS_PERSON}"), FileTopic(f"{run}/{TOPIC_ANALYTICS_PERSON}")
    generate_feeds_batch(
        spark, _words(spark, tables_dir), cms_topic, analytics_topic, n_cms=n, n_analytics=n, seed=seed, as_of=as_of
    )
    person_topic, quarantine_topic = routed_file_topics(f"{run}/out", OUTPUT_PERSON, OUTPUT_QUARANTINE)
    query = start_importer(
        spark, cms_topic, analytics_topic, person_topic, quarantine_topic=quarantine_topic,
        checkpoint=f"{run}/checkpoint", as_of=as_of, min_age=min_age, trigger=AVAILABLE_NOW,
    )
    await_all([query], timeout=FLOW_TIMEOUT_S)
    return read_persons(spark, person_topic)


# The drained index stream: 0 to n-1 once each, n the dictionary size.
INDEX_SEQUENCE_SQL = """
SELECT range AS "index" FROM range((SELECT count(*) FROM name_words))
"""
