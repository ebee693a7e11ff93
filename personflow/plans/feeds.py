"""Bounded generation of both input feeds as topic folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personflow.operators.codec import encode_cms, encode_records
from personflow.schemas import ANALYTICS_FIELDS, TOPIC_ANALYTICS_PERSON, TOPIC_CMS_PERSON
from personflow.sources.rate import index_range
from personflow.sources.synthetic import NameDictionary, generate_analytics_persons, generate_cms_persons
from personflow.sources.topics import FileTopic, as_messages, read_topic

# Synthetic rows per output partition: keeps files near 100 MB of JSON.
ROWS_PER_PARTITION = 1_000_000


def _partitions(n: int) -> int:
    return max(1, -(-n // ROWS_PER_PARTITION))


def cms_messages(
    spark: SparkSession, words: NameDictionary, n: int, *, seed: int, as_of: Column | dt.date | str | None
) -> DataFrame:
    """n generated CMS people encoded as cms_person message values."""
    people = generate_cms_persons(index_range(spark, n, num_partitions=_partitions(n)), words, seed=seed, as_of=as_of)
    return encode_cms(people)


def analytics_messages(spark: SparkSession, words: NameDictionary, n: int, *, seed: int) -> DataFrame:
    """n generated analytics people encoded as analytics_person values."""
    people = generate_analytics_persons(index_range(spark, n, num_partitions=_partitions(n)), words, seed=seed)
    return encode_records(people, fields=ANALYTICS_FIELDS)


def generate_feeds_batch(
    spark: SparkSession,
    name_words: DataFrame,
    cms_topic: FileTopic,
    analytics_topic: FileTopic,
    *,
    n_cms: int,
    n_analytics: int,
    seed: int,
    as_of: Column | dt.date | str | None = None,
) -> None:
    """Write ``n_cms`` cms_person and ``n_analytics`` analytics_person
    messages as two topic folders in one bounded run, without a rate limit.
    The same parameters give the same messages whatever the parallelism.
    Each folder is written by one job and committed as a whole."""
    words = NameDictionary.from_table(name_words)
    as_messages(cms_messages(spark, words, n_cms, seed=seed, as_of=as_of)).write.mode("errorifexists").parquet(cms_topic.path)
    as_messages(analytics_messages(spark, words, n_analytics, seed=seed)).write.mode("errorifexists").parquet(
        analytics_topic.path
    )


def read_feeds(spark: SparkSession, cms_topic: FileTopic, analytics_topic: FileTopic) -> DataFrame:
    """Both topics' messages as (topic, value STRING)."""
    return read_topic(spark, cms_topic, streaming=False).select(
        F.lit(TOPIC_CMS_PERSON).alias("topic"), F.col("value").cast("string").alias("value")
    ).unionByName(
        read_topic(spark, analytics_topic, streaming=False).select(
            F.lit(TOPIC_ANALYTICS_PERSON).alias("topic"), F.col("value").cast("string").alias("value")
        )
    )
