"""The data generator: two independent generate, encode and publish flows.

Each flow turns a rate-limited index stream into synthetic people, encodes
them and appends them to its topic through its own checkpointed query, so
the flows run and recover independently. Run as one job, a failure of
either flow stops the other. Rows depend only on (seed, index), so a batch
replayed after a restart republishes the same messages unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from personflow.operators.codec import encode_cms, encode_records
from personflow.schemas import ANALYTICS_FIELDS
from personflow.sources.rate import Rate, index_stream, indexes_produced
from personflow.sources.synthetic import NameDictionary, generate_analytics_persons, generate_cms_persons
from personflow.sources.topics import Topic, write_topic
from personflow.streaming.runner import await_condition

# One new row per second per flow unless told otherwise.
DEFAULT_ROWS_PER_SECOND = 1.0


def _bounded(indexes: DataFrame, n: int | None) -> DataFrame:
    return indexes if n is None else indexes.where(F.col("index") < F.lit(n))


def start_cms_flow(
    spark: SparkSession,
    topic: Topic,
    words: NameDictionary,
    *,
    checkpoint: str,
    seed: int,
    as_of: Column | dt.date | str | None = None,
    rows_per_second: float = DEFAULT_ROWS_PER_SECOND,
    n: int | None = None,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Start publishing generated CMS people to ``topic`` at
    ``rows_per_second``; with ``n`` only indexes below n are published."""
    rate = Rate.per_second(rows_per_second)
    indexes = _bounded(index_stream(spark, rate, num_partitions=num_partitions), n)
    values = encode_cms(generate_cms_persons(indexes, words, seed=seed, as_of=as_of))
    return write_topic(values, topic, checkpoint=checkpoint, trigger=rate.trigger)


def start_analytics_flow(
    spark: SparkSession,
    topic: Topic,
    words: NameDictionary,
    *,
    checkpoint: str,
    seed: int,
    rows_per_second: float = DEFAULT_ROWS_PER_SECOND,
    n: int | None = None,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Start publishing generated analytics people to ``topic`` at
    ``rows_per_second``; with ``n`` only indexes below n are published."""
    rate = Rate.per_second(rows_per_second)
    indexes = _bounded(index_stream(spark, rate, num_partitions=num_partitions), n)
    values = encode_records(generate_analytics_persons(indexes, words, seed=seed), fields=ANALYTICS_FIELDS)
    return write_topic(values, topic, checkpoint=checkpoint, trigger=rate.trigger)


def start_datagen(
    spark: SparkSession,
    cms_topic: Topic,
    analytics_topic: Topic,
    name_words: DataFrame,
    *,
    checkpoint: str,
    seed: int,
    as_of: Column | dt.date | str | None = None,
    rows_per_second: float = DEFAULT_ROWS_PER_SECOND,
    n: int | None = None,
) -> list[StreamingQuery]:
    """Start both flows, each with its own checkpoint under ``checkpoint``."""
    words = NameDictionary.from_table(name_words)
    return [
        start_cms_flow(
            spark, cms_topic, words, checkpoint=f"{checkpoint}/cms", seed=seed, as_of=as_of,
            rows_per_second=rows_per_second, n=n,
        ),
        start_analytics_flow(
            spark, analytics_topic, words, checkpoint=f"{checkpoint}/analytics", seed=seed,
            rows_per_second=rows_per_second, n=n,
        ),
    ]


def run_until_produced(queries: list[StreamingQuery], n: int, *, timeout: float | None = None) -> None:
    """Let rate-driven flows run until each has produced ``n`` indexes, then
    stop them all; a failing flow stops the others and its error is raised."""
    await_condition(queries, lambda: all(indexes_produced(q) >= n for q in queries), timeout=timeout)
