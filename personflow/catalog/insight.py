"""What the feeds tell about people and about themselves, over the topic and
record tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from personflow.catalog.common import SAMPLE_AS_OF
from personflow.catalog.messages import ANALYTICS_MESSAGES, CMS_MESSAGES, topic_messages
from personflow.catalog.streams import DRAIN_TIMEOUT_S
from personflow.operators import ADULT_AGE
from personflow.plans import history, matching, monitoring
from personflow.sources import read_table
from personflow.sources.tables import table_path
from personflow.sources.topics import FileTopic, read_messages
from personflow.sources.workspace import new_run_folder
from personflow.streaming.runner import AVAILABLE_NOW, await_all
from personflow.streaming.sessions import read_sessions, start_sessions


def _both_topics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return topic_messages(spark, tables_dir, CMS_MESSAGES), topic_messages(spark, tables_dir, ANALYTICS_MESSAGES)


def person_states(
    spark: SparkSession, tables_dir: str, *, as_of: dt.date = SAMPLE_AS_OF, min_age: int = ADULT_AGE
) -> DataFrame:
    """From when to when each state of every identified adult held."""
    return history.person_history(*_both_topics(spark, tables_dir), as_of=as_of, min_age=min_age)


def people_in_both_feeds(spark: SparkSession, tables_dir: str, *, as_of: dt.date = SAMPLE_AS_OF) -> DataFrame:
    """Ids of the two feeds that seem to belong to the same person."""
    tables = (read_table(spark, tables_dir, name) for name in ("cms_records", "analytics_records", "name_words"))
    return matching.match_people(*tables, as_of=as_of)


def visitors_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different visitors of each day, week and four weeks, from daily
    summaries that are stored first."""
    stored = f"{new_run_folder(spark, 'visitors')}/daily"
    monitoring.visitor_summaries(topic_messages(spark, tables_dir, ANALYTICS_MESSAGES)).write.parquet(stored)
    return monitoring.distinct_visitors(spark.read.parquet(stored))


def shifted_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's values lie from those of the four weeks before."""
    return monitoring.feed_drift(*_both_topics(spark, tables_dir))


def sent_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys and types of values that each topic's producers send."""
    return monitoring.producer_schema_changes(*_both_topics(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str, *, run: str | None = None) -> DataFrame:
    """Sessions of all visitors, from the analytics topic read as a stream
    until it is drained. A ``run`` folder used before is resumed."""
    run = run or new_run_folder(spark, "sessions")
    messages = read_messages(spark, FileTopic(table_path(tables_dir, ANALYTICS_MESSAGES)))
    query = start_sessions(messages, f"{run}/sessions", checkpoint=f"{run}/checkpoint", trigger=AVAILABLE_NOW)
    await_all([query], timeout=DRAIN_TIMEOUT_S)
    return read_sessions(spark, f"{run}/sessions")
