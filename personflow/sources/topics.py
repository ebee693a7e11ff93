"""Topics: read and append keyless messages, on Kafka or on files.

A message is one ``value`` (BINARY), with the partition, offset and producer
time when the transport knows them (see :data:`personflow.schemas.MESSAGE`).

* :class:`KafkaTopic` uses Spark's Kafka source and sink. Delivery to Kafka
  is at least once.
* :class:`FileTopic` is a folder of Parquet files, or a single Parquet file,
  with the message columns. Appends go through Spark's file sink, whose
  commit log makes each message appear exactly once across restarts, and
  readers of the folder see committed files only. One streaming query
  appends to a given file topic. A file topic may also be one ``part`` of
  a routed folder, where a single query writes several outputs partitioned
  by an ``output`` column (see :func:`routed_file_topics`).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from personflow.schemas import MESSAGE
from personflow.sources.kafka import kafka_options

EARLIEST = "earliest"
LATEST = "latest"


OUTPUT_COLUMN = "output"


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet message files under ``path``; with
    ``part``, the rows of that output in a routed folder."""

    path: str
    part: str | None = None


def routed_file_topics(path: str, *parts: str) -> tuple[FileTopic, ...]:
    """The outputs of a routed folder written by one query."""
    return tuple(FileTopic(path, part) for part in parts)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` are Spark ``kafka.*`` connection options,
    by default those of :func:`personflow.sources.kafka.kafka_options`."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def connection(self) -> dict[str, str]:
        return dict(self.options) if self.options else kafka_options()


Topic = FileTopic | KafkaTopic


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return os.path.isfile(path)
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _file_source_path(spark: SparkSession, path: str) -> str:
    # Spark's streaming file source needs a folder; a single file is read
    # through a one-name glob on its folder.
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/{{{name}}}"
    return path


def read_messages(
    spark: SparkSession,
    topic: Topic,
    *,
    streaming: bool = True,
    starting: str = EARLIEST,
    started_at: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Messages of a topic with partition, offset, producer time and value.

    ``starting`` is 'earliest' or 'latest' and applies to a new checkpoint
    only; a restarted stream resumes where its checkpoint stopped. For a
    file topic, 'latest' means files written after ``started_at`` (see
    :func:`personflow.streaming.runner.stream_start_time`, which keeps that
    instant with the checkpoint).
    """
    if starting not in (EARLIEST, LATEST):
        raise ValueError(f"starting must be 'earliest' or 'latest', got {starting!r}")
    if isinstance(topic, KafkaTopic):
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**topic.connection()).option("subscribe", topic.name)
        reader = reader.option("startingOffsets", starting)
        if streaming and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        if not streaming:
            reader = reader.option("endingOffsets", "latest")
        return reader.load().select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("produced_at"),
            F.col("value"),
        )
    return read_file_rows(
        spark, topic, MESSAGE, streaming=streaming, starting=starting, started_at=started_at,
        max_files_per_trigger=max_files_per_trigger,
    ).select(*MESSAGE.fieldNames())


def read_file_rows(
    spark: SparkSession,
    topic: FileTopic,
    schema: T.StructType,
    *,
    streaming: bool,
    starting: str = EARLIEST,
    started_at: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of a file topic with the given schema; for a part of a routed
    folder only that part's rows (the partition filter prunes the others)."""
    if topic.part is not None:
        schema = T.StructType(list(schema.fields) + [T.StructField(OUTPUT_COLUMN, T.StringType())])
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(_file_source_path(spark, topic.path))
    else:
        df = spark.read.schema(schema).parquet(topic.path)
    if topic.part is not None:
        df = df.where(F.col(OUTPUT_COLUMN) == F.lit(topic.part))
    if starting == LATEST:
        if started_at is None:
            raise ValueError("reading a file topic from 'latest' needs started_at")
        df = df.where(F.col("_metadata.file_modification_time") > F.lit(started_at))
    return df


def read_topic(spark: SparkSession, topic: Topic, **kw) -> DataFrame:
    """Message values only: partition, offset and time are not exposed."""
    return read_messages(spark, topic, **kw).select("value")


def as_messages(values: DataFrame, *, value: Column | str = "value") -> DataFrame:
    """Rows with a ``value`` (STRING or BINARY) as file-topic message rows.
    A file topic has no partitions or offsets of its own, so those stay
    null; the producer time is the batch's current time."""
    v = F.col(value) if isinstance(value, str) else value
    return values.select(
        F.lit(None).cast("int").alias("topic_partition"),
        F.lit(None).cast("bigint").alias("topic_offset"),
        F.current_timestamp().alias("produced_at"),
        v.cast("binary").alias("value"),
    )


def write_topic(
    values: DataFrame,
    topic: Topic,
    *,
    checkpoint: str | None = None,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery | None:
    """Append each row's ``value`` as one keyless message.

    A streaming DataFrame starts a checkpointed query and returns it; a
    batch DataFrame is appended at once and None is returned. Earlier
    messages are never rewritten.
    """
    if isinstance(topic, KafkaTopic):
        out = values.select(F.col("value").cast("binary").alias("value"))
        if values.isStreaming:
            writer = out.writeStream.format("kafka").options(**topic.connection()).option("topic", topic.name)
        else:
            out.write.format("kafka").options(**topic.connection()).option("topic", topic.name).save()
            return None
    else:
        if topic.part is not None:
            raise ValueError("a part of a routed folder is written only by the query that routes it")
        out = as_messages(values)
        if values.isStreaming:
            writer = out.writeStream.format("parquet").option("path", topic.path)
        else:
            out.write.mode("append").parquet(topic.path)
            return None
    if checkpoint is None:
        raise ValueError("a streaming write needs a checkpoint location")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _partitions(df: DataFrame) -> int:
    try:
        return df.rdd.getNumPartitions()
    except Exception:  # a remote (Spark Connect) session exposes no RDDs
        return 0


def spread_messages(messages: DataFrame, min_partitions: int | None) -> DataFrame:
    """Spread messages over at least ``min_partitions`` tasks before the
    CPU-heavy JSON parse, when the source yields fewer (one large file, few
    row groups, few Kafka partitions).

    A batch input that is already split widely is returned unchanged, so a
    large table pays no shuffle. Rows are hash-partitioned on (partition,
    offset), which identify a message, so copies of one hot value do not
    land in one task; without those columns they are dealt round-robin.
    Streaming inputs are spread on every micro-batch.
    """
    if not min_partitions:
        return messages
    if not messages.isStreaming and _partitions(messages) >= min_partitions:
        return messages
    keys = [c for c in ("topic_partition", "topic_offset") if c in messages.columns]
    if keys:
        return messages.repartition(min_partitions, *keys)
    return messages.repartition(min_partitions)
