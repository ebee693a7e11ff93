"""Kafka options, topic parsing and the command line on file topics."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from personflow.cli import build_parser, parse_topic, run
from personflow.sources.topics import FileTopic, KafkaTopic, read_topic, routed_file_topics


def test_parse_topic():
    assert parse_topic("kafka:person") == KafkaTopic("person")
    assert parse_topic("/data/person") == FileTopic("/data/person")


def test_kafka_reader_builds_options(spark):
    topic = KafkaTopic("cms_person", {"kafka.bootstrap.servers": "x:1"})
    # The Kafka connector is not installed here; building the reader must
    # fail only at load time, naming the missing data source.
    with pytest.raises(Exception, match="kafka"):
        read_topic(spark, topic).schema


def test_cli_batch_import_and_generate(spark, scratch, tables_small):
    words = f"{tables_small}/name_words.parquet"
    args = build_parser().parse_args(
        ["generate-batch", "--words", words, "--cms", f"{scratch}/cms", "--analytics", f"{scratch}/an",
         "--n-cms", "300", "--n-analytics", "200", "--as-of", "2026-07-01"]
    )
    run(args, spark)
    args = build_parser().parse_args(
        ["import-batch", "--cms", f"{scratch}/cms", "--analytics", f"{scratch}/an", "--out", f"{scratch}/out", "--as-of", "2026-07-01"]
    )
    run(args, spark)
    persons = spark.read.parquet(f"{scratch}/out/output=person").count()
    # Generated messages are all valid, so no quarantine folder is written.
    assert 0 < persons <= 500
    assert not os.path.exists(f"{scratch}/out/output=quarantine")


def test_module_help_runs():
    out = subprocess.run([sys.executable, "-m", "personflow", "--help"], capture_output=True, text=True, timeout=120)
    assert out.returncode == 0 and "importer" in out.stdout


def test_sql_conf_is_restored(spark):
    from personflow.sources.workspace import sql_conf

    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    with sql_conf(spark, {key: "2"}):
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) == before


def test_cli_datagen_bounded(spark, scratch, tables_small):
    args = build_parser().parse_args(
        ["datagen", "--cms", f"{scratch}/cms", "--analytics", f"{scratch}/an",
         "--words", f"{tables_small}/name_words.parquet", "--checkpoint", f"{scratch}/cp",
         "--rows-per-second", "100", "--n", "150", "--as-of", "2026-07-01"]
    )
    run(args, spark)
    assert read_topic(spark, FileTopic(f"{scratch}/cms"), streaming=False).count() == 150
    assert read_topic(spark, FileTopic(f"{scratch}/an"), streaming=False).count() == 150


def test_cli_importer_bounded_batches(spark, scratch, tables_small):
    args = build_parser().parse_args(
        ["importer", "--cms", f"{tables_small}/cms_messages.parquet", "--analytics", f"{tables_small}/analytics_messages.parquet",
         "--out", f"{scratch}/out", "--checkpoint", f"{scratch}/cp", "--as-of", "2026-07-01",
         "--starting", "earliest", "--available-now", "--max-files-per-trigger", "1"]
    )
    run(args, spark)
    person, _ = routed_file_topics(f"{scratch}/out", "person", "quarantine")
    assert read_topic(spark, person, streaming=False).count() > 0


def test_spread_messages(spark, tables_small):
    from personflow.sources.topics import spread_messages

    messages = spark.read.parquet(f"{tables_small}/cms_messages.parquet")
    spread = spread_messages(messages, 6)
    assert spread.rdd.getNumPartitions() == 6
    assert spread.count() == messages.count()
    wide = messages.repartition(8)
    assert spread_messages(wide, 4) is wide
    values = spread_messages(messages.select("value"), 3)
    assert values.rdd.getNumPartitions() == 3 and values.count() == messages.count()
