"""Accounting, recovery, redelivery and restarts of the importer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from personflow.catalog import messages
from personflow.plans.upkeep import drop_redelivered, late_messages, shared_ids
from tests.helpers import assert_same_rows, spark_rows


def test_removing_redelivered_messages_twice_changes_nothing(spark):
    rows = [(0, 5, b"a"), (0, 3, b"a"), (0, 4, b""), (0, 6, None), (0, 7, None), (1, 1, b"a"), (0, 9, b"A")]
    topic = spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, value binary")
    once = drop_redelivered(topic.withColumn("produced_at", F.timestamp_seconds(F.lit(0))))
    expected = [(0, 3), (0, 4), (0, 6), (0, 9), (1, 1)]
    for result in (once, drop_redelivered(once)):
        assert sorted((row.topic_partition, row.topic_offset) for row in result.collect()) == expected


def test_late_messages_do_not_depend_on_the_block_size(spark, tables_small):
    topic = messages.read_table(spark, tables_small, "cms_messages")
    assert_same_rows(spark_rows(late_messages(topic, block=7)), spark_rows(late_messages(topic)))


def test_repeated_and_missing_values_are_no_other_person(spark):
    rows = [
        ("a", "A", None, None), ("a", "A", None, None),
        ("b", None, "B", None), ("b", "", "B", None), ("b", "", "B", None),
        (None, "C", "C", None), (None, "D", "D", None),
    ]
    cms = spark.createDataFrame(rows, "id string, firstName string, lastName string, birthDay date")
    assert spark_rows(shared_ids(cms)) == {("b", None, "B", None, 1): 1, ("b", "", "B", None, 2): 1}
    assert shared_ids(cms.where("false")).count() == 0
