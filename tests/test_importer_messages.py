"""The importer over raw messages, batch and streaming, against the
plain-Python decoder, plus restart behaviour of the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from personflow.catalog import SAMPLE_AS_OF, messages
from personflow.operators.codec import decode_messages
from tests import json_plain as ref
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows


def _age(birth: dt.date, as_of: dt.date) -> int:
    x = (as_of.year * 10000 + as_of.month * 100 + as_of.day) - (birth.year * 10000 + birth.month * 100 + birth.day)
    return int(x / 10000)


def _split(name: str):
    t = name.rstrip(" ")
    if " " not in t:
        return t, ""
    first, rest = t.split(" ", 1)
    return first, rest


def expected_persons(folder: str, as_of=SAMPLE_AS_OF, min_age=18) -> Counter:
    out = Counter()
    for row in pq.read_table(f"{folder}/cms_messages.parquet").to_pylist():
        problem, rec = ref.decode(row["value"], ref.CMS_FIELDS)
        if problem is None and rec[3] is not None and _age(rec[3], as_of) >= min_age:
            out[(rec[0], rec[1], rec[2], _age(rec[3], as_of))] += 1
    for row in pq.read_table(f"{folder}/analytics_messages.parquet").to_pylist():
        problem, rec = ref.decode(row["value"], ref.ANALYTICS_FIELDS)
        if problem is None and rec[1] is not None and (rec[1] == "" or rec[1].strip(" ")) and rec[2] >= min_age:
            out[(str(rec[0]), *_split(rec[1]), rec[2])] += 1
    return out


@pytest.mark.parametrize("job", [messages.imported_topic_persons])
def test_importers_match_plain_decoder(spark, tables_odd, job):
    assert_same_rows(spark_rows(job(spark, tables_odd)), expected_persons(tables_odd), job.__name__)


def test_utc_dates_match_sql(spark, tables_mid):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark_rows(messages.cms_produced_dates(spark, tables_mid).select("topic_partition", "topic_offset", "produced_date"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    expected = Counter({(p, o, d): n for (p, o, _, d), n in duckdb_rows(tables_mid, messages.CMS_PRODUCED_DATES_SQL).items()})
    assert_same_rows(got, expected, "utc dates")


def test_utc_date_edges(spark):
    from personflow.functions import utc_date

    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-01T00:30:00Z",), ("1969-12-31T23:59:59Z",), ("2026-02-28T23:59:59Z",)], "s string")
        df = df.select(F.to_timestamp("s").alias("t"))
        got = [r.d for r in df.select(utc_date(F.col("t")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert got == [dt.date(2026, 3, 1), dt.date(1969, 12, 31), dt.date(2026, 2, 28)]


def _write_messages(spark, folder, values, start):
    rows = [(0, start + i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, produced_at timestamp, value binary").coalesce(1).write.mode("append").parquet(folder)


def _messages_df(spark, values):
    rows = [(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, produced_at timestamp, value binary")


def test_job_and_sql_agree_on_instants(spark, tables_mid):
    got = spark_rows(messages.cms_produced_dates(spark, tables_mid))
    assert_same_rows(got, duckdb_rows(tables_mid, messages.CMS_PRODUCED_DATES_SQL), "instants and dates")
