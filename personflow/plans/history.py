"""The states of a person over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personflow.functions.dates import SECONDS_PER_DAY
from personflow.operators import ADULT_AGE
from personflow.plans.upkeep import published_persons


def with_neighbour(rows: DataFrame, key: str, day: str, time: str, value: Column, name: str, step: int) -> DataFrame:
    """Add ``value`` of the row before (``step`` -1) or after (1) each row of
    its ``key``, by ``time``, which tells the rows of a key apart; null for
    the first or last one. Rows without a key or time are left out.

    A key may have any number of rows, so they are ordered by ``day``; only the
    first and last row of each day are then compared with those of other days."""
    near = F.lag if step < 0 else F.lead
    in_day = Window.partitionBy(key, day).orderBy(time)
    inner = F.lag(time).over(in_day).isNotNull() & F.lead(time).over(in_day).isNotNull()
    placed = rows.dropna(subset=[key, time]).select(
        "*", near(F.struct(value.alias("value"))).over(in_day).alias("_near"), F.when(inner, F.col(day)).alias("_inner_day")
    )
    passed_on = near(value).over(Window.partitionBy(key, "_inner_day").orderBy(time))
    found = F.when(F.col("_near").isNotNull(), F.col("_near.value")).otherwise(passed_on)
    return placed.withColumn(name, found).drop("_near", "_inner_day")


def person_history(
    cms_messages: DataFrame,
    analytics_messages: DataFrame,
    *,
    as_of: Column | dt.date | str | None = None,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """From when to when each state of a published person held.

    A state is a run of messages of one id, by time of production, with the same
    names and age; it ends when the next begins, and the last one is open. Late
    messages take their place by that time. Of several messages of an id
    at the same time, the last by topic, partition and offset counts."""
    sent = published_persons(cms_messages, analytics_messages, as_of=as_of, min_age=min_age).select(
        "id",
        "produced_at",
        F.floor(F.unix_seconds("produced_at") / SECONDS_PER_DAY).alias("day"),
        *("topic", "topic_partition", "topic_offset"),
        F.struct("firstName", "lastName", "age").alias("state"),
    )
    in_day = Window.partitionBy("id", "day")
    by_place = in_day.orderBy("produced_at", "topic", "topic_partition", "topic_offset")
    moments = sent.withColumn("following", F.lead("produced_at").over(by_place)).where("NOT produced_at <=> following")
    # Most messages repeat the state of the one before, so each day is first reduced to its own changes.
    moments = moments.select("id", "day", "produced_at", "state", F.lag("state").over(in_day.orderBy("produced_at")).alias("before"))
    moments = moments.where("NOT state <=> before").drop("before")
    after = with_neighbour(moments, "id", "day", "produced_at", F.col("state"), "before", -1)
    changes = after.where("NOT state <=> before").drop("before")
    spans = with_neighbour(changes, "id", "day", "produced_at", F.col("produced_at"), "valid_to", 1)
    return spans.select("id", "state.*", F.col("produced_at").alias("valid_from"), "valid_to")
