"""Watching what the feeds send: how many visitors, whether their values shift,
and which keys and types their producers use."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from personflow.functions import json_text as J
from personflow.functions import utc_date
from personflow.operators.codec import ANALYTICS_CODEC, CMS_CODEC, RecordCodec, decode_messages

# Sketches of 2^14 registers are 0.8 % off on average.
SKETCH_SIZE = 14
PERIODS = (1, 7, 28)

# Days that a day is compared with, and the factor of the two-sample
# Kolmogorov-Smirnov test that equal distributions exceed once in a thousand.
DAYS_BEFORE = 28
SHIFT_FACTOR = 1.95


def visitor_summaries(analytics_messages: DataFrame) -> DataFrame:
    """One sketch of the different visitors for each UTC date with any.
    Sketches of several dates merge, so a stored one is never computed again."""
    known = decode_messages(analytics_messages, ANALYTICS_CODEC, on_error="drop").where("id != 0")
    date = utc_date(F.col("produced_at")).alias("date")
    return known.groupBy(date).agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("visitors"))


def distinct_visitors(summaries: DataFrame, periods: Iterable[int] = PERIODS) -> DataFrame:
    """About how many different visitors came in the ``days`` up to and with
    each date, from the stored ``visitor_summaries`` alone."""
    reached = F.explode(F.array(*[F.lit(days) for days in periods])).alias("days")
    spread = summaries.select("date", "visitors", reached).select(
        "days", "visitors", F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))).alias("last_date")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double")
    return (
        spread.join(summaries.select(F.col("date").alias("last_date")), "last_date", "left_semi")
        .groupBy("last_date", "days")
        .agg(estimate.alias("visitors"))
    )


def _daily_values(messages: DataFrame, codec: RecordCodec) -> DataFrame:
    """How often each value of every field but the id came on each date:
    names by their length, dates by their day number."""
    as_number = {"string": F.length, "date": F.unix_date}
    fields = [f for f in codec.fields if f != "id"]
    values = [
        F.struct(F.lit(f).alias("field"), as_number.get(codec.kind(f), F.col)(f).cast("long").alias("value")) for f in fields
    ]
    return (
        decode_messages(messages, codec, on_error="drop")
        .select(utc_date(F.col("produced_at")).alias("date"), F.inline(F.array(*values)))
        .groupBy(F.lit(codec.topic).alias("topic"), "field", "date", "value")
        .agg(F.count("*").alias("messages"))
    )


def feed_drift(cms_messages: DataFrame, analytics_messages: DataFrame, *, days_before: int = DAYS_BEFORE) -> DataFrame:
    """How far the values of each field on each date lie from those of the days
    before, and whether they ``shifted``.

    The distance is the greatest difference between the shares of messages up
    to any value, a missing one below all others. It is null on a date with no
    messages in the days before. Messages are counted by value first, so only
    those counts are shuffled and compared."""
    daily = _daily_values(cms_messages, CMS_CODEC).unionByName(_daily_values(analytics_messages, ANALYTICS_CODEC))
    # Each count belongs to its own date and to the comparison of later ones.
    later = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(days_before))).alias("ago"))
    counts = (
        later.groupBy("topic", "field", F.date_add("date", F.col("ago")).alias("produced_date"), "value")
        .agg(
            F.sum(F.when(F.col("ago") == 0, F.col("messages")).otherwise(0)).alias("on_day"),
            F.sum(F.when(F.col("ago") > 0, F.col("messages")).otherwise(0)).alias("before"),
        )
    )
    day = Window.partitionBy("topic", "field", "produced_date")
    up_to = day.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = counts.select(
        "topic",
        "produced_date",
        "field",
        F.sum("on_day").over(day).alias("n"),
        F.sum("before").over(day).alias("m"),
        F.sum("on_day").over(up_to).alias("n_up_to"),
        F.sum("before").over(up_to).alias("m_up_to"),
    ).where("n > 0")
    gap = F.when(F.col("m") > 0, F.abs(F.col("n_up_to") / F.col("n") - F.try_divide("m_up_to", "m")))
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    limit = F.lit(SHIFT_FACTOR) * F.sqrt((n + m) / F.when(m > 0, n * m))
    return (
        shares.groupBy("topic", "produced_date", "field", "n", "m")
        .agg(F.max(gap).alias("distance"))
        .withColumn("shifted", F.col("distance") > limit)
    )


def _sent_keys(messages: DataFrame, codec: RecordCodec) -> DataFrame:
    """A row per message and key of its object, with the type of the value."""
    text = F.col("value").cast("string")
    compact = text.rlike(J.compact_object_pattern(codec.fields))
    objects = messages.where(F.length("value") > 0).where(F.is_valid_utf8(text)).where(compact | J.is_single_object(text))
    members = F.map_entries(F.from_json(J.marked_values(text), "map<string,string>", J.JSON_PARSE_OPTIONS))
    keys = F.transform("members", lambda member: member.key)
    repeated = F.size(F.array_distinct(keys)) < F.size("members")
    # The last value of a repeated key counts.
    last = F.filter(
        "members", lambda member, i: ~F.array_contains(F.slice(keys, i + 2, F.size("members")), member.key)
    )
    sent = F.col("member.value")
    kind = (
        F.when(sent.isNull(), "null")
        .when(sent.startswith("s"), "string")
        .when(sent.startswith("n"), "number")
        .when(sent.startswith("{"), "object")
        .when(sent.startswith("["), "array")
        .otherwise("boolean")
    )
    key = F.substring("member.key", 2, 2**31 - 1)
    return (
        objects.select("produced_at", members.alias("members"))
        .select("produced_at", F.explode(F.when(repeated, last).otherwise(F.col("members"))).alias("member"))
        .select(
            F.lit(codec.topic).alias("topic"),
            key.alias("key"),
            kind.alias("type"),
            key.isin(*codec.fields).alias("in_schema"),
            "produced_at",
        )
    )


def producer_schema_changes(cms_messages: DataFrame, analytics_messages: DataFrame) -> DataFrame:
    """Which keys with which types of values each topic's messages have, how
    many do, and when the first and the last of them were produced.

    Every message that is one JSON object counts, whether or not it can be
    imported. ``in_schema`` tells whether the importer knows the key."""
    sent = _sent_keys(cms_messages, CMS_CODEC).unionByName(_sent_keys(analytics_messages, ANALYTICS_CODEC))
    return sent.groupBy("topic", "key", "type", "in_schema").agg(
        F.count("*").alias("messages"), F.min("produced_at").alias("first_seen"), F.max("produced_at").alias("last_seen")
    )
