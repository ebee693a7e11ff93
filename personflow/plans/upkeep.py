"""Looking after a running import: accounting for every message, recovering
people from the quarantine, removing redelivered messages, finding late ones,
and keeping the latest state of every person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personflow.functions import utc_date
from personflow.operators import (
    ADULT_AGE,
    analytics_person_columns,
    analytics_problem,
    cms_person_columns,
    cms_problem,
)
from personflow.operators.codec import ANALYTICS_CODEC, CMS_CODEC, SKIP, UNKNOWN_KEY, RecordCodec, parse_messages

OUTCOMES = ("imported", "under_age", "quarantined", "skipped")

# The analytics feed sends this id for everyone it does not know.
ANONYMOUS_ID = "0"

# Offsets of a partition that one task orders at a time.
OFFSET_BLOCK = 1_000_000


def _conversions(as_of: Column | dt.date | str | None) -> dict[RecordCodec, tuple[Column, list[Column]]]:
    """Each feed's conversion problem and person columns."""
    return {
        CMS_CODEC: (cms_problem(), cms_person_columns(as_of)),
        ANALYTICS_CODEC: (analytics_problem(), analytics_person_columns()),
    }


def reconcile_messages(
    cms_messages: DataFrame,
    analytics_messages: DataFrame,
    *,
    as_of: Column | dt.date | str | None = None,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """What became of every message, counted by topic and UTC day.

    Each message is parsed once and has exactly one outcome: ``imported``,
    ``under_age``, ``quarantined``, or ``skipped`` for the literal ``null``.
    Counts are combined in each task before the small shuffle."""
    counted = None
    inputs = {CMS_CODEC: cms_messages, ANALYTICS_CODEC: analytics_messages}
    for codec, (problem, person) in _conversions(as_of).items():
        reason = F.coalesce(F.col("problem"), problem)
        outcome = (
            F.when(reason == SKIP, "skipped")
            .when(reason.isNotNull(), "quarantined")
            .when(person[3] >= min_age, "imported")
            .otherwise("under_age")
        )
        rows = parse_messages(inputs[codec], codec).select(
            F.lit(codec.topic).alias("topic"), utc_date(F.col("produced_at")).alias("produced_date"), outcome.alias("outcome")
        )
        counted = rows if counted is None else counted.unionByName(rows)
    return counted.groupBy("topic", "produced_date").agg(
        F.count("*").alias("messages"), *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    )


def recover_unknown_keys(
    cms_messages: DataFrame,
    analytics_messages: DataFrame,
    *,
    as_of: Column | dt.date | str | None = None,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """Adults from messages that the importer rejects for a key outside the
    record schema and for nothing else.

    Such keys are ignored with their values; every other rule of the importer
    holds. The person columns follow the message's topic, topic_partition and
    topic_offset."""
    recovered = None
    inputs = {CMS_CODEC: cms_messages, ANALYTICS_CODEC: analytics_messages}
    for codec, (problem, person) in _conversions(as_of).items():
        rejected = parse_messages(inputs[codec], codec).where(F.col("problem") == UNKNOWN_KEY)
        again = parse_messages(rejected.select(*inputs[codec].columns), codec, ignore_unknown_keys=True)
        rows = again.where(F.col("problem").isNull() & problem.isNull()).select(
            F.lit(codec.topic).alias("topic"), "topic_partition", "topic_offset", *person
        )
        recovered = rows if recovered is None else recovered.unionByName(rows)
    return recovered.where(F.col("age") >= min_age)


def drop_redelivered(messages: DataFrame) -> DataFrame:
    """Each published message once: of the messages of a partition with the
    same time and the same bytes, the one with the lowest offset.

    Two null values are the same, a null and an empty one are not. Copies are
    combined in each task first, so only different messages are shuffled."""
    once = messages.groupBy("topic_partition", "produced_at", "value").agg(F.min("topic_offset").alias("topic_offset"))
    return once.select("topic_partition", "topic_offset", "produced_at", "value")


def late_messages(messages: DataFrame, *, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages produced before one with a lower offset of their partition,
    with ``delay_seconds``: how far they lie behind the newest of those.

    A watermark at least as long as the largest delay loses none of them. A
    partition may hold most of a topic, so it is ordered in blocks of
    offsets; only the newest time of each block is carried to the next."""
    placed = messages.select(
        "topic_partition", "topic_offset", "produced_at", F.floor(F.col("topic_offset") / block).alias("block")
    )
    earlier_blocks = Window.partitionBy("topic_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy("topic_partition", "block")
        .agg(F.max("produced_at").alias("newest"))
        .select("topic_partition", "block", F.max("newest").over(earlier_blocks).alias("carried"))
    )
    same_block = Window.partitionBy("topic_partition", "block").orderBy("topic_offset")
    newest = F.greatest("carried", F.max("produced_at").over(same_block.rangeBetween(Window.unboundedPreceding, -1)))
    delay = (F.unix_micros(newest) - F.unix_micros("produced_at")) / F.lit(1e6)
    return (
        placed.join(carried, ["topic_partition", "block"])
        .select("topic_partition", "topic_offset", "produced_at", delay.alias("delay_seconds"))
        .where("delay_seconds > 0")
    )


def published_persons(
    cms_messages: DataFrame,
    analytics_messages: DataFrame,
    *,
    as_of: Column | dt.date | str | None = None,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """Every person that the importer publishes and that has an id, behind the
    produced_at, topic, topic_partition and topic_offset of the message.

    People without an id and anonymous visitors cannot be told apart and are
    left out, which also spares later shuffles their one large group."""
    published = None
    inputs = {CMS_CODEC: cms_messages, ANALYTICS_CODEC: analytics_messages}
    for codec, (problem, person) in _conversions(as_of).items():
        valid = parse_messages(inputs[codec], codec).where(F.col("problem").isNull() & problem.isNull())
        rows = valid.select("produced_at", F.lit(codec.topic).alias("topic"), "topic_partition", "topic_offset", *person)
        published = rows if published is None else published.unionByName(rows)
    return published.where((F.col("age") >= min_age) & (F.col("id") != ANONYMOUS_ID))


def latest_persons(
    cms_messages: DataFrame,
    analytics_messages: DataFrame,
    *,
    as_of: Column | dt.date | str | None = None,
    min_age: int = ADULT_AGE,
) -> DataFrame:
    """One row per id that the importer publishes: the person as last sent.

    The time of production decides, then topic, partition and offset."""
    known = published_persons(cms_messages, analytics_messages, as_of=as_of, min_age=min_age)
    sent = ("produced_at", "topic", "topic_partition", "topic_offset", "firstName", "lastName", "age")
    last = known.groupBy("id").agg(F.max(F.struct(*sent)).alias("last"))
    return last.select("id", "last.firstName", "last.lastName", "last.age")


def shared_ids(cms: DataFrame) -> DataFrame:
    """The different people whom CMS records describe under one and the same
    id, with how many ``records`` each has.

    People differ if their names or birthdays do; two nulls are the same. Whoever
    keeps one person per id, as ``latest_persons`` does, loses the others.
    Records without an id are left out. An id may have any number of people: only
    its least and greatest one are compared, so none are gathered in one place."""
    person = F.struct("firstName", "lastName", "birthDay")
    people = cms.where("id IS NOT NULL").groupBy("id", "firstName", "lastName", "birthDay").agg(F.count("*").alias("records"))
    shared = people.groupBy("id").agg(F.min(person).alias("least"), F.max(person).alias("greatest")).where("least <> greatest")
    return people.join(shared, "id", "left_semi")
