"""Decode JSON messages into typed records and encode records as messages.

Decoding follows each record schema's defaults and strictness: keys are case
exact and only the schema's; integers default to 0 and truncate toward zero;
strings take the text of strings, numbers and booleans; dates must be real
``yyyy-MM-dd`` dates. Each message gets a ``problem``: null when valid,
``'skip'`` for the JSON literal ``null``, otherwise the first that applies of
``'malformed'``, ``'unknown_key'`` and ``'bad_value'``.

A message in the common compact form is parsed once; only the few others
also get a typed parse. The checks sit below a generator barrier (see
:mod:`personflow.operators.guards`) so later filters cannot copy the parse
or skip them. Everything runs in the JVM; there is no Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from personflow.functions import json_text as J
from personflow.operators.guards import ON_ERROR_FAIL, check_on_error
from personflow.schemas import (
    ANALYTICS_PERSON,
    CMS_PERSON,
    PERSON,
    TOPIC_ANALYTICS_PERSON,
    TOPIC_CMS_PERSON,
    TOPIC_PERSON,
)

MALFORMED = "malformed"
UNKNOWN_KEY = "unknown_key"
BAD_VALUE = "bad_value"
SKIP = "skip"

_KINDS = {T.LongType(): "bigint", T.IntegerType(): "int", T.StringType(): "string", T.DateType(): "date"}


@dataclass(frozen=True)
class RecordCodec:
    """How one topic's messages map to typed records."""

    label: str
    topic: str
    schema: T.StructType

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)

    def kind(self, field: str) -> str:
        return _KINDS[self.schema[field].dataType]

    @property
    def text_fields(self) -> tuple[str, ...]:
        return tuple(f for f in self.fields if self.kind(f) == "string")


CMS_CODEC = RecordCodec("CMS message", TOPIC_CMS_PERSON, CMS_PERSON)
ANALYTICS_CODEC = RecordCodec("analytics message", TOPIC_ANALYTICS_PERSON, ANALYTICS_PERSON)
PERSON_CODEC = RecordCodec("person message", TOPIC_PERSON, PERSON)


def _field_value_and_fault(codec: RecordCodec, field: str) -> tuple[Column, Column]:
    """A field's typed value, and whether it is a bad one."""
    text, nested = F.col(f"_sent_{field}"), F.col(f"_nested_{field}")
    kind = codec.kind(field)
    if kind in ("bigint", "int"):
        value = J.integer_from_text(text, kind)
        return value, nested | value.isNull()
    if kind == "string":
        return text, nested
    value = J.date_from_text(text)
    return value, nested | (text.isNotNull() & value.isNull())


def _location(meta: tuple[str, ...]) -> Column:
    parts = []
    for name in ("topic_partition", "topic_offset"):
        if name in meta:
            parts += [F.lit(f" {name}="), F.coalesce(F.col(name).cast("string"), F.lit("?"))]
    return F.concat(F.lit(""), *parts) if parts else F.lit("")


def _parse_steps(
    codec: RecordCodec, meta: tuple[str, ...], fail_on_invalid: bool, ignore_unknown_keys: bool
) -> list[list]:
    """The projections of :func:`parse_messages`, in order. They name
    columns only, so they serve any message DataFrame with these columns."""
    text = F.col("value").cast("string")
    raw_names = [f"_raw_{f}" for f in codec.fields]
    steps: list[list] = []
    # The fast path: the compact form. Field extraction keeps the last
    # non-null value of a repeated key, so a message with a null value must
    # also have each key at most once; a null can only be written ":null
    # there, which is cheap to test first.
    compact = text.rlike(J.compact_object_pattern(codec.fields, codec.text_fields))
    has_null = F.instr(text, '":null') > F.lit(0)
    fast_form = compact & (~has_null | J.compact_keys_unique(text, codec.fields))
    steps.append([*meta, "value", text.alias("_text"), fast_form.alias("_fast")])
    # One pass over every message for the field texts; the typed parse only
    # for messages that are not in the compact form the fast pattern accepts.
    steps.append(["*", F.json_tuple(F.col("_text"), *codec.fields).alias(*raw_names)])
    marked = ", ".join(f"`{J.marked_key(f)}` STRING" for f in codec.fields)
    parsed = F.from_json(J.marked_values(F.col("_text")), marked, J.JSON_PARSE_OPTIONS)
    steps.append(["*", F.when(~F.col("_fast"), parsed).alias("_parsed")])
    sent = {f: F.col("_parsed")[J.marked_key(f)] for f in codec.fields}
    steps.append(
        [
            *meta,
            "value",
            "_text",
            "_fast",
            *[F.when(F.col("_fast"), F.col(f"_raw_{f}")).otherwise(J.sent_text(v)).alias(f"_sent_{f}") for f, v in sent.items()],
            *[(~F.col("_fast") & J.is_nested(v)).alias(f"_nested_{f}") for f, v in sent.items()],
        ]
    )
    # Each field's value and fault once, in their own projection, so the
    # problem and the record below reuse them instead of recomputing.
    steps.append(
        [
            *meta,
            "value",
            "_text",
            "_fast",
            *[c.alias(f"_{n}_{f}") for f in codec.fields for n, c in zip(("val", "bad"), _field_value_and_fault(codec, f))],
        ]
    )
    text = F.col("_text")
    fast = F.col("_fast")
    known = F.array(*[F.lit(f) for f in codec.fields])
    keys_known = fast | (F.size(F.array_except(F.json_object_keys(text), known)) == F.lit(0))
    if ignore_unknown_keys:
        keys_known = F.lit(True)
    any_fault = F.col(f"_bad_{codec.fields[0]}")
    for f in codec.fields[1:]:
        any_fault = any_fault | F.col(f"_bad_{f}")
    raw = F.col("value")
    problem = (
        F.when(raw.isNull() | (F.length(raw) == F.lit(0)) | ~F.is_valid_utf8(text), F.lit(MALFORMED))
        .when(fast, F.when(any_fault, F.lit(BAD_VALUE)))
        .when(text.rlike(J.NULL_LITERAL_PATTERN), F.lit(SKIP))
        .when(~J.is_single_object(text), F.lit(MALFORMED))
        .when(~keys_known, F.lit(UNKNOWN_KEY))
        .when(any_fault, F.lit(BAD_VALUE))
    )
    steps.append([*meta, "value", problem.alias("problem"), *[F.col(f"_val_{f}").alias(f) for f in codec.fields]])
    record = F.struct(F.col("problem"), *[F.col(f) for f in codec.fields])
    if fail_on_invalid:
        record = F.when(F.col("problem").isNull() | (F.col("problem") == F.lit(SKIP)), record).otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {codec.label} ("), F.col("problem"), F.lit(")"), _location(meta)))
        )
    steps.append([*meta, "value", F.inline(F.array(record))])
    return steps


# Built expressions per Spark application: building them takes hundreds of
# calls into the JVM, and they do not depend on the DataFrame they serve.
_STEPS_CACHE: dict[tuple, list[list]] = {}


def parse_messages(
    messages: DataFrame, codec: RecordCodec, *, fail_on_invalid: bool = False, ignore_unknown_keys: bool = False
) -> DataFrame:
    """Every message with its ``problem`` and typed fields.

    Columns other than ``value`` are kept (partition, offset and time when
    the topic supplies them), ``value`` is kept for side outputs, and the
    record fields follow. With ``fail_on_invalid`` the first message that is
    neither valid nor the literal ``null`` stops the job. With
    ``ignore_unknown_keys`` keys outside the schema are no problem.
    """
    meta = tuple(c for c in messages.columns if c != "value")
    try:
        app = messages.sparkSession.sparkContext.applicationId
    except Exception:  # a remote (Spark Connect) session has no SparkContext
        app = None
    key = (app, codec.label, codec.fields, meta, fail_on_invalid, ignore_unknown_keys)
    steps = _STEPS_CACHE.get(key) if app is not None else None
    if steps is None:
        steps = _parse_steps(codec, meta, fail_on_invalid, ignore_unknown_keys)
        if app is not None:
            _STEPS_CACHE[key] = steps
    df = messages
    for columns in steps:
        df = df.select(*columns)
    return df


def decode_messages(messages: DataFrame, codec: RecordCodec, *, on_error: str = ON_ERROR_FAIL) -> DataFrame:
    """Valid messages as typed records; the literal ``null`` is skipped.
    Invalid messages stop the job (``on_error="fail"``) or are left out
    (``"drop"``). Message columns other than ``value`` are kept."""
    check_on_error(on_error)
    parsed = parse_messages(messages, codec, fail_on_invalid=on_error == ON_ERROR_FAIL)
    return parsed.where(F.col("problem").isNull()).drop("problem", "value")


def decode_cms(messages: DataFrame, *, on_error: str = ON_ERROR_FAIL) -> DataFrame:
    """cms_person messages to typed CMS records."""
    return decode_messages(messages, CMS_CODEC, on_error=on_error)


def decode_analytics(messages: DataFrame, *, on_error: str = ON_ERROR_FAIL) -> DataFrame:
    """analytics_person messages to typed analytics records."""
    return decode_messages(messages, ANALYTICS_CODEC, on_error=on_error)


def json_message(fields: list[Column] | list[str]) -> Column:
    """Compact JSON text of the given columns, keys in that order, nulls
    written as ``null``, dates as ``yyyy-MM-dd``. Quotes, backslashes and
    control characters are escaped; other characters are written as is."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})


def encode_records(records: DataFrame, *, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One JSON message (``value`` STRING) per row, keys in column order."""
    return records.select(json_message(list(fields or records.columns)).alias("value"))


def encode_cms(records: DataFrame) -> DataFrame:
    """CMS records as JSON messages with the birthday as ``yyyy-MM-dd``."""
    return encode_records(records, fields=CMS_CODEC.fields)


def encode_persons(persons: DataFrame) -> DataFrame:
    """Person rows as JSON messages with keys id, firstName, lastName, age."""
    return encode_records(persons, fields=PERSON_CODEC.fields)
