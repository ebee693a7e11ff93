"""Generated messages, valid and broken, decoded by Spark and by the
plain-Python decoder; both must agree on every message."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from personflow.operators import codec
from personflow.schemas import MESSAGE
from tests import json_plain as ref

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.text(alphabet=st.sampled_from(list('ab Z"\\/\n\t\x01\x1fé林 -') + [" ", " "]), max_size=8)
# Numbers with few significant digits: exact in a double, so a JSON parser's
# float reading and exact decimal truncation agree.
numbers = st.one_of(
    st.integers(min_value=-(2**63) - 5, max_value=2**63 + 5),
    st.integers(min_value=-(10**6), max_value=10**6).map(lambda i: i / 100),
    st.sampled_from(["1e2", "1.08E+5", "-1.6", "2E+3", "1e400", "-0.0"]).map(lambda t: ("raw", t)),
)
scalars = st.one_of(st.none(), st.booleans(), texts, numbers, st.sampled_from(["", "20", "17.9", "old", " 5"]))
inner_keys = st.sampled_from(["a", "id", "fullName", "firstName"])
nested = st.recursive(
    scalars, lambda inner: st.lists(inner, max_size=2) | st.dictionaries(inner_keys, inner, max_size=2), max_leaves=12
)
values = st.one_of(scalars, nested)
keys = st.sampled_from(["id", "fullName", "age", "ID", "fullname", "x"])
pairs = st.lists(st.tuples(keys, values), max_size=5)


def _dump(v, compact: bool) -> str:
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, (list, dict)):
        comma, colon = (",", ":") if compact else (", ", " : ")
        if isinstance(v, list):
            return "[" + comma.join(_dump(x, compact) for x in v) + "]"
        return "{" + comma.join(f'"{k}"{colon}{_dump(x, compact)}' for k, x in v.items()) + "}"
    return json.dumps(v, ensure_ascii=False)


def render(items, compact: bool, damage: int) -> bytes:
    sep = "," if compact else ",\n  "
    body = sep.join(f'{json.dumps(k)}{":" if compact else " : "}{_dump(v, compact)}' for k, v in items)
    text = "{" + body + "}" if compact else "{\n  " + body + "\n}"
    if damage == 1:
        text = text[: max(1, len(text) // 2)]
    elif damage == 2:
        text = text + " x"
    elif damage == 3:
        text = text.replace('"', "'")
    elif damage == 4:
        text = "[" + text + "]"
    return text.encode("utf-8")


messages = st.tuples(pairs, st.booleans(), st.sampled_from([0, 0, 0, 0, 1, 2, 3, 4])).map(lambda t: render(*t))


@SETTINGS
@given(batch=st.lists(messages, min_size=1, max_size=60))
def test_spark_decoder_agrees_with_plain_decoder(spark, batch):
    rows = [(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(batch)]
    df = spark.createDataFrame(rows, MESSAGE)
    got = {
        r.topic_offset: (r.problem, (r.id, r.fullName, r.age) if r.problem is None else None)
        for r in codec.parse_messages(df, codec.ANALYTICS_CODEC).collect()
    }
    for i, value in enumerate(batch):
        expected = ref.decode(value, ref.ANALYTICS_FIELDS)
        if expected[0] == "skip":
            expected = ("skip", None)
        assert got[i] == expected, value


dates_text = st.sampled_from(["2000-02-29", "2001-02-29", "2001-2-3", "2001-13-01", "1999-12-31", "0999-01-01", "03/02/2001", "", "2001-02-03T10:00:00"])
cms_values = st.one_of(scalars, dates_text, nested)
cms_keys = st.sampled_from(["id", "firstName", "lastName", "birthDay", "BirthDay", "x"])
cms_messages = st.tuples(st.lists(st.tuples(cms_keys, cms_values), max_size=5), st.booleans(), st.sampled_from([0, 0, 0, 0, 1, 2, 3, 4])).map(lambda t: render(*t))


@SETTINGS
@given(batch=st.lists(cms_messages, min_size=1, max_size=60))
def test_spark_cms_decoder_agrees_with_plain_decoder(spark, batch):
    rows = [(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(batch)]
    df = spark.createDataFrame(rows, MESSAGE)
    got = {
        r.topic_offset: (r.problem, (r.id, r.firstName, r.lastName, r.birthDay) if r.problem is None else None)
        for r in codec.parse_messages(df, codec.CMS_CODEC).collect()
    }
    for i, value in enumerate(batch):
        expected = ref.decode(value, ref.CMS_FIELDS)
        if expected[0] == "skip":
            expected = ("skip", None)
        assert got[i] == expected, value


record_text = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=10))


@SETTINGS
@given(
    records=st.lists(
        st.tuples(st.integers(min_value=-(2**63), max_value=2**63 - 1), record_text, st.integers(min_value=-(2**31), max_value=2**31 - 1)),
        min_size=1,
        max_size=60,
    )
)
def test_encode_then_decode_gives_records_back(spark, records):
    from pyspark.sql import functions as F

    from personflow.schemas import ANALYTICS_PERSON

    df = spark.createDataFrame(records, ANALYTICS_PERSON)
    messages = codec.encode_records(df).select(F.col("value").cast("binary").alias("value"))
    back = codec.decode_messages(messages, codec.ANALYTICS_CODEC).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(records, key=repr)


@SETTINGS
@given(
    records=st.lists(
        st.tuples(record_text, record_text, record_text, st.one_of(st.none(), st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)))),
        min_size=1,
        max_size=60,
    )
)
def test_encode_then_decode_gives_cms_records_back(spark, records):
    from pyspark.sql import functions as F

    from personflow.schemas import CMS_PERSON

    df = spark.createDataFrame(records, CMS_PERSON)
    messages = codec.encode_cms(df).select(F.col("value").cast("binary").alias("value"))
    back = codec.decode_messages(messages, codec.CMS_CODEC).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(records, key=repr)
