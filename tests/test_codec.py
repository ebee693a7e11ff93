"""The Spark message decoder and encoder against a plain-Python decoder,
over whole message tables and hand-made edge messages."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from personflow.operators import codec
from personflow.schemas import MESSAGE
from tests import json_plain as ref
from tests.helpers import assert_same_rows, spark_rows

TOPICS = [
    ("cms_messages", codec.CMS_CODEC, ref.CMS_FIELDS),
    ("analytics_messages", codec.ANALYTICS_CODEC, ref.ANALYTICS_FIELDS),
]


def _messages(spark, values):
    rows = [(0, i, dt.datetime(2026, 3, 1), None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def _expected(table_path, fields):
    t = pq.read_table(table_path, columns=["topic_partition", "topic_offset", "value"]).to_pylist()
    valid, problems = Counter(), Counter()
    for row in t:
        problem, record = ref.decode(row["value"], fields)
        if problem is None:
            valid[(row["topic_partition"], row["topic_offset"], *record)] += 1
        elif problem != "skip":
            problems[(row["topic_partition"], row["topic_offset"], problem)] += 1
    return valid, problems


@pytest.mark.parametrize("table,rcodec,fields", TOPICS, ids=[t[0] for t in TOPICS])
@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_decoder_matches_plain_decoder(spark, request, which, table, rcodec, fields):
    folder = request.getfixturevalue(which)
    path = f"{folder}/{table}.parquet"
    valid, problems = _expected(path, fields)
    messages = spark.read.parquet(path)
    decoded = codec.decode_messages(messages, rcodec, on_error="drop").select(
        "topic_partition", "topic_offset", *rcodec.fields
    )
    assert_same_rows(spark_rows(decoded), valid, f"valid {table}")
    parsed = codec.parse_messages(messages, rcodec)
    flagged = parsed.where(F.col("problem").isNotNull() & (F.col("problem") != "skip")).select(
        "topic_partition", "topic_offset", "problem"
    )
    assert_same_rows(spark_rows(flagged), problems, f"problems {table}")


ANALYTICS_VECTORS = [
    ('{"id":1,"fullName":"A B","age":20}', None, (1, "A B", 20)),
    ('{"id":1,"fullName":"A B"}', None, (1, "A B", 0)),
    ('{"id":null,"fullName":"A B","age":null}', None, (0, "A B", 0)),
    ('{"id":1,"fullName":"A B","age":""}', None, (1, "A B", 0)),
    ('{"id":"1","fullName":"A B","age":"20"}', None, (1, "A B", 20)),
    ('{"id":1,"fullName":"A B","age":17.9}', None, (1, "A B", 17)),
    ('{"id":1,"fullName":"A B","age":-1.6}', None, (1, "A B", -1)),
    ('{"id":1.08E+5,"fullName":"A B","age":"17.9"}', None, (108000, "A B", 17)),
    ('{"id":9223372036854775807,"fullName":"A B","age":20}', None, (9223372036854775807, "A B", 20)),
    ('{"id":1,"id":2,"fullName":"A B","age":20}', None, (2, "A B", 20)),
    ('{\n  "age" : 20,\n  "fullName" : "A\\u00e9 \\"q\\"",\n  "id" : 1\n}', None, (1, 'Aé "q"', 20)),
    ('{"id":1,"fullName":12345,"age":20}', None, (1, "12345", 20)),
    ('{"id":1,"fullName":true,"age":20}', None, (1, "true", 20)),
    ('{"id":1,"fullName":null,"age":20}', None, (1, None, 20)),
    ("{}", None, (0, None, 0)),
    ('{"id":1,"fullName":"A B","age":20,"x":1}', "unknown_key", None),
    ('{"id":1,"fullname":"A B","age":20}', "unknown_key", None),
    ('{"id":1,"fullName":"A B","age":3000000000}', "bad_value", None),
    ('{"id":9223372036854775808,"fullName":"A B","age":1}', "bad_value", None),
    ('{"id":1e400,"fullName":"A B","age":1}', "bad_value", None),
    ('{"id":1,"fullName":"A B","age":"old"}', "bad_value", None),
    ('{"id":1,"fullName":"A B","age":true}', "bad_value", None),
    ('{"id":1,"fullName":{"given":"A B"},"age":20}', "bad_value", None),
    ('{"id":1,"fullName":["A","B"],"age":20}', "bad_value", None),
    ("{'id':1,'fullName':'A B','age':20}", "malformed", None),
    ('{"id":1', "malformed", None),
    ('[{"id":1}]', "malformed", None),
    ('"text"', "malformed", None),
    ('{"id":1,"fullName":"A B","age":NaN}', "malformed", None),
    ('{"id":007,"fullName":"A B","age":1}', "malformed", None),
    ('{"id":1,"fullName":"A B","age":20} x', "malformed", None),
    ('{"id":1,"fullName":"A B","age":20}{"id":2}', "malformed", None),
    ("", "malformed", None),
    (None, "malformed", None),
    ("null", "skip", None),
    (" null\n", "skip", None),
]


def test_analytics_vectors(spark):
    values = [v for v, _, _ in ANALYTICS_VECTORS]
    out = codec.parse_messages(_messages(spark, values), codec.ANALYTICS_CODEC).collect()
    got = {r.topic_offset: (r.problem, (r.id, r.fullName, r.age) if r.problem is None else None) for r in out}
    for i, (value, problem, record) in enumerate(ANALYTICS_VECTORS):
        assert got[i] == (problem, record), value
        assert ref.decode(None if value is None else value.encode(), ref.ANALYTICS_FIELDS) == (problem, record), value


CMS_VECTORS = [
    ('{"id":"u","firstName":"A","lastName":"B","birthDay":"2000-02-29"}', None, ("u", "A", "B", dt.date(2000, 2, 29))),
    ('{"id":7,"firstName":null,"lastName":"","birthDay":null}', None, ("7", None, "", None)),
    ('{"birthDay":"2001-02-03","birthDay":"1999-01-01"}', None, (None, None, None, dt.date(1999, 1, 1))),
    ('{"birthDay":"2001-02-29"}', "bad_value", None),
    ('{"birthDay":"2001-2-3"}', "bad_value", None),
    ('{"birthDay":"2001-13-01"}', "bad_value", None),
    ('{"birthDay":"2001-02-03T10:00:00"}', "bad_value", None),
    ('{"birthDay":"03/02/2001"}', "bad_value", None),
    ('{"birthDay":""}', "bad_value", None),
    ('{"birthDay":12345}', "bad_value", None),
    ('{"birthDay":[2001,2,3]}', "bad_value", None),
    ('{"firstName":{"text":"A"}}', "bad_value", None),
    ('{"id":"u","BirthDay":"2000-01-01"}', "unknown_key", None),
]


def test_cms_vectors(spark):
    values = [v for v, _, _ in CMS_VECTORS]
    out = codec.parse_messages(_messages(spark, values), codec.CMS_CODEC).collect()
    got = {
        r.topic_offset: (r.problem, (r.id, r.firstName, r.lastName, r.birthDay) if r.problem is None else None)
        for r in out
    }
    for i, (value, problem, record) in enumerate(CMS_VECTORS):
        assert got[i] == (problem, record), value
        assert ref.decode(value.encode(), ref.CMS_FIELDS) == (problem, record), value


def test_fail_mode_raises_on_first_invalid_and_skips_null_literal(spark):
    ok = _messages(spark, ['{"id":1,"fullName":"A B","age":30}', "null"])
    assert codec.decode_analytics(ok).count() == 1
    bad = _messages(spark, ['{"id":1,"fullName":"A B","age":3}', '{"id":1,"fullName":"A B","age":3,"x":0}'])
    with pytest.raises(PySparkException, match="invalid analytics message \\(unknown_key\\)"):
        codec.decode_analytics(bad).where("age >= 18").collect()


def test_single_parse_in_plan(spark, tables_mid):
    messages = spark.read.parquet(f"{tables_mid}/analytics_messages.parquet")
    plan = codec.decode_analytics(messages, on_error="drop").where("age >= 18")
    text = plan._jdf.queryExecution().executedPlan().toString()
    # One for the fields; two for the shape of messages off the fast path.
    assert text.count("from_json") == 3 and text.count("json_tuple") == 1
    assert "Exchange" not in text


def test_only_one_object_of_any_depth_is_a_message(spark):
    deep = '{"a":' * 50 + "[[1]]" + "}" * 50
    values = {
        f'{{"id":1,"extra":{deep}}}': "unknown_key",
        '{"id":1,"extra":{"a":1,"a":{"a":2}}}': "unknown_key",
        f'{{"id":{deep}}}': "bad_value",
        f'{{"id":1,"extra":{deep}}} x': "malformed",
        f'{{"id":1,"extra":{deep}}}}}': "malformed",
        '{"id":1}],[1': "malformed",
        '{"id":1},"x":2': "malformed",
        '{"id":1},{"id":2}': "malformed",
        f"[{deep}]": "malformed",
        '\n{ "id" : 1 }\t ': None,
    }
    rows = codec.parse_messages(_messages(spark, list(values)), codec.ANALYTICS_CODEC).collect()
    assert {row.value.decode(): row.problem for row in rows} == values


@pytest.mark.parametrize("table,names", [("analytics_records", ("id", "fullName", "age")), ("cms_records", ("id", "firstName", "lastName", "birthDay"))])
def test_encoder_matches_plain_encoder_and_round_trips(spark, tables_odd, table, names):
    records = spark.read.parquet(f"{tables_odd}/{table}.parquet").select(*names)
    encoded = codec.encode_records(records)
    expected = Counter(ref.encode(tuple(r.values()), names) for r in pq.read_table(f"{tables_odd}/{table}.parquet").select(list(names)).to_pylist())
    assert_same_rows(spark_rows(encoded), Counter({(k,): v for k, v in expected.items()}), "encoded")
    rcodec = codec.ANALYTICS_CODEC if table == "analytics_records" else codec.CMS_CODEC
    decoded = codec.decode_messages(encoded.select(F.col("value").cast("binary").alias("value")), rcodec)
    assert_same_rows(spark_rows(decoded), spark_rows(records), "round trip")


def test_encoder_escapes(spark):
    # Made-up names with quotes, control characters and non-ASCII letters.
    rows = [("q\"b\\s/", "tab\tnl\ncr\rbs\bff\f", "x\x01\x1fy\x7f", "Zoë 林  ")]
    df = spark.createDataFrame(rows, "id string, firstName string, lastName string, extra string")
    value = codec.encode_records(df).first().value
    assert value == ref.encode(rows[0], ("id", "firstName", "lastName", "extra"))


def test_invalid_utf8_and_escaped_keys(spark):
    # Made-up messages: broken UTF-8 bytes, and a key written with an escape.
    values = [b'{"id":1,"fullName":"A \xff B","age":30}', b'{"\\u0069d":5,"fullName":"A B","age":30}', b'{"id":1,"fullName":"A B","age":30}\n']
    rows = [(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, MESSAGE)
    got = {
        r.topic_offset: (r.problem, r.id if r.problem is None else None)
        for r in codec.parse_messages(df, codec.ANALYTICS_CODEC).collect()
    }
    assert got == {0: ("malformed", None), 1: (None, 5), 2: (None, 1)}
    for i, v in enumerate(values):
        problem, record = ref.decode(v, ref.ANALYTICS_FIELDS)
        assert (problem, record[0] if record else None) == got[i]


@pytest.mark.parametrize("which", ["tables_mid", "tables_odd"])
def test_encoders_match_sql(spark, request, which):
    from personflow.catalog import messages
    from tests.helpers import duckdb_rows

    tables = request.getfixturevalue(which)
    for job, sql in (
        (messages.encoded_analytics_records, messages.ENCODED_ANALYTICS_RECORDS_SQL),
        (messages.encoded_cms_records, messages.ENCODED_CMS_RECORDS_SQL),
    ):
        assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(tables, sql), job.__name__)


def test_repeated_keys_last_value_wins_even_when_null(spark):
    values = [b'{"id":false,"id":null}', b'{"id":7,"fullName":"A B","id":null,"age":20}', b'{"fullName":"A","fullName":null}', b'{"age":1,"age":"2"}']
    rows = [(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)]
    got = {r.topic_offset: (r.problem, r.id, r.fullName, r.age) for r in codec.parse_messages(spark.createDataFrame(rows, MESSAGE), codec.ANALYTICS_CODEC).collect()}
    assert got == {0: (None, 0, None, 0), 1: (None, 0, "A B", 20), 2: (None, 0, None, 0), 3: (None, 0, None, 2)}
