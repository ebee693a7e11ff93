"""Generators: shapes and ranges, reproducibility whatever the partitioning,
rate-limited flows and the generate-then-import round trip."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from personflow.catalog import SAMPLE_AS_OF, synthetic
from personflow.operators.codec import ANALYTICS_CODEC, CMS_CODEC, decode_messages
from personflow.sources.rate import Rate, index_range, index_stream, indexes_produced
from personflow.sources.synthetic import NameDictionary, generate_analytics_persons, generate_cms_persons
from personflow.sources.topics import FileTopic, read_messages
from personflow.streaming.datagen import run_until_produced, start_analytics_flow
from tests.helpers import assert_same_rows, spark_rows

UUID4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")
N = 5000


@pytest.fixture(scope="module")
def words_df(spark, tables_small):
    return spark.read.parquet(f"{tables_small}/name_words.parquet")


@pytest.fixture(scope="module")
def words(words_df):
    return NameDictionary.from_table(words_df)


@pytest.fixture(scope="module")
def vocabulary(words_df):
    vocab = {}
    for r in words_df.collect():
        vocab.setdefault(r.kind, set()).add(r.word)
    return vocab


def test_cms_people_shape(spark, words, vocabulary):
    rows = generate_cms_persons(index_range(spark, N), words, seed=7, as_of=SAMPLE_AS_OF).collect()
    assert len(rows) == N
    assert len({r.id for r in rows}) == N
    low = dt.date(SAMPLE_AS_OF.year - 100, SAMPLE_AS_OF.month, SAMPLE_AS_OF.day)
    for r in rows:
        assert UUID4.fullmatch(r.id), r.id
        assert r.firstName in vocabulary["first"] and r.lastName in vocabulary["last"]
        assert low <= r.birthDay <= SAMPLE_AS_OF
    assert min(r.birthDay for r in rows) < dt.date(1935, 1, 1) and max(r.birthDay for r in rows) > dt.date(2020, 1, 1)


def _is_full_name(name, vocab):
    titles = [""] + [t + " " for t in vocab["title"]]
    suffixes = [""] + [" " + s for s in vocab["suffix"]]
    for t in titles:
        if not name.startswith(t):
            continue
        for s in suffixes:
            if not name.endswith(s):
                continue
            core = name[len(t) : len(name) - len(s)]
            for f in vocab["first"]:
                if core.startswith(f + " ") and core[len(f) + 1 :] in vocab["last"]:
                    return True
    return False


def test_analytics_people_shape(spark, words, vocabulary):
    rows = generate_analytics_persons(index_range(spark, 2000), words, seed=7).collect()
    assert len(rows) == 2000
    assert all(0 <= r.id < 10**9 and 0 <= r.age <= 99 for r in rows)
    assert len({len(str(r.id)) for r in rows}) >= 5
    assert all(r.fullName == r.fullName.strip(" ") and "  " not in r.fullName for r in rows)
    assert all(_is_full_name(r.fullName, vocabulary) for r in rows)
    first_tokens = Counter(r.fullName.split(" ")[0] in vocabulary["title"] for r in rows)
    assert first_tokens[True] > 50


@pytest.mark.parametrize("gen", ["cms", "analytics"])
def test_same_rows_whatever_the_partitioning(spark, words, gen):
    def make(parts, seed=11):
        idx = index_range(spark, 3000, num_partitions=parts)
        if gen == "cms":
            return spark_rows(generate_cms_persons(idx, words, seed=seed, as_of=SAMPLE_AS_OF))
        return spark_rows(generate_analytics_persons(idx, words, seed=seed))

    one = make(1)
    assert one == make(7)
    assert one != make(1, seed=12)


def test_rate_is_limited_and_indexes_exact(spark, scratch):
    rate = Rate.per_second(40)
    q = (
        index_stream(spark, rate).where(F.col("index") < 100)
        .writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp")
        .trigger(**rate.trigger).start()
    )
    run_until_produced([q], 100, timeout=120)
    batches = [p["numInputRows"] for p in q.recentProgress]
    assert max(batches) <= 40
    got = sorted(r["index"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == list(range(100))


def test_rate_sequence_job(spark, tables_small):
    got = sorted(r["index"] for r in synthetic.index_sequence(spark, tables_small).collect())
    n = spark.read.parquet(f"{tables_small}/name_words.parquet").count()
    assert got == list(range(n))


def test_rate_restart_neither_repeats_nor_skips(spark, scratch):
    rate = Rate.per_second(25)

    def start():
        return (
            index_stream(spark, rate).where(F.col("index") < 150)
            .writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp")
            .trigger(**rate.trigger).start()
        )

    q = start()
    run_until_produced([q], 50, timeout=120)
    q = start()
    run_until_produced([q], 150, timeout=120)
    got = sorted(r["index"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == list(range(150))


def test_flow_messages_decode_to_generated_rows(spark, words, scratch):
    topic = FileTopic(f"{scratch}/topic")
    q = start_analytics_flow(spark, topic, words, checkpoint=f"{scratch}/cp", seed=5, rows_per_second=200, n=500)
    run_until_produced([q], 500, timeout=120)
    decoded = decode_messages(read_messages(spark, topic, streaming=False), ANALYTICS_CODEC).select("id", "fullName", "age")
    expected = generate_analytics_persons(index_range(spark, 500), words, seed=5)
    assert_same_rows(spark_rows(decoded), spark_rows(expected), "flow")


def test_failing_flow_stops_the_other(spark, words, scratch):
    from pyspark.sql import functions as F

    from personflow.sources.rate import index_stream
    from personflow.sources.topics import write_topic

    good = start_analytics_flow(spark, FileTopic(f"{scratch}/good"), words, checkpoint=f"{scratch}/cp-good", seed=1, rows_per_second=50)
    failing = write_topic(
        index_stream(spark, Rate.per_second(50)).select(
            F.when(F.col("index") > 20, F.raise_error(F.lit("flow broke"))).otherwise(F.lit("x")).alias("value")
        ),
        FileTopic(f"{scratch}/bad"),
        checkpoint=f"{scratch}/cp-bad",
        trigger=Rate.per_second(50).trigger,
    )
    with pytest.raises(Exception, match="flow broke"):
        run_until_produced([good, failing], 10_000, timeout=120)
    assert not good.isActive and not failing.isActive


def test_rate_sequence_batch_and_stream(spark, scratch):
    from personflow.sources.rate import rate_sequence

    assert sorted(r["index"] for r in rate_sequence(spark, 50, num_partitions=3).collect()) == list(range(50))
    stream = rate_sequence(spark, 30, rows_per_second=20)
    assert stream.isStreaming
    q = stream.writeStream.format("parquet").option("path", f"{scratch}/o").option("checkpointLocation", f"{scratch}/c").trigger(**Rate.per_second(20).trigger).start()
    run_until_produced([q], 30, timeout=120)
    assert sorted(r["index"] for r in spark.read.parquet(f"{scratch}/o").collect()) == list(range(30))


def test_dictionary_numbering_is_dense_per_kind(words_df, words):
    rows = words.words.collect()
    by_kind = {}
    for r in rows:
        by_kind.setdefault(r.kind, []).append(r.pos)
    for kind, positions in by_kind.items():
        assert sorted(positions) == list(range(words.count(kind))), kind


def test_rate_sequence_job_matches_sql(spark, tables_small):
    from tests.helpers import duckdb_rows

    got = spark_rows(synthetic.index_sequence(spark, tables_small))
    assert_same_rows(got, duckdb_rows(tables_small, synthetic.INDEX_SEQUENCE_SQL), "rate sequence")


def test_dictionary_without_titles_or_suffixes_and_empty_runs(spark, words_df):
    core = NameDictionary.from_table(words_df.where("kind IN ('first', 'last')"))
    rows = generate_analytics_persons(index_range(spark, 300), core, seed=4).collect()
    assert len(rows) == 300
    firsts = {r.word for r in words_df.where("kind = 'first'").collect()}
    assert all(r.fullName.split(" ")[0] in firsts for r in rows)
    assert generate_cms_persons(index_range(spark, 0), core, seed=4, as_of=SAMPLE_AS_OF).count() == 0
