"""Odd documents that every corpus operator must take."""

from __future__ import annotations

import pytest

from personflow.llm import support

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, doc string, digest int, size int"


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, and repeated rows.
    The last four columns bear names that operators use themselves."""
    long_text = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, "One short text.", "en", "a", 15, "x", "y", 1, 2),
        (2, None, "en", "a", None, None, None, None, None),
        (3, "", None, None, 0, "x", None, 1, None),
        (4, " \n\t ", "en", None, 4, None, "y", None, 2),
        (None, "One  short text.", None, "a", 16, "x", "y", 1, 2),
        (None, None, None, None, None, None, None, None, None),
        (5, long_text, "en", "b", len(long_text), "x", "y", 1, 2),
        (6, "One short\ntext.", "en", "b", 15, "x", "y", 1, 2),
        (7, "漢字とかな é \U0001f600 &amp;   end", "ja", "b", 30, "x", "y", 1, 2),
    ]
    return [*rows, rows[0], rows[0]]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, spark):
    """Run a test with small tables broadcast, and with all tables shuffled."""
    if request.param == "shuffle":
        monkeypatch.setattr(support, "BROADCAST_BYTES", -1)
        before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        yield request.param
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    else:
        yield request.param
