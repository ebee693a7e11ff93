"""Synthetic people for both feeds, computed from row indexes.

Names come from a dictionary table (``word_id``, ``kind``, ``word``) with
kinds 'first', 'last', 'title' and 'suffix'. Words are numbered within their
kind and looked up by equi-join on (kind, position): a broadcast hash join
when the dictionary is within :data:`BROADCAST_WORDS_LIMIT`, otherwise an
ordinary shuffle join. Either way the generated side is never shuffled for
the broadcast case, and positions are uniform, so no key is hot.

Every value is a function of (seed, index) and the dictionary, so the same
parameters give the same rows whatever the partitioning, in batch
(``index_range``) and in streams (``index_stream``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personflow.functions import as_date_column, utc_date
from personflow.functions.draws import chance, uniform, with_uuid4

KIND_FIRST = "first"
KIND_LAST = "last"
KIND_TITLE = "title"
KIND_SUFFIX = "suffix"

# Broadcast the numbered dictionary only up to this many words.
BROADCAST_WORDS_LIMIT = 1_000_000
# Words of one kind are numbered by one sorted window task; a name
# dictionary is a small lookup table, and larger inputs are refused.
MAX_WORDS_PER_KIND = 20_000_000

# Share of analytics names with a title and with a suffix, per thousand.
TITLE_PER_MILLE = 100
SUFFIX_PER_MILLE = 50

# Largest analytics id, exclusive, and the age range 0..99.
ANALYTICS_ID_DIGITS = 9
AGE_LIMIT = 100
YEARS_BACK = 100


@dataclass(frozen=True)
class NameDictionary:
    """Words numbered 0..k-1 within each kind, with the count per kind."""

    words: DataFrame
    counts: dict[str, int]

    @classmethod
    def from_table(cls, words: DataFrame) -> NameDictionary:
        # One small aggregate row per kind reaches the Spark driver.
        counts = {r["kind"]: int(r["n"]) for r in words.groupBy("kind").agg(F.count("*").alias("n")).collect()}
        too_big = {k: n for k, n in counts.items() if n > MAX_WORDS_PER_KIND}
        if too_big:
            raise ValueError(f"name dictionary too large to number per kind: {too_big}")
        numbered = words.select(
            "kind",
            "word",
            (F.row_number().over(Window.partitionBy("kind").orderBy("word_id")) - F.lit(1)).cast("bigint").alias("pos"),
        )
        if sum(counts.values()) <= BROADCAST_WORDS_LIMIT:
            numbered = F.broadcast(numbered)
        return cls(numbered, counts)

    def count(self, kind: str) -> int:
        return self.counts.get(kind, 0)

    def lookup(self, df: DataFrame, kind: str, pos_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``, the word of ``kind`` at position ``pos_col``
        (null when the position is null)."""
        words = self.words.where(F.col("kind") == F.lit(kind)).select(
            F.col("pos").alias(pos_col), F.col("word").alias(out_col)
        )
        if self.count(kind) <= BROADCAST_WORDS_LIMIT:
            words = F.broadcast(words)
        return df.join(words, on=pos_col, how="left").drop(pos_col)


def _birthday(seed: int, index: Column, as_of: Column) -> Column:
    # An instant between midnight UTC of as_of minus 100 years and the end
    # of as_of, taken as its UTC calendar date.
    start = F.add_months(as_of, -12 * YEARS_BACK)
    start_s = F.unix_date(start).cast("bigint") * F.lit(86_400)
    span_s = (F.datediff(as_of, start).cast("bigint") + F.lit(1)) * F.lit(86_400)
    instant = F.timestamp_seconds(start_s + F.pmod(F.xxhash64(F.lit(seed), F.lit("cms/birth"), index), span_s))
    return utc_date(instant)


def generate_cms_persons(
    indexes: DataFrame,
    words: NameDictionary,
    *,
    seed: int,
    as_of: Column | dt.date | str | None = None,
    index_col: str = "index",
) -> DataFrame:
    """One CMS person per index: a version-4 UUID (distinct per index), a
    first and a last name from the dictionary and a birthday from ``as_of``
    minus 100 years to ``as_of``. Works on batch and streaming indexes."""
    idx = F.col(index_col)
    as_of_col = as_date_column(as_of)
    base = with_uuid4(indexes.select(idx.alias("_index")), seed, "cms/id", "_index", "id")
    idx = F.col("_index")
    base = base.select(
        "id",
        uniform(seed, "cms/first", idx, words.count(KIND_FIRST)).alias("_first_pos"),
        uniform(seed, "cms/last", idx, words.count(KIND_LAST)).alias("_last_pos"),
        _birthday(seed, idx, as_of_col).alias("birthDay"),
    )
    named = words.lookup(base, KIND_FIRST, "_first_pos", "firstName")
    named = words.lookup(named, KIND_LAST, "_last_pos", "lastName")
    return named.select("id", "firstName", "lastName", "birthDay")


def generate_analytics_persons(
    indexes: DataFrame,
    words: NameDictionary,
    *,
    seed: int,
    index_col: str = "index",
) -> DataFrame:
    """One analytics person per index: a non-negative id below 10^9 of
    varying length, a full name of an optional title, a first name, a last
    name and an optional suffix joined by single spaces, and an age 0..99."""
    idx = F.col(index_col)
    digits = uniform(seed, "analytics/id-digits", idx, ANALYTICS_ID_DIGITS) + F.lit(1)
    id_limit = F.pow(F.lit(10), digits).cast("bigint")
    base = indexes.select(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("analytics/id"), idx), id_limit).alias("id"),
        F.when(chance(seed, "analytics/has-title", idx, TITLE_PER_MILLE), uniform(seed, "analytics/title", idx, words.count(KIND_TITLE))).alias("_title_pos"),
        uniform(seed, "analytics/first", idx, words.count(KIND_FIRST)).alias("_first_pos"),
        uniform(seed, "analytics/last", idx, words.count(KIND_LAST)).alias("_last_pos"),
        F.when(chance(seed, "analytics/has-suffix", idx, SUFFIX_PER_MILLE), uniform(seed, "analytics/suffix", idx, words.count(KIND_SUFFIX))).alias("_suffix_pos"),
        uniform(seed, "analytics/age", idx, AGE_LIMIT).cast("int").alias("age"),
    )
    named = base
    for kind, pos, out in (
        (KIND_TITLE, "_title_pos", "_title"),
        (KIND_FIRST, "_first_pos", "_first"),
        (KIND_LAST, "_last_pos", "_last"),
        (KIND_SUFFIX, "_suffix_pos", "_suffix"),
    ):
        named = words.lookup(named, kind, pos, out)
    full = F.concat_ws(" ", "_title", "_first", "_last", "_suffix")
    return named.select("id", full.alias("fullName"), "age")
