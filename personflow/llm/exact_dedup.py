"""Exact deduplication that stays even when one text fills much of a corpus.

A count of digests first tells which texts may have copies; texts whose
digest is unique are different from all others and go no further. The copies
are merged three times: inside each task, then per digest and salt, so that
no task meets all copies of a frequent text, and last over the few rows that
the salts have left. Every stage groups by the whole text beside its digest;
a digest never decides alone that two texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import SPACE, join_small, packed, saved, whole_text

# Parts into which the copies of one text are dealt before they are combined.
SALTS = 64


def comparable(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(whole_text(text), SPACE, "")


def _rows(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    text = F.col(f"`{text_col}`")
    return docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.length(whole_text(text)).alias("points"),
        comparable(text).alias("content"),
        *more,
    ).withColumn("digest", F.sha2("content", 256))


def _repeated_digests(rows: DataFrame, salts: int) -> DataFrame:
    salt = F.pmod(F.xxhash64("id", "points"), F.lit(salts))
    parts = rows.groupBy("digest", salt.alias("salt")).agg(F.count("*").alias("members"))
    counts = parts.groupBy("digest").agg(F.sum("members").alias("members"))
    return saved(counts.where("members > 1").select(F.col("digest").alias("repeated")), "repeated-digests")


def _merged(rows: DataFrame, carried: str, salts: int) -> DataFrame:
    """One row per different text: its digest, the number of copies, and the
    ``carried`` column of the copy that stays."""
    order = F.struct((-F.col("points")).alias("minus_points"), "id")
    salt = F.pmod(F.xxhash64("id", "points"), F.lit(salts))

    def best(rank: Column | str) -> list[Column]:
        return [F.min(rank).alias("rank"), F.min_by(carried, rank).alias(carried)]

    salted = rows.groupBy("digest", "content", salt.alias("salt")).agg(F.count("*").alias("members"), *best(order))
    merged = salted.groupBy("digest", "content").agg(F.sum("members").alias("members"), *best("rank"))
    two_texts = F.raise_error(F.lit("different texts share one SHA-256 digest"))
    return merged.groupBy("digest").agg(
        F.when(F.count("*") == 1, F.max("members")).otherwise(two_texts).alias("members"), *best("rank")
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """For every row its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they match after all ASCII white space is deleted.
    Of equal texts the one with the most characters stays, then the smallest
    id. A null text counts as empty and all empty texts are equal; a null id
    counts as the smallest; rows that repeat an id and text are all marked
    like the first. An empty table gives an empty result."""
    rows = _rows(docs, id_col, text_col)
    marks = saved(rows.select("id", "points", "digest"), "text-digests")
    copies = join_small(rows, _repeated_digests(marks, salts), F.col("digest") == F.col("repeated"))
    groups = saved(_merged(copies, "id", salts).select("digest", "members", "rank"), "text-groups")
    groups = groups.select(F.col("digest").alias("of_digest"), "members", "rank")
    alone = F.col("of_digest").isNull()
    first = F.col("id").eqNullSafe(F.col("rank.id")) & (F.col("points") == -F.col("rank.minus_points"))
    return join_small(marks, groups, F.col("digest") == F.col("of_digest"), "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("rank.id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        (alone | first).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """The rows of ``docs`` that stay, one per different text, with their own
    columns. Null and empty texts, ties and null ids are treated as in
    ``exact_groups``; of fully repeated rows one stays."""
    rows = _rows(docs, id_col, text_col, packed(docs).alias("doc"))
    repeated = _repeated_digests(_rows(docs, id_col, text_col).select("id", "points", "digest"), salts)
    has_copies = F.col("digest") == F.col("repeated")
    alone = join_small(rows, repeated, has_copies, "left_anti").select("doc")
    merged = _merged(join_small(rows, repeated, has_copies), "doc", salts).select("doc", "members").where("members > 0")
    return alone.unionByName(merged.select("doc")).select("doc.*")


# The same groups by plain SQL over the table ``documents``.
EXACT_GROUPS_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER w = 1 AS kept,
       sha256(content) AS text_sha256
FROM t WINDOW w AS (PARTITION BY content ORDER BY points DESC, doc_id)
"""
