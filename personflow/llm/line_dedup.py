"""Removing passages that repeat across a corpus, by windows of lines.

Every three consecutive lines of a document form a window, and so do one or
two lines that hold over 50 words; windows overlap. The first place of each
window in the corpus stays; at all later places the lines that the window
covers are removed, overlapping ones as one stretch. A single short line, such
as a heading, is not enough to be removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import SPACE, join_small, let, packed, saved, whole_text

WINDOW_LINES = 3
# Fewer lines form a window when they hold more words than this.
PASSAGE_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _windows(text: Column, size: int) -> Column:
    """A 128-bit hash of every window, with the numbers of its first and last
    line. White space around and inside lines does not count, and lines
    without a word are passed over."""

    def of_lines(lines: Column) -> Column:
        def of_size(n: int) -> Column:
            def window(i: Column) -> Column:
                part = F.slice(lines, i, n)
                texts = F.transform(part, lambda x: x["line"])
                return F.struct(
                    F.xxhash64(texts).alias("h1"),
                    F.xxhash64(F.lit(n), F.reverse(texts)).alias("h2"),
                    part[0]["at"].alias("first"),
                    part[n - 1]["at"].alias("last"),
                )

            def is_passage(i: Column) -> Column:
                return sum((F.get(lines, i - 1 + k)["words"] for k in range(n)), F.lit(0)) > PASSAGE_WORDS

            starts = F.sequence(F.lit(1), F.size(lines) - (n - 1))
            windows = F.transform(starts if n == size else F.filter(starts, is_passage), window)
            return F.when(F.size(lines) < n, none).otherwise(windows)

        none = F.array().cast("array<struct<h1:bigint,h2:bigint,first:int,last:int>>")
        return F.concat(*[of_size(n) for n in range(1, size + 1)])

    def counted(line: Column, i: Column) -> Column:
        words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
        return F.struct(line.alias("line"), i.alias("at"), words.alias("words"))

    squeezed = F.transform(_lines(text), lambda x: F.trim(F.regexp_replace(x, SPACE, " ")))
    return let(F.filter(F.transform(squeezed, counted), lambda x: x["line"] != ""), of_lines)


def _stretches(spans: Column) -> Column:
    """The same lines as stretches that neither overlap nor touch."""

    def of_lines(lines: Column) -> Column:
        def edges(step: int) -> Column:
            return F.filter(lines, lambda x, i: F.coalesce(F.get(lines, i + step) != x + step, F.lit(True)))

        return F.zip_with(edges(-1), edges(1), lambda a, b: F.struct(a.alias("first"), b.alias("last")))

    return let(F.array_sort(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))), of_lines)


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, size: int = WINDOW_LINES) -> DataFrame:
    """For every document with later places of windows: its ``id`` and the
    ``spans`` of line numbers, from 0, that those places cover together."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.inline(_windows(whole_text(F.col(f"`{text_col}`")), size)))
    windows = saved(rows, "line-windows")
    # One row per window and part of the corpus first, so that a window found
    # everywhere does not meet in one task.
    place = F.min(F.struct("id", "first"))
    parts = windows.groupBy("h1", "h2", F.pmod(F.xxhash64("id"), F.lit(64)).alias("salt")).agg(
        F.count("*").alias("n"), place.alias("place")
    )
    repeated = parts.groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.min("place").alias("place")).where("n > 1")
    repeated = saved(repeated.select(F.col("h1").alias("r1"), F.col("h2").alias("r2"), "place"), "repeated-windows")
    later = join_small(windows, repeated, (F.col("h1") == F.col("r1")) & (F.col("h2") == F.col("r2"))).where(
        ~(F.col("id").eqNullSafe(F.col("place.id")) & (F.col("first") == F.col("place.first")))
    )
    return later.groupBy("id").agg(_stretches(F.collect_set(F.struct("first", "last"))).alias("spans"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_LINES
) -> DataFrame:
    """``docs`` without the lines that repeat an earlier window, and with
    n_lines and n_removed, which replace columns of these names.

    Earlier means a smaller id, then an earlier line; a null id comes first.
    Null texts stay null, texts of fewer than three lines and at most 50 words
    stay as they are, and rows that repeat an id are treated as one document. Lines
    without words go only between removed ones. An empty table gives an empty
    result."""
    spans = saved(repeated_lines(docs, id_col, text_col, size), "covered-lines").withColumnRenamed("id", "of_id")
    text = F.col(f"`{text_col}`")
    rows = docs.select(packed(docs).alias("doc"), F.col(f"`{id_col}`").alias("id"), text.alias("body"))
    found = join_small(rows, spans, F.col("id").eqNullSafe(F.col("of_id")), "left")

    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))

    def uncovered(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return F.transform(kept, lambda i: lines[i])

    left = F.when(F.col("spans").isNull(), _lines(F.col("body"))).otherwise(let(_lines(F.col("body")), uncovered))
    total = F.coalesce(F.size(_lines(F.col("body"))), F.lit(0))
    result = found.select(
        "doc", left.alias("left"), F.when(F.col("body").isNull(), 0).otherwise(total).cast("long").alias("n_lines")
    )
    own = [
        F.array_join("left", "\n").alias(name) if name == text_col else F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("n_lines", "n_removed")
    ]
    kept = F.when(F.col("left").isNull(), 0).otherwise(F.size("left"))
    return result.select(*own, "n_lines", (F.col("n_lines") - kept).alias("n_removed"))
