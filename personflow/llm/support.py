"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personflow.sources.workspace import new_run_folder

# Words are maximal runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# A table is sent to every executor only when its measured size is below this.
BROADCAST_BYTES = 8 << 20


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read
    it back: later steps start from files that outlive lost executors.

    A local session without such a folder gets a temporary one."""
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir() and not context.getConf().get("spark.checkpoint.dir", None):
        if context.master.startswith("local") and "cluster" not in context.master:
            context.setCheckpointDir(tempfile.mkdtemp(prefix="personflow-"))
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_small(df: DataFrame, small: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join with a stored table that is usually small. It is broadcast when
    its rows measure under ``BROADCAST_BYTES``; otherwise Spark shuffles both
    sides and splits hot keys."""
    width = F.octet_length(F.to_json(F.struct("*"))) + 16 * len(small.columns)
    size = small.agg(F.sum(width.cast("long"))).first()[0] or 0
    return df.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, on, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    the body, or a function inside it, refers to it."""
    return F.transform(F.array(value), body)[0]


def whole_text(column: str | Column) -> Column:
    """The text, or the empty string for null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_list(text: Column) -> Column:
    """The words of a text in order; an empty array when it has none."""
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def packed(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so that an operator's own columns
    cannot clash with the caller's."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns])


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
