"""Row indexes that drive the generators, bounded or at a limited rate."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


_OFFSET = re.compile(r"""["']?offset["']?\s*:\s*(\d+)""")


def index_range(spark: SparkSession, n: int, *, num_partitions: int | None = None) -> DataFrame:
    """Indexes 0 to n-1 as a distributed ``index`` column, each exactly once."""
    return spark.range(0, n, 1, num_partitions).select(F.col("id").alias("index"))


@dataclass(frozen=True)
class Rate:
    """``rows_per_batch`` new indexes every ``interval_s`` seconds."""

    rows_per_batch: int
    interval_s: int

    @classmethod
    def per_second(cls, rows_per_second: float) -> Rate:
        if rows_per_second <= 0:
            raise ValueError("rows_per_second must be positive")
        interval = max(1, math.ceil(1 / rows_per_second))
        return cls(max(1, math.floor(rows_per_second * interval)), interval)

    @property
    def trigger(self) -> dict[str, str]:
        return {"processingTime": f"{self.interval_s} seconds"}


def index_stream(spark: SparkSession, rate: Rate, *, num_partitions: int | None = None) -> DataFrame:
    """An unbounded stream of indexes 0, 1, 2, ... at most ``rate`` per
    trigger interval; run it with ``rate.trigger``.

    Built on Spark's ``rate-micro-batch`` source, whose offsets count rows,
    so a restart from the checkpoint neither repeats nor skips an index and
    a slow batch is not followed by a burst.
    """
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rate.rows_per_batch))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    return reader.load().select(F.col("value").alias("index"))


def indexes_produced(query: StreamingQuery) -> int:
    """How many indexes the query's rate source has produced, from its
    latest progress (0 before the first batch)."""
    progress = query.lastProgress
    if not progress:
        return 0
    for source in progress["sources"]:
        if not str(source["description"]).startswith("RatePerMicroBatch"):
            continue
        end = source["endOffset"]
        if isinstance(end, dict):
            return int(end.get("offset", 0))
        found = _OFFSET.search(str(end or ""))
        return int(found.group(1)) if found else 0
    return 0


def rate_sequence(
    spark: SparkSession,
    n: int | None = None,
    *,
    rows_per_second: float | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Row indexes that drive the generators.

    Without ``rows_per_second``: the bounded batch of indexes 0..n-1. With
    it: a stream of indexes at that rate (run it with
    ``Rate.per_second(rows_per_second).trigger``), limited to indexes below
    ``n`` when n is given, unbounded otherwise.
    """
    if rows_per_second is None:
        if n is None:
            raise ValueError("a batch sequence needs n")
        return index_range(spark, n, num_partitions=num_partitions)
    indexes = index_stream(spark, Rate.per_second(rows_per_second), num_partitions=num_partitions)
    return indexes if n is None else indexes.where(F.col("index") < F.lit(n))
