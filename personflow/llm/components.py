"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import saved


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``least``, the smallest node next to u or u itself."""
    least = links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    # Both sides grow with the graph; a broadcast would gather one on the driver in every round.
    return links.join(least.hint("merge"), "u")


def _both_ways(u: str, v: str) -> Column:
    """A link as two rows, one from each of its ends."""
    return F.inline(F.array(F.struct(F.col(u).alias("u"), F.col(v).alias("v")), F.struct(F.col(v).alias("u"), F.col(u).alias("v"))))


def connected_components(links: DataFrame) -> DataFrame:
    """For every linked node the smallest node reachable from it: columns
    ``node`` and ``component``. ``links`` has integer columns ``u`` and ``v``.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller neighbours. Links only
    ever get replaced by as many or fewer, and the number of rounds grows
    with the logarithm of the graph, not with its diameter. An empty table,
    or one with links from nodes to themselves only, gives no rows."""
    tidy = F.col("u") > F.col("v")
    links = saved(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(tidy).distinct(), "links"
    )
    before = None
    while True:
        large = _with_least(links.select(_both_ways("u", "v"))).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = F.inline(F.array(*[F.struct(F.col(end).alias("u"), F.col("least").alias("v")) for end in "uv"]))
        links = saved(_with_least(large).select(small).where(tidy).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
