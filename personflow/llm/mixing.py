"""Mixing the sources of a corpus to target weights, by repeating documents.

Words are summed per source, each source gets a repetition rate, and every
document appears floor(rate) times, plus once more with a probability equal
to the remaining fraction, decided by a seeded hash of the document. A few long
documents can take a source far from its target, so each source uses the one of
several seeds that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personflow.llm.support import WORD, join_small, packed, saved, whole_text

MAX_REPEATS = 3
SEED = 42
SEEDS = 32


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: the total of all ``source_size``
    shared by ``weight``, no source above ``max_repeats`` times its size, the
    excess shared among the others by weight.

    ``sizes`` has one short row per source. Taken in the order in which they
    reach their ceiling, sources stop at it until the share of those left no
    longer exceeds the next ceiling."""
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ceiling = F.col("source_size") * F.lit(float(max_repeats))
    steps = (
        sizes.withColumn("ceiling", ceiling)
        .withColumn("fills_at", F.col("ceiling") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum("weight").over(after),
        )
        .withColumn("full", F.col("fills_at") <= F.col("level"))
    )
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("ceiling"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return steps.withColumn(
        "target", F.when(F.col("full"), F.col("ceiling")).otherwise(F.col("weight") * left / open_weight)
    ).select("source", "source_size", "target")


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=cyclic_weights,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with its size in words, source_size,
    target and number of ``copies``.

    ``weights`` adds a positive ``weight`` to a table of sources. A null
    source is a source of its own; null and empty texts have size 0; a source
    without words has target 0 and gives no copies. Repeated rows draw alike
    and reruns give the same copies. An empty table gives an empty result."""
    text = whole_text(F.col(f"`{text_col}`"))
    source = F.col(f"`{source_col}`").alias("from_source")
    size = F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")
    code = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text).alias("code")
    short = saved(docs.select(source, size, code), "document-sizes")
    sizes = short.groupBy(F.col("from_source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(weights(sizes), max_repeats), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same_source = F.col("from_source").eqNullSafe(F.col("source"))

    def once_more(number: Column) -> Column:
        return _unit_hash(F.col("code"), number) < rate - F.floor(rate)

    extra = [F.sum(F.when(once_more(F.lit(i)), F.col("size")).otherwise(0)) for i in range(SEEDS)]
    drawn = join_small(short, targets, same_source).groupBy("source", "source_size", "target").agg(F.array(*extra).alias("extra"))
    missed = F.transform("extra", lambda words, i: F.struct(F.abs(F.floor(rate) * F.col("source_size") + words - F.col("target")).alias("off"), i.alias("i")))
    best = F.array_min(missed)["i"].alias("best_seed")
    seeds = saved(drawn.select("source", "source_size", "target", best), "source-seeds")
    rows = docs.select(packed(docs).alias("doc"), source, size, code)
    copies = F.floor(rate) + once_more(F.col("best_seed")).cast("long")
    return join_small(rows, seeds, same_source).select("doc", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``plan_mix`` says,
    with its own columns. Options and odd rows are those of ``plan_mix``."""
    plan = plan_mix(docs, **options)
    return plan.select("doc", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select("doc.*")


def _unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))
