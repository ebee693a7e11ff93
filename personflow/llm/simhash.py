"""Near-duplicate detection by SimHash fingerprints.

A fingerprint has 64 bits; texts are linked when theirs differ in at most
``max_bits`` bits. To find the links without comparing all pairs, a
fingerprint is cut into so few segments that two linked ones must agree in a
segment up to at most one bit. Each segment is indexed whole and once per bit
with that bit deleted; rows that meet under a key are verified.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personflow.llm.components import connected_components
from personflow.llm.support import packed, saved, whole_text

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, a repeated one counting each time.

    Words are split at ASCII white space and A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.udf("long")
    def of_text(text):
        value = text_fingerprint(text, shingle_words)
        return value - (1 << BITS) if value >> (BITS - 1) else value

    return of_text(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: so many that of ``max_bits``
    differing bits at most one falls into some segment."""
    count = max_bits // 2 + 1
    edges = [round(BITS * k / count) for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _bits(value: int) -> Column:
    """A 64-bit pattern as a literal of Spark's signed type."""
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints at most ``max_bits``
    apart. ``prints`` has one row per different ``fp``; a pair that agrees in
    several segments appears once for each."""
    fp = F.col("fp")
    left, right = [], []
    for start, width in _segments(max_bits):
        segment = ((1 << width) - 1) << start
        whole = F.struct(F.lit(-1 - start).alias("slot"), fp.bitwiseAND(_bits(segment)).alias("rest"))
        left.append(whole)
        right.append(whole)
        for bit in range(start, start + width):
            # Fingerprints that differ in this bit meet across the two sides.
            variant = F.struct(F.lit(bit).alias("slot"), fp.bitwiseAND(_bits(segment & ~(1 << bit))).alias("rest"))
            is_set = fp.bitwiseAND(_bits(1 << bit)) != 0
            left.append(F.when(~is_set, variant))
            right.append(F.when(is_set, variant))

    def index(variants: list[Column], name: str) -> DataFrame:
        keys = prints.select(fp.alias(name), F.explode(F.array_compact(F.array(*variants))).alias("key"))
        return keys.select(name, "key.slot", "key.rest")

    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (
        (F.col("l.slot") >= 0) | (F.col("a") < F.col("b"))
    )
    same_key = (F.col("l.slot") == F.col("r.slot")) & (F.col("l.rest") == F.col("r.rest"))
    return index(left, "a").alias("l").join(index(right, "b").alias("r").hint("merge"), same_key & near).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """For every row its id, fingerprint as 16 hexadecimal digits, and
    component_id: the smallest id that a chain of links reaches.

    Null and empty texts have fingerprint 0, which links like any other. A
    null id takes part in its group without naming it; a group of null ids
    only has a null component_id. An empty table gives an empty result."""
    rows = saved(
        docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint(whole_text(F.col(f"`{text_col}`")), shingle_words).alias("fp")),
        "fingerprints",
    )
    prints = rows.groupBy("fp").agg(F.min("id").alias("least_id"))
    components = connected_components(close_pairs(prints.select("fp"), max_bits).toDF("u", "v"))
    # All these tables grow with the corpus, so none is gathered on the driver to be broadcast.
    grouped = prints.join(components.hint("merge"), prints["fp"] == components["node"], "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component")
    )
    named = saved(grouped, "fingerprint-groups")
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return (
        rows.join(named.select("fp", "component").join(names.hint("merge"), "component").hint("merge"), "fp")
        .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates, with its own
    columns: the row whose id names the group. Rows that repeat that id are
    reduced to one. Rows without an id cannot be told apart and all stay."""
    identified = F.col(f"`{id_col}`").isNotNull()
    groups = near_duplicate_groups(docs.where(identified), id_col, text_col, **options)
    names = groups.select(F.col("component_id").alias("kept_id")).distinct()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), packed(docs).alias("doc"))
    named = rows.join(names.hint("merge"), F.col("id") == F.col("kept_id")).groupBy("id").agg(F.first("doc").alias("doc"))
    return named.select("doc.*").unionByName(docs.where(~identified))
