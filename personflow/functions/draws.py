"""Reproducible pseudo-random draws computed from a row index.

Every draw is a hash of (seed, purpose, index), so a row's values depend on
nothing but its index: retries, replays of a micro-batch and any number of
partitions give the same rows, unlike ``rand(seed)``, whose sequence follows
the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK_31 = (1 << 31) - 1
_MASK_60 = (1 << 60) - 1


def draw(seed: int, purpose: str, index: Column) -> Column:
    """A pseudo-random BIGINT (any sign) for this seed, purpose and index."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), index)


def uniform(seed: int, purpose: str, index: Column, size: Column | int) -> Column:
    """A pseudo-random integer in ``[0, size)``; null when size is 0."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.when(size > F.lit(0), F.pmod(draw(seed, purpose, index), size.cast("bigint")))


def chance(seed: int, purpose: str, index: Column, per_mille: int) -> Column:
    """True for about ``per_mille`` of every thousand indexes."""
    return uniform(seed, purpose, index, 1000) < F.lit(per_mille)


def with_permuted_62(df: DataFrame, seed: int, purpose: str, index_col: str, out_col: str, rounds: int = 4) -> DataFrame:
    """Add ``out_col``, a keyed bijection of ``index_col`` on ``[0, 2^62)``:
    a Feistel network over two 31-bit halves with hash round functions.
    Distinct indexes give distinct results, which still look random. Each
    round is its own projection so the plan stays linear in the rounds."""
    left, right = f"_{out_col}_l", f"_{out_col}_r"
    df = df.withColumn(left, F.shiftright(F.col(index_col), 31).bitwiseAND(F.lit(_MASK_31))).withColumn(
        right, F.col(index_col).bitwiseAND(F.lit(_MASK_31))
    )
    for r in range(rounds):
        mixed = F.col(left).bitwiseXOR(draw(seed, f"{purpose}/round{r}", F.col(right)).bitwiseAND(F.lit(_MASK_31)))
        df = df.withColumns({left: F.col(right), right: mixed})
    return df.withColumn(out_col, F.shiftleft(F.col(left), 31).bitwiseOR(F.col(right))).drop(left, right)


def _hex(value: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), width, "0")


def with_uuid4(df: DataFrame, seed: int, purpose: str, index_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, a version-4 UUID in lower-case 8-4-4-4-12 form.

    The first 64 bits come from a hash of the index; the last 62 from
    :func:`with_permuted_62`, so ids of distinct indexes never collide. The
    version digit is 4 and the variant digit one of 8, 9, a, b.
    """
    low_col, high_col, rest_col = f"_{out_col}_low", f"_{out_col}_high", f"_{out_col}_rest"
    df = with_permuted_62(df, seed, f"{purpose}/low", index_col, low_col)
    df = df.withColumns(
        {
            high_col: _hex(draw(seed, f"{purpose}/high", F.col(index_col)), 16),
            rest_col: _hex(F.col(low_col).bitwiseAND(F.lit(_MASK_60)), 15),
        }
    )
    high, rest = F.col(high_col), F.col(rest_col)
    variant = F.substring(F.lit("89ab"), F.shiftright(F.col(low_col), 60).cast("int") + F.lit(1), 1)
    uuid = F.concat_ws(
        "-",
        F.substring(high, 1, 8),
        F.substring(high, 9, 4),
        F.concat(F.lit("4"), F.substring(high, 14, 3)),
        F.concat(variant, F.substring(rest, 1, 3)),
        F.substring(rest, 4, 12),
    )
    return df.withColumn(out_col, uuid).drop(low_col, high_col, rest_col)
