"""Identifier conversions."""

from __future__ import annotations

from pyspark.sql import Column


def id_text(numeric_id: Column) -> Column:
    """Decimal text of a 64-bit id: digits, a leading minus for negatives, no
    grouping, exponent or leading zeros. Exact for every BIGINT."""
    return numeric_id.cast("string")
