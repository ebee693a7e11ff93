"""Splitting and checking full names.

Only the ASCII space (U+0020) separates name parts. Tabs, newlines and
no-break spaces are ordinary characters. Trailing spaces are ignored, a
leading space yields an empty first name, and a doubled space leaves a
leading space in the last name. Titles and suffixes get no special treatment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "

# Reasons a name fails the strict two-part rule.
NAME_NULL = "null"
NAME_BLANK = "blank"
NAME_ONE_PART = "one_part"


def _trimmed(full_name: Column) -> Column:
    # rtrim removes U+0020 only, leaving a trailing tab or newline in place.
    return F.rtrim(full_name)


def is_convertible_name(full_name: Column) -> Column:
    """True when a name can be split at all: not null and not made only of
    spaces. The empty string and one-token names are convertible."""
    return full_name.isNotNull() & ((full_name == F.lit("")) | (_trimmed(full_name) != F.lit("")))


def first_name(full_name: Column) -> Column:
    """Text up to the first space of the trimmed name, or all of it.
    Null when the name is not convertible."""
    return F.when(is_convertible_name(full_name), F.substring_index(_trimmed(full_name), SPACE, 1))


def last_name(full_name: Column) -> Column:
    """Everything after the first space of the trimmed name, or the empty
    string. Null when the name is not convertible."""
    t = _trimmed(full_name)
    rest = F.substr(t, F.length(F.substring_index(t, SPACE, 1)) + F.lit(2))
    return F.when(is_convertible_name(full_name), rest)


def name_problem(full_name: Column) -> Column:
    """Why a name fails the strict rule of at least two space-separated
    parts: 'null', 'blank' (empty once trailing spaces go) or 'one_part'
    (no space inside the trimmed name). Null when the name passes."""
    t = _trimmed(full_name)
    return (
        F.when(full_name.isNull(), F.lit(NAME_NULL))
        .when(t == F.lit(""), F.lit(NAME_BLANK))
        .when(F.instr(t, SPACE) == F.lit(0), F.lit(NAME_ONE_PART))
    )
