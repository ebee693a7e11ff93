"""Expressions for strict JSON messages.

A message is valid only as exactly one JSON object whose values are scalars
(strings, numbers, true, false, null). Spark's JSON reader is more lenient
than that: it ignores text after the first value and cannot say whether a
string field was sent as a string or as an object. So the checks combine:

* a regular expression for the compact flat object with the record's key
  names spelled out, a regular language because valid values never nest;
  it accepts the common case in one pass and rejects trailing text;
* for messages that pattern accepts, ``json_tuple`` takes every field's
  text in one pass (escapes resolved, the last of repeated keys wins);
  their JSON types do not matter any more, since all values are scalars;
* for the few messages it rejects, ``from_json`` over the message with its
  strings and numbers marked, which keeps each value's JSON type and text,
  ``json_object_keys`` to tell unknown keys from other faults, and two parses
  of the message inside an array and an object, which only one object with
  nothing after it passes, however deep its values nest.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON grammar pieces (RFC 8259) as Java regular expressions. Possessive
# quantifiers keep matching linear and free of deep backtracking on long names.
_WS = r"[ \t\n\r]*+"
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = rf"(?:{_STRING}|{_NUMBER}|true|false|null)"
_COMPACT_STRING = r'"[^"\\\x00-\x1f]*+"'
_COMPACT_SCALAR = rf"(?:{_COMPACT_STRING}|{_NUMBER}|true|false|null)"
# Values a text field may hold on the fast path: numbers only as plain
# integers, whose text every parser writes back unchanged.
_COMPACT_TEXT_SCALAR = rf"(?:{_COMPACT_STRING}|0|-?+[1-9][0-9]*+|true|false|null)"

NULL_LITERAL_PATTERN = rf"\A{_WS}null{_WS}\z"
DATE_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A string field holding a decimal number: optional sign, digits, optional
# fraction and exponent.
DECIMAL_TEXT_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
INTEGER_TEXT_PATTERN = r"\A-?[0-9]{1,18}\z"

# Enough integer digits for any BIGINT, and 18 fraction digits to truncate.
WIDE_DECIMAL = "decimal(38,18)"

JSON_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# A string, and a number behind anything but numbers since the last match.
_ANY_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?+[0-9][0-9.eE+-]*+)'


def is_single_object(text: Column) -> Column:
    """Whether a message is exactly one JSON object, with values of any depth
    and only white space around it.

    The parser ignores what follows the first value. Inside an array the rest
    can only be white space or begin with ``]``, inside an object only white
    space or begin with ``}``; so whatever passes both has no rest."""
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_PARSE_OPTIONS)
    in_object = F.from_json(
        F.concat(F.lit('{"m":'), text, F.lit("}")), "m string, _corrupt_record string", JSON_PARSE_OPTIONS
    )
    one = (F.size(in_array) == F.lit(1)) & in_object["_corrupt_record"].isNull()
    return F.coalesce(one & text.rlike(rf"\A{_WS}\{{"), F.lit(False))


def marked_values(text: Column) -> Column:
    """A message with every string, keys too, behind an ``s``, and every
    number as a string behind an ``n``: read as text, values then show what
    they were sent as, and numbers keep their digits."""
    return F.regexp_replace(F.regexp_replace(text, _ANY_STRING, '"s$1"'), _NEXT_NUMBER, '$1"n$2"')


def marked_key(key: str) -> str:
    return f"s{key}"


def is_nested(marked: Column) -> Column:
    """For a value of a marked message: an object or array."""
    return F.coalesce(marked.startswith("{") | marked.startswith("["), F.lit(False))


def sent_text(marked: Column) -> Column:
    """The text of a string, number or boolean of a marked message."""
    return F.when(marked.rlike("^[sn]"), F.substring(marked, 2, 2**31 - 1)).otherwise(marked)


def compact_object_pattern(keys: Sequence[str], text_keys: Sequence[str] = ()) -> str:
    """Pattern for the common compact form: one object with only ``keys``,
    scalar values, no white space and no escapes in strings; the values of
    ``text_keys`` hold no fractional or exponent numbers. About twice as
    fast to match as a pattern allowing white space and escapes; anything
    it rejects is still checked in full by the slower path."""

    def alternatives(names: Sequence[str]) -> str:
        return '"(?:' + "|".join(re.escape(k) for k in names) + ')"'

    other = [k for k in keys if k not in text_keys]
    members = []
    if other:
        members.append(rf"{alternatives(other)}:{_COMPACT_SCALAR}")
    if text_keys:
        members.append(rf"{alternatives(text_keys)}:{_COMPACT_TEXT_SCALAR}")
    member = "(?:" + "|".join(members) + ")"
    return rf"\A\{{(?:{member}(?:,{member})*+)?+\}}\z"


def compact_keys_unique(text: Column, keys: Sequence[str]) -> Column:
    """For a message in the compact form: no key appears twice. There a
    string holds no quote, so ``":`` occurs once per member and ``"key":``
    only where that key is written; counting both is enough."""
    members = (F.length(text) - F.length(F.replace(text, F.lit('":'), F.lit("")))) / F.lit(2)
    present = sum((F.instr(text, f'"{k}":') > F.lit(0)).cast("int") for k in keys)
    return members == present


def integer_from_text(text: Column, target: str) -> Column:
    """An integer field from its text (a scalar already known to be one):
    null or "" give 0, a decimal number its value truncated toward zero;
    null when the text is anything else or does not fit ``target``."""
    zero = F.lit(0).cast(target)
    # Plain integers, the common case, take the cheap integer cast; other
    # decimal numbers go through an exact wide decimal and truncate.
    return (
        F.when(text.isNull() | (text == F.lit("")), zero)
        .when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast(target))
        .when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast(WIDE_DECIMAL).try_cast(target))
    )


def date_from_text(text: Column) -> Column:
    """A date field from its text: a ``yyyy-MM-dd`` real calendar date."""
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
