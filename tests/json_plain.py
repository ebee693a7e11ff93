"""A plain-Python decoder of person messages, written independently of the
Spark one so the tests can compare the two message by message."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

INT_RANGES = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}
DECIMAL_TEXT = re.compile(r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

CMS_FIELDS = {"id": "string", "firstName": "string", "lastName": "string", "birthDay": "date"}
ANALYTICS_FIELDS = {"id": "bigint", "fullName": "string", "age": "int"}
PERSON_FIELDS = {"id": "string", "firstName": "string", "lastName": "string", "age": "int"}


class _Obj(list):
    pass


class Num:
    """A JSON number with the text it was sent as."""

    def __init__(self, text: str):
        self.text = text
        self.value = Decimal(text)


class Bad(Exception):
    pass


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _integer(value, kind):
    if value is None or value == "":
        return 0
    if isinstance(value, bool) or isinstance(value, (_Obj, list)):
        raise Bad
    if isinstance(value, Num):
        value = value.value
    if isinstance(value, str):
        if not DECIMAL_TEXT.fullmatch(value):
            raise Bad
        try:
            value = Decimal(value)
        except InvalidOperation:
            raise Bad from None
    if isinstance(value, Decimal):
        if not value.is_finite():
            raise Bad
        value = int(value)  # truncates toward zero
    lo, hi = INT_RANGES[kind]
    if not lo <= value <= hi:
        raise Bad
    return value


def _text(value):
    if value is None:
        return None
    if isinstance(value, (_Obj, list)):
        raise Bad
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Num):
        return value.text
    return value


def _date(value):
    if value is None:
        return None
    if not isinstance(value, str) or not DATE_TEXT.fullmatch(value):
        raise Bad
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        raise Bad from None


def decode(value: bytes | None, fields: dict[str, str]):
    """(problem, record): problem is None, 'skip', 'malformed',
    'unknown_key' or 'bad_value'; record is a tuple in field order."""
    if value is None or len(value) == 0:
        return "malformed", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    if text.strip(" \t\n\r") == "null":
        return "skip", None
    try:
        obj = json.loads(text, object_pairs_hook=_Obj, parse_float=Num, parse_int=Num, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, _Obj):
        return "malformed", None
    if any(k not in fields for k, _ in obj):
        return "unknown_key", None
    last = dict(obj)
    out = []
    try:
        for name, kind in fields.items():
            v = last.get(name)
            if kind in INT_RANGES:
                out.append(_integer(v, kind))
            elif kind == "string":
                out.append(_text(v))
            else:
                out.append(_date(v))
    except Bad:
        return "bad_value", None
    return None, tuple(out)


def json_escape(s: str) -> str:
    out = ['"']
    short = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\t": "\\t", "\r": "\\r", "\b": "\\b", "\f": "\\f"}
    for ch in s:
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def encode(record: tuple, names: tuple[str, ...]) -> str:
    parts = []
    for name, v in zip(names, record):
        if v is None:
            text = "null"
        elif isinstance(v, str):
            text = json_escape(v)
        elif isinstance(v, dt.date):
            text = f'"{v.year:04d}-{v.month:02d}-{v.day:02d}"'
        else:
            text = str(v)
        parts.append(f'"{name}":{text}')
    return "{" + ",".join(parts) + "}"
