"""A plain-Python statement of the staging rules, used as the brute-force check of the
Spark loads: strict ``json`` parsing, exact key names, exact numeric conversion and UTF-8
byte widths."""

from __future__ import annotations

import decimal
import json
import re

INT_RANGE = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}
_WS = re.compile(r"[ \t\n\x0b\f\r]*")
_NUMBER_TEXT = re.compile(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")


class _Num(str):
    """A JSON number kept in its original spelling."""


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def is_blank(text) -> bool:
    return text is None or _WS.fullmatch(text) is not None


def one_object(text):
    """The object when the text is exactly one JSON object, else None."""
    try:
        v = json.loads(text, object_pairs_hook=_no_dup, parse_float=_Num, parse_int=_Num,
                       parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def _number_value(raw: str, data_type: str):
    """A JSON number converted to the column type, or ``BAD``."""
    if data_type in INT_RANGE:
        d = decimal.Decimal(raw)
        if d != d.to_integral_value():
            return BAD
        lo, hi = INT_RANGE[data_type]
        return int(d) if lo <= int(d) <= hi else BAD
    if data_type == "double":
        return float(raw)
    if data_type.startswith("decimal"):
        return int(decimal.Decimal(raw).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
    raise AssertionError(data_type)


def _text_value(s: str, data_type: str):
    if s == "":
        return None
    if not _NUMBER_TEXT.fullmatch(s):
        return BAD
    if data_type in INT_RANGE:
        return _number_value(s.strip(), data_type)
    try:
        if data_type == "double":
            return float(s)
        if data_type.startswith("decimal"):
            return int(decimal.Decimal(s.strip()).quantize(decimal.Decimal(1),
                                                           rounding=decimal.ROUND_HALF_UP))
    except (ValueError, decimal.InvalidOperation):
        return BAD
    raise AssertionError(data_type)


BAD = object()


def convert(value, data_type: str):
    """A JSON value in a column of ``data_type``: the typed value, None, or ``BAD``."""
    if value is None:
        return None
    if data_type == "string":
        if isinstance(value, _Num):
            return str(value)
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        return BAD
    if isinstance(value, _Num):
        return _number_value(value, data_type)
    return _text_value(value, data_type)


def load(text: str, fields: list[tuple[str, str, str]], text_bytes: int | None):
    """(reason, values) of one record; fields are (column, key, type)."""
    obj = one_object(text)
    if obj is None:
        return "malformed", None
    values, bad, long_ = [], False, False
    for _, key, data_type in fields:
        v = convert(obj.get(key), data_type)
        if v is BAD:
            bad = True
            v = None
        elif data_type == "string" and v is not None and text_bytes is not None:
            long_ = long_ or len(v.encode("utf-8")) > text_bytes
        values.append(v)
    if bad:
        return "bad_value", values
    if long_:
        return "too_long", values
    return None, values
