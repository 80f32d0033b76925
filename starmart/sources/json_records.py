"""Typed loading of raw JSON text: one record per line or per file.

A record is text holding exactly one JSON object.  The text is parsed once into a
``VARIANT`` by Spark's own parser; to tell "one object" from "one object followed by more"
(which the parser would silently accept), the text is parsed inside a one-element JSON
list, so trailing text, a second object or a cut-off record makes the parse fail.  Text that
closes this list itself is parsed inside an object as well, where it fails.

Fields are looked up by exact top-level key (case counts) or by a JSON path.  A numeric
column takes a JSON number or numeric text that converts exactly to its type; ``''`` and
null give null, and anything else marks the record bad.  Every step is a built-in
expression, so the whole load stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import truncate_utf8

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

WHOLE_TYPES = ("int", "bigint", "smallint", "tinyint")
#: A decimal number, with an optional fraction and exponent.
NUMBER = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"
NUMERIC_PREFIXES = ("int", "bigint", "double", "decimal", "float", "smallint", "tinyint")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text) -> Column:
    """Empty text or only white space (null counts as blank)."""
    return F.coalesce(_col(text).rlike(r"^\s*$"), F.lit(True))


def one_object(text) -> Column:
    """The parsed object when the text holds exactly one JSON object, else null."""
    t = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    starts_object = F.ltrim(t).startswith("{")
    closes_list = t.rlike(r"\}\s*\]")
    inside_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when(wrapped.isNotNull() & single & starts_object & (~closes_list | inside_object.isNotNull()),
                  F.try_variant_get(wrapped, "$[0]", "variant"))


def key_path(key: str) -> str:
    """The JSON path of a top-level key, matched exactly."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field_text(obj, path: str) -> Column:
    """A field's value as text: strings as they are, numbers in their JSON spelling, nested
    values as JSON; a missing key or a JSON null gives null."""
    return F.try_variant_get(_col(obj), path, "string")


def is_numeric_type(data_type: str) -> bool:
    return data_type.startswith(NUMERIC_PREFIXES)


@dataclass(frozen=True)
class Field:
    """One staging column: its name, the JSON path that fills it and its Spark type."""

    name: str
    path: str
    data_type: str


def fields_by_name(types: dict[str, str], columns: list[str] | None = None) -> list[Field]:
    """Columns filled by the top-level key of exactly their name."""
    return [Field(c, key_path(c), types[c]) for c in (columns or list(types))]


def fields_by_position(columns: list[str], types: dict[str, str], paths: list[str]) -> list[Field]:
    """Column i filled by path i, whatever the column's name."""
    if len(paths) != len(columns):
        raise ValueError(f"{len(paths)} JSON paths for {len(columns)} staging columns")
    return [Field(c, p, types[c]) for c, p in zip(columns, paths)]


def typed_value(text: Column, data_type: str) -> Column:
    """Numeric text converted to ``data_type``; '' and null give null; text that does not
    convert exactly also gives null (``bad_value`` tells the two apart).  Whole numbers may be
    written with a fraction of zeros or an exponent, such as ``12.0`` and ``1e3``."""
    if data_type in WHOLE_TYPES:
        exact = text.try_cast("decimal(38,10)")
        value = F.when(exact == F.floor(exact), exact.try_cast(data_type))
    else:
        value = text.try_cast(data_type)
    return F.when(text.rlike(NUMBER), value)


def bad_value(text: Column, data_type: str) -> Column:
    """True when a numeric field holds something other than null, '' or a number that
    converts to its type."""
    return text.isNotNull() & (text != "") & typed_value(text, data_type).isNull()


def load_records(df: DataFrame, text_col: str, fields: list[Field], keep: list[str] | None = None,
                 text_bytes: int | None = None, cut_text: bool = False) -> DataFrame:
    """Parse ``text_col`` of every row and type its fields.

    Returns the ``keep`` columns, the typed fields, and ``reason``: null for a record that
    loads, else ``malformed`` (not exactly one object), ``bad_value`` (a numeric field that
    does not convert) or ``too_long`` (text over ``text_bytes`` UTF-8 bytes, unless
    ``cut_text``, which cuts it at a character boundary instead).  Blank text is left out.
    """
    keep = keep or []
    base = df.where(~is_blank(text_col)).select(*keep, one_object(text_col).alias("_obj"))
    texts = base.select(*keep, "_obj", *[field_text("_obj", f.path).alias(f"_t{i}")
                                         for i, f in enumerate(fields)])
    values, bad, long_ = [], [], []
    for i, f in enumerate(fields):
        t = F.col(f"_t{i}")
        if is_numeric_type(f.data_type):
            values.append(typed_value(t, f.data_type).alias(f.name))
            bad.append(bad_value(t, f.data_type))
        elif text_bytes is not None and cut_text:
            values.append(truncate_utf8(t, text_bytes).alias(f.name))
        else:
            values.append(t.cast(f.data_type).alias(f.name))
            if text_bytes is not None:
                long_.append(F.coalesce(F.octet_length(t) > text_bytes, F.lit(False)))
    any_bad = F.greatest(*bad) if len(bad) > 1 else (bad[0] if bad else F.lit(False))
    any_long = F.greatest(*long_) if len(long_) > 1 else (long_[0] if long_ else F.lit(False))
    reason = (F.when(F.col("_obj").isNull(), F.lit(MALFORMED))
              .when(any_bad, F.lit(BAD_VALUE))
              .when(any_long, F.lit(TOO_LONG)))
    return texts.select(*keep, *values, reason.alias("reason"))


def good(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("reason").isNull()).drop("reason")


def rejected(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("reason").isNotNull())
