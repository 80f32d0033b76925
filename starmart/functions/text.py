"""Text width rules, measured in UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def octet_length(c) -> Column:
    """Length of the text in UTF-8 bytes (accented and CJK characters count more than one)."""
    return F.octet_length(_col(c))


def _is_continuation(b: Column, pos: int) -> Column:
    # UTF-8 continuation bytes look like 10xxxxxx
    byte = F.conv(F.hex(F.substring(b, pos, 1)), 16, 10).cast("int")
    return (byte >= 128) & (byte < 192)


def truncate_utf8(c, width: int) -> Column:
    """Cut text to its longest prefix of whole characters that fits in ``width`` UTF-8 bytes.

    A character is at most four bytes, so the cut lies at one of the last four byte
    positions: the first of them, counting back, whose following byte starts a character.
    """
    s = _col(c)
    b = F.encode(s, "UTF-8")
    cut = F.when(~_is_continuation(b, width + 1), F.lit(width))
    for back in (1, 2, 3):
        cut = cut.when(~_is_continuation(b, width + 1 - back), F.lit(width - back))
    cut = cut.otherwise(F.lit(width - 3))
    short = F.decode(F.substring(b, F.lit(1), cut), "UTF-8")
    return F.when(F.octet_length(s) <= width, s).otherwise(short)
