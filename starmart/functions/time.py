"""Epoch-millisecond conversions and calendar parts.

The log carries event times as epoch milliseconds in UTC.  Adding them onto a
``TIMESTAMP_NTZ`` epoch keeps the result independent of the session time zone, and the
calendar parts of a ``TIMESTAMP_NTZ`` are its wall-clock parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_div_1000(ts) -> Column:
    """Epoch ms integer-divided by 1000, truncating toward zero like SQL ``div``."""
    ts = _col(ts)
    return ((ts - ts % 1000) / 1000).cast("bigint")


def epoch_ms_to_whole_second(ts) -> Column:
    """Epoch ms integer-divided by 1000, as a UTC ``timestamp_ntz``: the fraction is dropped."""
    return F.timestamp_add("SECOND", ms_div_1000(ts), F.expr(EPOCH_NTZ))


def epoch_ms_to_timestamp(ts) -> Column:
    """Epoch ms as a UTC ``timestamp_ntz`` with milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts), F.expr(EPOCH_NTZ))


def epoch_ms_to_text(ts) -> Column:
    """Epoch ms as whole-second UTC text ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(epoch_ms_to_whole_second(ts), "yyyy-MM-dd HH:mm:ss")


def utc_date(ts) -> Column:
    """The UTC calendar date of an epoch-ms value."""
    return F.to_date(epoch_ms_to_timestamp(ts))


def year_month(ts) -> Column:
    """``yyyy-MM`` of an epoch-ms value in UTC."""
    return F.date_format(epoch_ms_to_timestamp(ts), "yyyy-MM")


def iso_week(t) -> Column:
    """ISO-8601 week number; it is stored beside the calendar year, so 2018-12-31 is week 1."""
    return F.weekofyear(_col(t))


def weekday_from_zero(t) -> Column:
    """Sunday = 0 up to Saturday = 6."""
    return F.dayofweek(_col(t)) - 1


def weekday_from_one(t) -> Column:
    """Sunday = 1 up to Saturday = 7."""
    return F.dayofweek(_col(t))
