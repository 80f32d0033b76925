"""Numeric conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_whole(x) -> Column:
    """Round to a whole number stored as ``decimal(18,0)``; halves go away from zero."""
    c = F.col(x) if isinstance(x, str) else x
    return c.cast("decimal(18,0)")
