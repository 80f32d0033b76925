"""Neighbours in time order without one task per key.

A window over all records of a user or session puts a hot key (one may hold a large share
of the log) into a single task.  These helpers window within (key, time bucket) instead,
and stitch bucket edges from a small table of one row per (key, bucket): the first row of
a bucket takes its predecessor from the last row of the key's latest earlier bucket, and
running values carry over as prefix aggregates of the bucket rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
_BUCKET = "_bucket"


def _bucket(ts: str, width_ms: int) -> Column:
    return F.floor(F.col(ts) / F.lit(width_ms)).cast("bigint")


def with_previous(df: DataFrame, keys: list[str], ts: str, order: list[str],
                  carry: list[str], prefix: str = "prev_",
                  bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the
    same key, rows ordered by ``order`` (which must start with ``ts``, a non-null epoch-ms
    column).  The first row of a key gets nulls."""
    order_all = list(dict.fromkeys([*order, *carry]))
    d = df.withColumn(_BUCKET, _bucket(ts, bucket_ms))
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order_all)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    # last row of each (key, bucket), then the previous bucket's last row per key
    last = d.groupBy(*keys, _BUCKET).agg(
        F.max_by(F.struct(*carry), F.struct(*order_all)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    edge = last.select(*keys, _BUCKET, F.lag("_last").over(wb).alias("_edge"))
    d = d.join(edge, [*keys, _BUCKET], "left")
    for c in carry:
        d = d.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col(f"_edge.{c}"))
                         .otherwise(F.col(prefix + c)))
    return d.drop("_rn", "_edge", _BUCKET)


def with_next(df: DataFrame, keys: list[str], ts: str, order: list[str], carry: list[str],
              prefix: str = "next_", bucket_ms: int = HOUR_MS) -> DataFrame:
    """Like :func:`with_previous`, but the values of the following row."""
    order_all = list(dict.fromkeys([*order, *carry]))
    d = df.withColumn(_BUCKET, _bucket(ts, bucket_ms))
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(c).desc() for c in order_all])
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    first = d.groupBy(*keys, _BUCKET).agg(
        F.min_by(F.struct(*carry), F.struct(*order_all)).alias("_first"))
    wb = Window.partitionBy(*keys).orderBy(F.col(_BUCKET).desc())
    edge = first.select(*keys, _BUCKET, F.lag("_first").over(wb).alias("_edge"))
    d = d.join(edge, [*keys, _BUCKET], "left")
    for c in carry:
        d = d.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col(f"_edge.{c}"))
                         .otherwise(F.col(prefix + c)))
    return d.drop("_rn", "_edge", _BUCKET)


def with_running_max(df: DataFrame, keys: list[str], ts: str, value: str, out: str,
                     bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out``: the running maximum of ``value`` (nulls ignored) over the key's rows with
    a ``ts`` up to and including the current row's (rows of equal ``ts`` see each other)."""
    d = df.withColumn(_BUCKET, _bucket(ts, bucket_ms))
    w = (Window.partitionBy(*keys, _BUCKET).orderBy(ts)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn(out, F.max(value).over(w))
    per_bucket = d.groupBy(*keys, _BUCKET).agg(F.max(value).alias("_bmax"))
    wb = (Window.partitionBy(*keys).orderBy(_BUCKET)
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(*keys, _BUCKET, F.max("_bmax").over(wb).alias("_before"))
    d = d.join(carried, [*keys, _BUCKET], "left")
    d = d.withColumn(out, F.greatest(F.col(out), F.col("_before")))
    return d.drop("_before", _BUCKET)


def gap_sessions(records: DataFrame, key: str, ts: str, gap_ms: int,
                 aggs: list[Column]) -> DataFrame:
    """Group each key's records into sessions that end after more than ``gap_ms`` without a
    record.  Returns one row per session: key, session_start, session_end, session_seq
    (1, 2, ... in time order) and ``aggs`` over the session's records."""
    d = with_previous(records, [key], ts, [ts], [ts], prefix="_p_")
    start = F.when(F.col(f"_p_{ts}").isNull() | (F.col(ts) - F.col(f"_p_{ts}") > gap_ms),
                   F.col(ts))
    d = d.withColumn("_start_here", start)
    d = with_running_max(d, [key], ts, "_start_here", "_session_start")
    sessions = d.groupBy(key, F.col("_session_start").alias("session_start")).agg(
        F.max(ts).alias("session_end"), *aggs)
    w = Window.partitionBy(key).orderBy("session_start")
    return sessions.withColumn("session_seq", F.row_number().over(w).cast("int"))


def merge_sessions(sessions: DataFrame, key: str, gap_ms: int, sums: list[str]) -> DataFrame:
    """Join sessions of one key that lie at most ``gap_ms`` apart, adding up ``sums``."""
    order = Window.partitionBy(key).orderBy("session_start", "session_end")
    latest = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(latest.isNull() | (F.col("session_start") - latest > gap_ms), 1).otherwise(0)
    numbered = sessions.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in sums]).drop("_session")
