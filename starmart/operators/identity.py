"""Generated integer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_identity(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add a unique bigint key starting at or above ``start``.

    Values are unique but not dense: each partition numbers its rows from its own offset,
    so no single task has to see every row.  Number a DataFrame right before it is written,
    so the values are fixed once stored."""
    return df.select((F.monotonically_increasing_id() + F.lit(start)).alias(name), *df.columns)


def dense_identity(df: DataFrame, name: str, start: int = 0, rows_per_bucket: int = 1 << 20,
                   copies_per_chunk: int = 1 << 20) -> DataFrame:
    """Number the rows ``start, start+1, ...`` densely and deterministically: the same
    input gets the same numbers whatever its partitioning.

    Only the sizes of hash buckets are counted beforehand, so whole rows are shuffled twice.
    Identical rows are counted first (partial aggregation, so a row repeated a million
    times costs one row per task).  Distinct rows are ordered by a hash bucket and then by
    every column; each bucket is numbered in its own task, and a bucket's offset is the
    running total of the small per-bucket table.  The copies of a row take a run of
    consecutive numbers; very many are generated in chunks of ``copies_per_chunk`` spread over tasks, so
    even a row that makes up a third of the input is not expanded by a single task."""
    cols = df.columns
    buckets = max(1, -(-df.count() // rows_per_bucket))
    bucket = F.pmod(F.xxhash64(*cols), F.lit(buckets)).alias("_b")
    keyed = df.groupBy(*cols).agg(F.count("*").alias("_n")).select(*cols, "_n", bucket)
    w = Window.partitionBy("_b").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    within = keyed.withColumn("_before", F.sum("_n").over(
        w.rowsBetween(Window.unboundedPreceding, -1)))
    totals = df.groupBy(bucket).agg(F.count("*").alias("_bn"))
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # one row per bucket: about rows / rows_per_bucket rows
    offsets = totals.select("_b", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"))
    first = within.join(F.broadcast(offsets), "_b").select(
        *cols, "_n", (F.lit(start) + F.col("_off") + F.coalesce("_before", F.lit(0))).alias("_first"))
    few = first.where(F.col("_n") <= copies_per_chunk).select(
        F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_n") - 1)).alias(name), *cols)
    chunks = first.where(F.col("_n") > copies_per_chunk).select(*cols, "_n", "_first", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("_n") - 1) / copies_per_chunk).cast("bigint"))).alias("_c"))
    spread = chunks.repartition(max(1, int(df.sparkSession.conf.get(
        "spark.sql.shuffle.partitions"))), "_first", "_c")
    lo = F.col("_first") + F.col("_c") * copies_per_chunk
    hi = F.least(F.col("_first") + F.col("_n"), lo + copies_per_chunk) - 1
    return few.unionAll(spread.select(F.explode(F.sequence(lo, hi)).alias(name), *cols))
