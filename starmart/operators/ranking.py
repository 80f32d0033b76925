"""Ranks without a global sort: dense ranks of the top values, and numbers for all rows.

A dense rank by a count only depends on the distinct count values, which are few compared
with the rows (at most about the square root of twice the total).  The top ``k`` distinct
values per group are ranked in a small window and joined back, so no task ever holds all
rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_dense_rank(df: DataFrame, value: str, k: int, partition_by: list[str] | None = None,
                   rank_name: str = "rank") -> DataFrame:
    """Rows of ``df`` whose dense rank by ``value`` (descending) within ``partition_by`` is at
    most ``k``, with that rank as an int column."""
    keys = partition_by or []
    values = df.select(*keys, value).distinct()
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
        ranked = values.select(*keys, value, F.row_number().over(w).cast("int").alias(rank_name))
        ranked = ranked.where(F.col(rank_name) <= k)
    else:
        # one group: the k largest distinct values come from a distributed top-k
        top = values.orderBy(F.col(value).desc()).limit(k)
        w = Window.orderBy(F.col(value).desc())
        ranked = top.select(value, F.row_number().over(w).cast("int").alias(rank_name))
    # at most k rows per group: small by construction
    return df.join(F.broadcast(ranked), [*keys, value])


def number_by(df: DataFrame, value: str, ties: list[str], name: str, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Number the rows 1, 2, ... by falling ``value``; ``ties`` tells rows of one value apart.

    Rows of one value are split into hash buckets, and each (value, bucket) is numbered in a task of
    its own from the running total of the small table of their sizes, so no task sees all rows."""
    buckets = 1 + df.count() // rows_per_bucket
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*ties), F.lit(buckets)))
    before = Window.orderBy(F.desc(value), "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy(value, "_bucket").agg(F.count("*").alias("_n")).select(
        value, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(value, "_bucket").orderBy(*ties))
    return keyed.withColumn("_own", own).join(sizes, [value, "_bucket"]).withColumn(
        name, F.col("_before") + F.col("_own")).drop("_own", "_before", "_bucket")
