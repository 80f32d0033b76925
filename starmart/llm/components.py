"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.session import scratch_path
from starmart.sinks.datasets import remove_own


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of any edge can reach.

    edges: two columns of ids, in any direction; null ids, loops and repeated edges don't matter.
    In turns, every node's larger and then smaller neighbours are tied to its smallest one, until
    each node has one tie, to a node without a smaller one.  A node with very many neighbours is
    met only in aggregations and split joins.  The edges of each turn are stored as a table, whose
    known size lets Spark choose cheap joins, and which survives a lost executor.
    """
    spark, (a, b) = edges.sparkSession, edges.columns
    first = path = scratch_path(spark, "edges")
    edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().write.parquet(path)
    nodes = spark.read.parquet(first).select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = spark.read.parquet(first).where("a > b")
    while not _all_direct(edges):
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        before, path = path, scratch_path(spark, "edges")
        (large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
         .unionAll(least.select("a", F.col("least").alias("b"))).distinct().write.parquet(path))
        edges = spark.read.parquet(path)
        if before != first:
            remove_own(spark, before)
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))


def _all_direct(edges: DataFrame) -> bool:
    """Whether every node has at most one smaller neighbour, and that one has none."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()
