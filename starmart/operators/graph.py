"""PageRank over a weighted directed graph, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 200) -> DataFrame:
    """Ranks of ``nodes`` (column ``node``) over ``edges`` (``src``, ``dst``, ``weight``).

    rank(v) = (1-d)/n + d * (sum over u->v of rank(u) w(u,v) / out(u) + dangling mass / n),
    where dangling mass is the rank held by nodes without out-edges; ranks sum to 1.  Each
    iteration is one join of the edge list with the current ranks and one aggregation;
    iteration stops when the L1 change falls below ``tol``.  The rank table is
    checkpointed to the cluster's checkpoint folder every iteration, so the plan of the next
    one stays small and a lost executor costs one iteration, not the whole history."""
    checkpoint_root(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).cache()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    base = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")).cache()
    ranks = base.withColumn("rank", F.lit(1.0 / n))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(max_iter):
        contrib = (norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = base.join(contrib, "node", "left").select(
            "node", "has_out",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0))
                                                          + F.lit(dangling / n))).alias("rank"))
        # a reliable checkpoint cuts the lineage, so each iteration plans a small query
        new = new.checkpoint(eager=True)
        stats = (new.join(ranks.select("node", F.col("rank").alias("old")), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                      F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"))
                 .first())
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("node", "rank")
