"""Exact search for the vectors with the highest inner products.

Vectors lie in vertical layout: one row of numbers for each dimension.  Products are summed block
of dimensions by block; what the remaining dimensions can still add is bounded by the lengths of
both remainders, so vectors that can't reach a query's best k any more are dropped, and the
survivors are packed together for the next block.  All numbers are whole, so sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.session import scratch_path
from starmart.sources.tables import read_table

BEST = 10
#: Vector components are multiplied by this and rounded down.
SCALE = 1024
#: Dimensions summed between two looks at the bounds.
BLOCK = 16
#: Queries sent to all tasks at once; more queries take further passes over the vectors.
QUERIES_AT_ONCE = 20_000
#: Vectors searched at once, and queries for which they are.
VECTORS_AT_ONCE, QUERIES_TOGETHER = 8192, 512
#: Sums of products below this are exact in 64-bit floating point.
EXACT = 2.0**53


def whole_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) with whole components; rows with a null or non-finite one are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & fine).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"))


def _columns(batch: pa.RecordBatch, at_once: int = VECTORS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, dimensions x vectors) for the vectors of each size in a batch."""
    ids, vectors = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("vector")
    sizes, flat, at = np.diff(vectors.offsets.to_numpy()), vectors.values.to_numpy(), vectors.offsets.to_numpy()
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for i in range(0, len(own), at_once):
            part = own[i:i + at_once]
            yield ids[part], flat[at[part] + np.arange(size)[:, None]]


def _remainders(columns: np.ndarray) -> np.ndarray:
    """The length of what follows each block of dimensions, with a margin for rounding."""
    squares = np.cumsum((columns.astype(float) ** 2)[::-1], axis=0)[::-1]
    starts = range(BLOCK, len(columns) + BLOCK, BLOCK)
    return np.stack([np.sqrt(squares[s]) if s < len(columns) else np.zeros(columns.shape[1]) for s in starts]
                    or [np.zeros(columns.shape[1])]) * (1 + 1e-9)


class Search:
    """The best vectors seen so far for some queries of one size."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray, k: int):
        self.ids, self.k, self.queries = ids, k, columns
        self.rest = _remainders(columns)
        self.most = np.abs(columns).max(initial=0)
        self.scores = [np.zeros(0, np.int64)] * len(ids)
        self.found = [np.zeros(0, np.int64)] * len(ids)

    def add(self, ids: np.ndarray, columns: np.ndarray) -> None:
        """Takes further vectors into account."""
        exact = float(self.most) * float(np.abs(columns).max(initial=0)) * len(columns) < EXACT
        if exact:
            queries, columns, rest = self.queries.astype(float), columns.astype(float), _remainders(columns)
            first = queries[:BLOCK].T @ columns[:BLOCK]
        for q, own in enumerate(self.ids):
            alive = np.flatnonzero(ids != own)
            if exact:
                alive, total = self._survivors(q, alive, first[q, alive], queries[:, q], columns, rest)
            else:
                total = self.queries[:, q] @ columns[:, alive]
            scores = np.concatenate([self.scores[q], total.astype(np.int64)])
            found = np.concatenate([self.found[q], ids[alive]])
            best = np.lexsort([found, -scores])[:self.k]
            self.scores[q], self.found[q] = scores[best], found[best]

    def _survivors(self, q: int, alive: np.ndarray, total: np.ndarray, query: np.ndarray, columns: np.ndarray,
                   rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors that may be among the best k, and their full products."""
        least = self.scores[q][-1] if len(self.scores[q]) == self.k else -np.inf
        for block in range(len(rest)):
            if block:
                rows = slice(block * BLOCK, (block + 1) * BLOCK)
                total = total + query[rows] @ columns[rows, alive]
            room = self.rest[block, q] * rest[block, alive]
            if len(alive) > self.k:
                sure = total - room
                least = max(least, np.partition(sure, len(sure) - self.k)[len(sure) - self.k])
            keep = total + room >= least - 1
            alive, total = alive[keep], total[keep]
        return alive, total


def top_products(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The k vectors with the highest inner products for each query, other than itself.

    Both tables have vec_id and vector (whole numbers), as whole_vectors() gives them; other columns
    are ignored.  Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    A query gets fewer rows if fewer other vectors of its size exist.  Repeated ids count as
    separate vectors, but never answer a query of their own id.  Products beyond 64 bits wrap.

    Queries travel to the vectors in sets of bounded size, and each task returns k rows for each.  A set's
    rows are stored before the next one is sent, so the driver never holds more than one set.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "nearest")
    sets = 1 + queries.count() // QUERIES_AT_ONCE
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for i in range(sets):
        own = queries.select("vec_id", "vector").where(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == i).toArrow()
        found = vectors.select("vec_id", "vector").mapInArrow(
            _searcher([x for b in own.combine_chunks().to_batches() for x in _columns(b, QUERIES_TOGETHER)], k),
            "query_id bigint, vec_id bigint, score bigint")
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/set={i}")
    return spark.read.parquet(folder).select("query_id", "rank", "vec_id", "score")


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = {len(columns): [] for _, columns in queries}
        for ids, columns in queries:
            running[len(columns)].append(Search(ids, columns, k))
        for batch in batches:
            for ids, columns in _columns(batch):
                for s in running.get(len(columns), []):
                    s.add(ids, columns)
        for s in (x for own in running.values() for x in own):
            n = [len(x) for x in s.found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(s.ids, n), pa.int64()), pa.array(np.concatenate([*s.found, np.zeros(0, np.int64)]), pa.int64()),
                 pa.array(np.concatenate([*s.scores, np.zeros(0, np.int64)]), pa.int64())], ["query_id", "vec_id", "score"])

    return search


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most alike vectors for every hundredth embedding, against all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
