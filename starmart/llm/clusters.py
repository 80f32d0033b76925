"""Clusters of vectors around centroids, by exact distances between whole numbers.

Vectors are stored in chunks.  In each chunk, every block of dimensions has a dictionary of the
distinct parts of vectors that occur there, and vectors are kept as codes into these dictionaries.
A round measures each distinct part against all centroids once; the distance of a vector is the sum
of what its codes stand for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.vectors import whole_vectors
from starmart.session import scratch_path
from starmart.sources.tables import read_table

#: Vector components are multiplied by this and rounded down.
SCALE = 256
CENTROIDS, ROUNDS, SIZE = 40, 5, 64
#: Dimensions that share a dictionary, and the most vectors in a chunk.
BLOCK, CHUNK_ROWS = 2, 16_384
#: Distances held at once, in vectors.
ROWS_AT_ONCE = 2048

CHUNKS = "ids array<bigint>, codes array<int>, sizes array<int>, parts array<bigint>"


def _chunk(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    codes, sizes, parts = [], [], []
    for start in range(0, vectors.shape[1], BLOCK):
        distinct, code = np.unique(vectors[:, start:start + BLOCK], axis=0, return_inverse=True)
        codes.append(code.reshape(-1).astype(np.int32))
        sizes.append(len(distinct))
        parts.append(distinct.reshape(-1))
    columns = ids, np.concatenate(codes), np.array(sizes, np.int32), np.concatenate(parts)
    return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["ids", "codes", "sizes", "parts"])


def encode(vectors: DataFrame, size: int) -> DataFrame:
    """Chunks of (vec_id, vector) with a dictionary for each block of dimensions; nothing is lost."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(i, CHUNK_ROWS)
                if count + part.num_rows > CHUNK_ROWS:
                    yield _chunk(*(np.concatenate(x) for x in zip(*waiting)))
                    waiting, count = [], 0
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                waiting.append((part.column("vec_id").to_numpy(), flat.reshape(-1, size)))
                count += part.num_rows
        if count:
            yield _chunk(*(np.concatenate(x) for x in zip(*waiting)))

    return vectors.select("vec_id", "vector").mapInArrow(chunks, CHUNKS)


class Chunk:
    """A stored chunk: codes[b] are the vectors' codes in block b, and parts[b] what they stand for."""

    def __init__(self, row: dict[str, pa.Scalar], size: int):
        codes, sizes, parts = (row[name].values.to_numpy() for name in ("codes", "sizes", "parts"))
        self.ids = row["ids"].values.to_numpy()
        self.codes = codes.reshape(len(sizes), len(self.ids))
        widths = [min(BLOCK, size - start) for start in range(0, size, BLOCK)]
        ends = np.cumsum(sizes * widths)
        self.parts = [parts[end - n * w:end].reshape(n, w) for n, w, end in zip(sizes, widths, ends)]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (ties: the first) and its squared distance."""
        tables = [((part[:, None] - centroids[None, :, b * BLOCK:b * BLOCK + part.shape[1]]) ** 2).sum(axis=2)
                  for b, part in enumerate(self.parts)]
        clusters, distances = np.empty(len(self.ids), np.int32), np.empty(len(self.ids), np.int64)
        for i in range(0, len(self.ids), ROWS_AT_ONCE):
            own = slice(i, i + ROWS_AT_ONCE)
            total = tables[0][self.codes[0, own]]
            for table, codes in zip(tables[1:], self.codes[1:, own]):
                total += table[codes]
            clusters[own] = total.argmin(axis=1)
            distances[own] = total.min(axis=1)
        return clusters, distances

    def sums(self, clusters: np.ndarray, k: int) -> np.ndarray:
        """The sum of each cluster's vectors: every distinct part times the vectors that hold it."""
        out = []
        for codes, part in zip(self.codes, self.parts):
            held = np.bincount(clusters * np.int64(len(part)) + codes, minlength=k * len(part)).reshape(k, -1)
            out.append(held @ part)
        return np.concatenate(out, axis=1)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Chunk]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Chunk({name: batch.column(name)[i] for name in batch.schema.names}, size)


def _totals(chunks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each cluster's number of vectors, sum of vectors and sum of distances, as exact whole numbers."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 2), np.int64)
        for chunk in _chunks(batches, size):
            clusters, distances = chunk.nearest(centroids)
            total[:, 0] += np.bincount(clusters, minlength=k)
            np.add.at(total[:, 1], clusters, distances)
            total[:, 2:] += chunk.sums(clusters, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k, dtype=np.int32), size + 2)),
             pa.array(np.tile(np.arange(size + 2, dtype=np.int32), k)), pa.array(total.reshape(-1))],
            ["cluster", "place", "total"])

    out = np.zeros((k, size + 2), object)
    for row in chunks.mapInArrow(add, "cluster int, place int, total bigint").groupBy("cluster", "place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        out[row.cluster, row.place] = int(row.total)
    return out[:, 0], out[:, 2:], out[:, 1]


def cluster_vectors(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector.

    `vectors` has vec_id and vector (whole numbers, as many as each of the `first` centroids has);
    other columns are ignored.  Each round assigns every vector to the centroid at the smallest
    squared distance (ties: the smaller number) and moves centroids to the mean of their vectors,
    rounded down; empty ones stay.  Repeated rows count separately.  No vectors give no rows.
    Distances are exact as long as they fit in 64 bits.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "clusters")
    size = first.shape[1]
    encode(vectors, size).write.parquet(path)
    chunks, centroids = spark.read.parquet(path), first.astype(np.int64)
    for _ in range(rounds if len(first) else 0):
        counts, sums, _distances = _totals(chunks, centroids)
        moved = [s // n if n else c for n, s, c in zip(counts, sums, centroids)]
        centroids = np.array(moved, np.int64)
    inertia = _totals(chunks, centroids)[2] if len(first) else []

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            clusters, distances = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays([pa.array(chunk.ids), pa.array(clusters), pa.array(distances)],
                                             ["vec_id", "cluster", "distance"])

    clusters = [(i, int(own), int(sum(inertia)), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                for i, (own, c) in enumerate(zip(inertia, centroids.tolist()))]
    return chunks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint").join(
        F.broadcast(spark.createDataFrame(clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")),
        "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def first_centroids(vectors: DataFrame, k: int, seed: int, size: int) -> np.ndarray:
    """The k vectors whose ids hash lowest with this seed, or all if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order, "vec_id", "vector").select("vector").limit(k).collect()
    return np.array([row.vector for row in rows], np.int64).reshape(len(rows), size)


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of 64 components in 40 clusters after five rounds."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), SCALE).where(F.size("vector") == SIZE)
    return cluster_vectors(vectors, first_centroids(vectors, CENTROIDS, 2, SIZE))
