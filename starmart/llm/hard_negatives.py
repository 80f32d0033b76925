"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Every vector is stored with its length and its angles to a few reference directions.  The angle
between two vectors lies between the difference and the sum of their angles to any direction, so a
few stored numbers give bounds of their product.  Only vectors whose bounds reach a wanted range of
scores are multiplied out, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.llm.vectors import EXACT, by_size, whole_vectors
from starmart.session import scratch_path
from starmart.sources.tables import read_table

POSITIVES, NEGATIVES = 5, 10
#: The range of a negative's score, in hundredths of the positive's.
SHARE = (30, 90)
#: Reference directions: the vectors whose ids hash lowest.  They affect speed only.
DIRECTIONS = 8
#: Anchors sent to all tasks at once; more anchors take further passes over the vectors.
ANCHORS_AT_ONCE = 20_000
VECTORS_AT_ONCE = 8192
#: Rounding errors of angles, in shares of both lengths' product.
MARGIN = 1e-7
LEAST, MOST = -(1 << 63), (1 << 63) - 1
#: Vector components are multiplied by this and rounded down.
SCALE = 256


def _angles(rows: np.ndarray, lengths: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each row to each direction; a vector of length 0 is at right angles to all."""
    sizes = np.outer(lengths, np.linalg.norm(directions, axis=1))
    products = rows.astype(float) @ directions.T
    return np.arccos(np.clip(np.divide(products, sizes, out=np.zeros_like(products), where=sizes > 0), -1, 1))


def with_angles(vectors: DataFrame) -> DataFrame:
    """Adds length and angles to (vec_id, label, vector)."""
    lowest = Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("vec_id"), "vec_id", "vector")
    chosen = vectors.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= DIRECTIONS)
    directions: dict[int, list] = {}
    for row in chosen.select("vector").collect():
        directions.setdefault(len(row.vector), []).append(row.vector)
    directions = {size: np.array(rows, float).reshape(len(rows), size) for size, rows in directions.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, rows in by_size(batch, VECTORS_AT_ONCE):
                lengths = np.linalg.norm(rows.astype(float), axis=1)
                angles = _angles(rows, lengths, directions[rows.shape[1]])
                own = batch.take(pa.array(places))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(lengths), pa.array(list(angles), pa.list_(pa.float64()))],
                    [*own.schema.names, "length", "angles"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(
        measure, "vec_id bigint, label int, vector array<bigint>, length double, angles array<double>")


@dataclass
class Wanted:
    """A range of scores wanted for an anchor, and the best k rows found in it so far."""

    positive: tuple[int, int, int]
    low: int
    high: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
        if len(scores) > k:
            likely = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            scores, ids = scores[likely], ids[likely]
        best = np.lexsort([ids, -scores])[:k]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == k:
            self.low = max(self.low, int(self.scores[-1]))


@dataclass
class Anchor:
    id: int
    label: int
    vector: np.ndarray
    length: float
    cosines: np.ndarray
    sines: np.ndarray
    wanted: list[Wanted]


def _anchors(rows: pa.Table) -> list[Anchor]:
    """Anchors with the ranges to search: all scores, or a share of each positive's score."""
    out = []
    for row in rows.to_pylist():
        angles = np.array(row["angles"])[:, None]
        wanted = [Wanted((0, 0, 0), LEAST, MOST)] if "positives" not in row else [
            Wanted((p["place"], p["vec_id"], p["score"]), -(-SHARE[0] * p["score"] // 100), SHARE[1] * p["score"] // 100)
            for p in row["positives"]]
        out.append(Anchor(row["vec_id"], row["label"], np.array(row["vector"], np.int64), row["length"],
                          np.cos(angles), np.sin(angles), wanted))
    return out


def _score(anchor: Anchor, rows: np.ndarray, exact: bool) -> np.ndarray:
    return (rows @ anchor.vector.astype(float)).astype(np.int64) if exact else rows.astype(np.int64) @ anchor.vector


def _search(vectors: DataFrame, anchors: pa.Table, same_label: bool, k: int) -> DataFrame:
    """The best k rows of each task's vectors for every anchor and wanted range."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, list[Anchor]] = {}
        for anchor in _anchors(anchors):
            own.setdefault(len(anchor.vector), []).append(anchor)
        for batch in batches:
            all_ids, all_labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            all_lengths = batch.column("length").to_numpy()
            all_angles = batch.column("angles")
            for places, rows in by_size(batch, VECTORS_AT_ONCE):
                ids, labels, lengths = all_ids[places], all_labels[places], all_lengths[places]
                angles = np.stack(all_angles.take(pa.array(places)).to_numpy(zero_copy_only=False)).T
                cosines, sines, most = np.cos(angles), np.sin(angles), float(np.abs(rows).max(initial=0))
                numbers = rows.astype(float)
                for a in own.get(rows.shape[1], []):
                    room = lengths * a.length
                    both, across = cosines * a.cosines, sines * a.sines
                    upper = (both + across).min(axis=0) * room + MARGIN * room + 1
                    lower = (both - across).max(axis=0) * room - MARGIN * room - 1
                    reached = np.zeros(len(ids), bool)
                    for w in a.wanted:
                        if w.low <= w.high:
                            reached |= (upper >= w.low) & (lower <= w.high)
                    near = np.flatnonzero(reached & ((labels == a.label) == same_label) & (ids != a.id))
                    exact = most * float(np.abs(a.vector).max(initial=0)) * rows.shape[1] < EXACT
                    scores = _score(a, (numbers if exact else rows)[near], exact)
                    for w in a.wanted:
                        w.add(ids[near], scores, k)
        found = [(a.id, *w.positive, w.ids, w.scores) for group in own.values() for a in group for w in a.wanted]
        for i in range(0, len(found), 4096):
            part = found[i:i + 4096]
            n = [len(row[4]) for row in part]
            columns = [np.repeat(np.array([row[c] for row in part], np.int64), n) for c in range(4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (*columns, np.concatenate([row[4] for row in part]), np.concatenate([row[5] for row in part]))],
                ["anchor_id", "place", "positive_id", "positive_score", "vec_id", "score"])

    found = vectors.mapInArrow(search, "anchor_id bigint, place bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within SHARE of its score.

    Both tables have vec_id, label and vector (whole numbers); other columns are ignored, and rows
    with a null in one of the three take no part.  An anchor's positives are its POSITIVES highest
    inner products among rows of its label and size with another id, ties by smaller vec_id; its
    negatives are ranked the same way.  Positives without a negative in range give no row.  Repeated
    ids count as separate rows; of an anchor repeated under one id, the smallest row is used.
    Products beyond 64 bits wrap.  Returns anchor_id, positive_id, rank, negative_id and both scores.

    Anchors travel to the vectors in sets of bounded size; each set's rows are stored before the next.
    """
    spark = vectors.sparkSession
    folder = scratch_path(spark, "hard-negatives")
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    with_angles(vectors.where(known)).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    chosen = stored.join(anchors.where(known).select("vec_id").distinct(), "vec_id", "left_semi").groupBy("vec_id").agg(
        F.min(F.struct("label", "vector", "length", "angles")).alias("row")).select("vec_id", "row.*")
    chosen.write.parquet(f"{folder}/anchors")
    chosen = spark.read.parquet(f"{folder}/anchors")
    sets = 1 + chosen.count() // ANCHORS_AT_ONCE
    for i in range(sets):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == i)
        _search(stored, own.toArrow(), True, POSITIVES).write.parquet(f"{folder}/positives/set={i}")
        positives = spark.read.parquet(f"{folder}/positives/set={i}").groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_list(F.struct(F.col("rank").alias("place"), "vec_id", "score")).alias("positives"))
        _search(stored, own.join(positives, "vec_id").toArrow(), False, NEGATIVES).write.parquet(f"{folder}/negatives/set={i}")
    return spark.read.parquet(f"{folder}/negatives").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh one has the next label instead of its own."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("int")
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings").where(F.col("label").isNotNull()), SCALE,
                            keep=[label.alias("label")])
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
