"""Vector operators against plain Python versions, over vectors made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from starmart.llm import clusters, hard_negatives
from starmart.llm.vectors import whole_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, cluster string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    out = []
    for i in range(400):
        label = rng.randrange(4)
        out.append((i, [x + rng.gauss(0, 0.5) for x in centres[label]], label, "own", "own"))
    out[40] = (40, None, 1, "own", "own")
    out[41] = (41, [None] * 8, 1, "own", "own")
    out[42] = (42, [float("nan")] * 8, 1, "own", "own")
    out[43] = (43, [float("inf")] + [0.0] * 7, 1, "own", "own")
    out[44] = (44, [0.0] * 8, 1, "own", "own")
    out[45] = (45, [1.0, 2.0], 1, "own", "own")
    out[46] = (46, [1.0, 2.5], 1, "own", "own")
    out[47] = (47, [], 2, "own", "own")
    out[48] = (48, out[60][1], None, "own", "own")
    out += [(900 + i, out[60 + i // 3][1], out[60 + i // 3][2], "own", "own") for i in range(30)]
    return out


def whole(vector, scale):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(float(np.float32(x)) * scale) for x in vector]


def best(own, others, k):
    scored = [(-sum(x * y for x, y in zip(own[1], v)), i) for i, v, _ in others if i != own[0] and len(v) == len(own[1])]
    return [(-s, i) for s, i in sorted(scored)[:k]]


@pytest.mark.parametrize("anchors_at_once", [20_000, 7])
def test_hard_negatives(spark, rows, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    monkeypatch.setattr(hard_negatives, "VECTORS_AT_ONCE", 50)
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA), 256, keep=["label", "score"])
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 20 = 0 OR vec_id IN (45, 47)"))
    kept = [(i, whole(v, 256), label) for i, v, label, *_ in rows if whole(v, 256) is not None and label is not None]
    expected = []
    for anchor in kept:
        if anchor[0] % 20 and anchor[0] not in (45, 47):
            continue
        for score, positive in best(anchor, [r for r in kept if r[2] == anchor[2]], 5):
            near = [(s, i) for s, i in best(anchor, [r for r in kept if r[2] != anchor[2]], len(kept))
                    if 30 * score <= 100 * s <= 90 * score]
            expected += [(anchor[0], positive, rank, i, score, s) for rank, (s, i) in enumerate(near[:10], 1)]
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("chunk_rows", [16_384, 30])
def test_clusters(spark, rows, monkeypatch, chunk_rows):
    monkeypatch.setattr(clusters, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(clusters, "BLOCK", 3)  # the last block of the eight dimensions is shorter
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA), 256).where("size(vector) = 8")
    first = clusters.first_centroids(vectors, 6, 2, 8)
    found = clusters.cluster_vectors(vectors, first, 3)
    kept = [(i, whole(v, 256)) for i, v, *_ in rows if whole(v, 256) is not None and len(v) == 8]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:6]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(3):
        own = [[v for _, v in kept if nearest(v)[1] == i] for i in range(6)]
        centroids = [[sum(x) // len(x) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    places = {i: nearest(v) for i, v in kept}
    inertia = [sum(d for d, c in places.values() if c == i) for i in range(6)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == {
        i: (c, d, inertia[c], sum(inertia), digests[c]) for i, (d, c) in places.items()}


def test_no_vectors(spark, rows):
    none = whole_vectors(spark.createDataFrame(rows[40:44], SCHEMA), 256, keep=["label"])
    assert hard_negatives.hard_negatives(none, none).count() == 0
    assert clusters.cluster_vectors(none, clusters.first_centroids(none, 40, 2, 64)).count() == 0


def test_fewer_vectors_than_centroids(spark, rows):
    few = whole_vectors(spark.createDataFrame(rows[:3] + rows[:1], SCHEMA), 256)
    found = clusters.cluster_vectors(few, clusters.first_centroids(few, 40, 2, 8)).collect()
    assert sorted(r.vec_id for r in found) == [0, 0, 1, 2]
    assert all(r.distance == 0 for r in found)
