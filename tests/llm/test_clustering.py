"""Clusters equal plain k-means that compares every vector in every round."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from mercato.llm.clustering import cluster_vectors, clustered_embeddings, rescan_expired, squared_distances
from tests.conftest import data_dir


def plain_k_means(rows: list[tuple], clusters: int, rounds: int, dimensions: int, scale: int) -> list[tuple]:
    """Sorted (vec_id, cluster, distance, inertia of the cluster, inertia, centroid) by full scans in whole numbers."""
    fits = lambda v: v is not None and len(v) == dimensions and all(x is not None and abs(x) * scale < 2**27 for x in v)
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if fits(v)]
    digest = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in sorted(kept, key=digest)[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, nearest(v), v) for i, v in kept]
    distances = [(i, c, far(v, centroids[c])) for i, c, v in found]
    inertia = [sum(d for _, c, d in distances if c == k) for k in range(len(centroids))]
    return sorted(((i, c, d, inertia[c], sum(inertia), centroids[c]) for i, c, d in distances), key=repr)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd_vectors() -> list[tuple]:
    rng = random.Random(4)
    groups = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(groups)]) for i in range(400)]
    copies = [(i, [0.25, -0.5, 0.125, 0.0]) for i in range(400, 600)]  # a third of all rows
    odd = [(None, [0.1, 0.2, 0.3, 0.4]), (601, None), (602, []), (603, [1.0] * 3), (604, [math.nan] + [0.0] * 3)]
    odd += [(605, [math.inf] + [0.0] * 3), (606, [None] + [0.0] * 3), (607, [0.0] * 4), (5, rows[5][1]), (608, [1e30] * 4)]
    return rows + copies + odd


def test_clusters_equal_plain_k_means(spark, odd_vectors):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in odd_vectors], "vec_id long, vector array<double>, cluster string")
    got = cluster_vectors(vectors, clusters=6, rounds=7, dimensions=4, scale=100)
    assert rows_of(got) == plain_k_means(odd_vectors, 6, 7, 4, 100)


@pytest.mark.parametrize("clusters", [1, 9])
def test_few_vectors_and_ties(spark, clusters):
    rows = [(1, [0.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0]), (5, [-3.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    assert rows_of(cluster_vectors(vectors, clusters, 3, 2, 1)) == plain_k_means(rows, clusters, 3, 2, 1)
    assert cluster_vectors(vectors.limit(0), clusters).collect() == []


def test_only_expired_vectors_are_scanned():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(0, 100, (500, 3)), rng.integers(900, 1000, (500, 3))])
    centroids = np.array([[50, 50, 50], [950, 950, 950]])
    heaps, changes = rescan_expired(vectors, None, centroids, np.zeros(2))
    assert changes[:, 0].tolist() == [500, 500]
    before = [sorted(h) for h in heaps]
    heaps, changes = rescan_expired(vectors, heaps, centroids + 5, np.full(2, 20.0))
    assert not changes.any() and [sorted(h) for h in heaps] == before
    heaps, _ = rescan_expired(vectors, heaps, centroids[::-1], np.full(2, 4000.0))
    assert [len(h) for h in heaps] == [500, 500] and {row for _, row in heaps[0]} == set(range(500, 1000))
    assert squared_distances(vectors[:1], centroids).tolist() == [[int(((vectors[0] - c) ** 2).sum()) for c in centroids]]


def test_embeddings_of_a_folder(spark):
    folder = data_dir("odd")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected = plain_k_means([tuple(r) for r in table], 8, 10, 64, 1024)
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    assert rows_of(clustered_embeddings(spark, folder)) == sorted(((*r[:5], digest(r[5])) for r in expected), key=repr)
