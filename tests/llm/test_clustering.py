"""Integer k-means against a loop over all centroids, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from pryframe.llm import clustering


def test_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(1)
    for many in (1, 2, 7, 40):
        centroids = rng.integers(-4, 5, (many, 3))  # close together: many ties and equal centroids
        points = rng.integers(-6, 7, (500, 3))
        cluster, distance = clustering.Neighbours(centroids).nearest(points)
        every = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (cluster == every.argmin(axis=1)).all()
        assert (distance == every.min(axis=1)).all()


def _plain(vectors, clusters, rounds, seed):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        found = {i: nearest(v)[1] for i, v in kept.items()}
        for n in range(len(centroids)):
            mine = [kept[i] for i in kept if found[i] == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    found = {i: nearest(v) for i, v in kept.items()}
    total = sum(d for d, _ in found.values())
    return {
        (i, n, d, sum(e for e, m in found.values() if m == n), total, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
        for i, (d, n) in found.items()
    }


def test_clusters_equal_a_plain_loop(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 5, 0.6) for _ in range(64)]) for i in range(150)]
    rows += [(200, None), (201, []), (202, [0.5] * 63), (203, [0.5] * 63 + [None]), (204, [0.5] * 63 + [float("nan")]), (205, [0.5] * 63 + [float("inf")])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    for clusters in (1, 6):
        out = clustering.cluster_vectors(vectors, clusters, rounds=4, seed=9)
        assert {tuple(r) for r in out.collect()} == _plain(rows, clusters, 4, 9)


def test_no_vectors_few_vectors_and_repeated_ones(spark):
    kind = "vec_id long, embedding array<float>"
    assert clustering.cluster_vectors(spark.createDataFrame([], kind), 3, 2, 0).count() == 0
    rows = [(1, [0.0] * 64), (1, [0.0] * 64), (None, [1e30] * 64)]
    out = clustering.cluster_vectors(spark.createDataFrame(rows, kind), 3, 2, 0).collect()
    assert len(out) == 3 and {r["vec_id"] for r in out} == {1, None}
