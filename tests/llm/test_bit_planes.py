from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm.bit_planes import cluster_vectors, dot_products, pack, unpack


def test_planes_hold_integers_and_their_dot_products():
    draw = np.random.default_rng(1)
    points = draw.integers(-(1 << 20), 1 << 20, (50, 64))
    words = pack(points, 21)
    assert (unpack(words) == points).all() and (dot_products(words, words[7]) == points @ points[7]).all()


def clustered(rows, k, rounds, seed):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64
            and all(x is not None and math.isfinite(x) and abs(x) < 131072 for x in v)]
    kept.sort(key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))
    points = np.array([v for _, v in kept])
    centres = points[:k].copy()

    def assigned():
        squared = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        return squared.argmin(axis=1), squared.min(axis=1)

    for _ in range(rounds):
        cluster, _ = assigned()
        for c in set(cluster):
            centres[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    cluster, distance = assigned()
    return Counter((i, c, d, distance[cluster == c].sum(), distance.sum(), hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest())
                   for (i, _), c, d in zip(kept, cluster.tolist(), distance.tolist()))


@pytest.mark.parametrize("scale", [0.2, 3000.0])
def test_clusters_match_plain_arithmetic(spark, scale):
    draw = np.random.default_rng(5)
    vectors = np.float32(draw.normal(size=(300, 64)) * scale).tolist()
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [float("nan")] + [0.5] * 63, [float("inf")] + [0.5] * 63, [1e30] + [0.5] * 63, [0.0] * 64]
    rows = list(enumerate(vectors + [vectors[0]] * 150 + odd)) + [(3, vectors[3])]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id bigint, embedding array<float>, cluster int, planes int")
    found = Counter(tuple(r) for r in cluster_vectors(frame).collect())
    assert found == clustered(rows, 8, 10, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5] * 64), (2, [-0.5] * 64)], "vec_id bigint, embedding array<float>")
    assert sorted((r.vec_id, r.distance, r.inertia) for r in cluster_vectors(frame).collect()) == [(1, 0, 0), (2, 0, 0)]
    assert cluster_vectors(frame.limit(0)).count() == 0
