"""Clusters of vectors against plain loops over all centroids."""

from __future__ import annotations

import hashlib

import numpy as np

from starlens.llm.vector_clusters import VantageTree, cluster_vectors, squared_distances

FIELDS = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(vectors, count, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    ids, rows = list(vectors), np.array(list(vectors.values()))
    centroids = [list(vectors[i]) for i in order[:count]]
    nearest = lambda row: min((sum((a - b) ** 2 for a, b in zip(row, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        cluster = np.array([nearest(row)[1] for row in rows.tolist()])
        for k in set(cluster.tolist()):
            own = rows[cluster == k]
            centroids[k] = [int(total) // len(own) for total in own.sum(axis=0)]
    return {i: nearest(row) for i, row in zip(ids, rows.tolist())}, centroids


def test_tree_finds_the_nearest_of_all_centroids_and_breaks_ties():
    rng = np.random.default_rng(0)
    for count, size, span in ((1, 3, 5), (2, 2, 3), (9, 2, 4), (60, 3, 4), (300, 8, 10), (17, 4, 1 << 28)):
        centroids = rng.integers(-span, span, size=(count, size))
        vectors = rng.integers(-span, span, size=(500, size))
        far = squared_distances(vectors, centroids)
        cluster, distance = VantageTree.build(centroids).nearest(vectors)
        assert (cluster == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_clusters_equal_plain_loops(spark):
    rng = np.random.default_rng(1)
    values = np.round(rng.normal(size=(400, 4)) + rng.integers(0, 3, size=(400, 1)) * 4, 1).astype(np.float32)
    values[50:90] = values[50]
    rows = [(2**53 + i, v.tolist(), None, "x") for i, v in enumerate(values)]
    odd = [(1, None, 1, ""), (2, [], 1, ""), (3, [1.0] * 5, 1, ""), (4, [1.0, None, 1.0, 1.0], 1, ""),
           (5, [float("nan")] * 4, 1, ""), (6, [float("inf"), 0.0, 0.0, 0.0], 1, ""), (7, [1e30] * 4, 1, "")]
    docs = spark.createDataFrame(rows + odd, FIELDS)
    got = cluster_vectors(docs, count=6, rounds=4, size=4).collect()
    scaled = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v, _, _ in rows}
    want, centroids = plain_clusters(scaled, 6, 4)
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want
    for r in got:
        assert r.inertia == sum(d for d, _ in want.values())
        assert r.cluster_inertia == sum(d for d, k in want.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 0.5], 1, ""), (1, [0.0, 0.5], 1, ""), (None, [9.0, 9.0], 1, "")], FIELDS)
    got = cluster_vectors(two, size=2).collect()
    assert len(got) == 3 and all(r.distance == 0 for r in got)
    assert cluster_vectors(two.limit(0), size=2).count() == 0
