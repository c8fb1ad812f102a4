"""Centroid clusters against plain loops over all vectors and centroids; all vectors are made up for the tests."""

import hashlib

import numpy as np

from carepath.llm.clustering import EncodedBatch, centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(ids, whole, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), whole[i]))
    centroids = [whole[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in whole:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    found = [nearest(v) for v in whole]
    inertia = [sum(d for d, k in found if k == cluster) for cluster in range(len(centroids))]
    return [(i, k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, (d, k) in zip(ids, found)]


def test_equals_plain_loops(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.standard_normal((250, 6)), 1).astype(np.float32)   # rounded, so that subvectors and distances repeat
    x[100:160] = x[5]
    ids = [i % 240 for i in range(250)]
    rows = [(i, [float(c) for c in v], "clash") for i, v in zip(ids, x)]
    odd = [(900, None, ""), (901, [float("nan")] * 6, ""), (902, [None] * 6, ""), (903, [], ""), (904, [1.0] * 5, "")]
    got = centroid_clusters(spark.createDataFrame(rows + odd, SCHEMA), clusters=9, rounds=4, dimensions=6).collect()
    whole = np.floor(x.astype(np.float64) * 256).astype(int).tolist()
    assert sorted(map(tuple, got)) == sorted(plain_clusters(ids, whole, 9, 4))


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 0.0], ""), (None, [5.0, 0.0], ""), (2, [1.0, 0.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = centroid_clusters(table, dimensions=2).collect()
    assert {r.vec_id: r.distance for r in got} == {1: 0, 2: 0, None: 0}
    assert len({r.cluster for r in got}) == 2
    empty = centroid_clusters(table.limit(0), dimensions=2)
    assert empty.count() == 0 and empty.schema == centroid_clusters(table, dimensions=2).schema


def test_batch_is_encoded_without_loss():
    x = np.random.default_rng(7).integers(-3, 3, (500, 5))
    encoded = EncodedBatch(x)
    assert (np.concatenate([entries[codes] for entries, codes in encoded.parts], axis=1) == x).all()
