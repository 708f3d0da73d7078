"""Clusters against a plain version that compares every vector with every centroid."""

import hashlib
import math
import random

import numpy as np

from opsledger.llm.centroids import SIZE, cluster_vectors, inverse, nearest, transform

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, seed=2):
    kept = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows
            if v is not None and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def assign():
        out = {}
        for i, v in kept.items():
            distance, number = min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
            out[i] = (number, distance)
        return out
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [kept[i] for i, (number, _) in found.items() if number == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    found = assign()
    return {i: (n, d, sum(e for m, e in found.values() if m == n), sum(e for _, e in found.values()), digests[n])
            for i, (n, d) in found.items()}


def test_transform_is_exact():
    rows = np.random.default_rng(1).integers(-300, 300, (50, SIZE))
    coefficients = transform(rows)
    assert (inverse(coefficients) == rows).all()
    assert ((coefficients[0] - coefficients[1]) ** 2).sum() == SIZE * ((rows[0] - rows[1]) ** 2).sum()
    assert (coefficients[:, 0] == rows.sum(axis=1)).all()


def test_search_prefers_the_first_of_equal_centroids():
    rows = np.zeros((3, SIZE), np.int64)
    centroids = np.array([[5] * SIZE, [1] * SIZE, [-1] * SIZE, [1] * SIZE])
    cluster, distance = nearest(transform(rows), transform(centroids))
    assert cluster.tolist() == [1, 1, 1] and distance.tolist() == [SIZE] * 3


def test_clusters_match_the_plain_version(spark):
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(SIZE)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)], "x") for i in range(300)]
    rows += [(1000 + i, rows[7][1], None) for i in range(20)]                   # copies
    rows += [(2000, None, "x"), (2001, [1.0] * 63, "x"), (2002, [float("nan")] * SIZE, "x"),
             (2003, [None] + [0.5] * 63, "x"), (2004, [float("inf")] + [0.5] * 63, "x"), (2005, [], "x")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=12, rounds=4)
    expected = plain_clusters(rows, 12, 4)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected


def test_few_and_no_vectors(spark):
    one = cluster_vectors(spark.createDataFrame([(4, [0.25] * SIZE, None)], SCHEMA)).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in one] == [(4, 0, 0, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
