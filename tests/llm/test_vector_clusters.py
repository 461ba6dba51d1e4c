"""Clusters against a plain version with exact integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from larder.llm.vector_clusters import cluster_vectors, nearest, walsh

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds):
    kept = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector, _ in rows
        if vector is not None and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector)
    ]
    named = [row for row in kept if row[0] is not None]
    centres = [v for _, v in sorted(named, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for i in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == i]
            if own:
                centres[i] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    inertia = [sum(d for d, c in found if c == i) for i in range(len(centres))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [
        (vec_id, c, d, inertia[c], sum(inertia), names[c]) for (vec_id, _), (d, c) in zip(kept, found)
    ]


def test_clusters_equal_a_plain_version(spark):
    draw = random.Random(3)
    rows = [(i, [float(np.float32(draw.gauss(i % 5, 1))) for _ in range(64)], "x") for i in range(150)]
    rows += [(200 + i, [0.5] * 64, None) for i in range(4)]  # ties
    rows += [(300, None, "x"), (301, [], "x"), (302, [1.0] * 63, "x"), (303, [None] + [1.0] * 63, "x")]
    rows += [(304, [math.nan] + [1.0] * 63, "x"), (305, [math.inf] + [1.0] * 63, "x"), (None, [0.25] * 64, "x")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k=12, rounds=3).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, found), key=key) == sorted(plain_clusters(rows, 12, 3), key=key)


def test_search_finds_the_first_of_equal_centroids():
    centres = np.array([[5, 5, 5, 5], [1, 2, 3, 4], [1, 2, 3, 4]]) @ walsh(4).T.astype(int)
    cluster, distance = nearest(np.array([[1, 2, 3, 5]]) @ walsh(4).T.astype(int), centres)
    assert cluster.tolist() == [1] and distance.tolist() == [4]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0] * 64, "x"), (1, [1.0] * 64, "x")], SCHEMA)
    assert {(r.vec_id, r.distance, r.inertia) for r in cluster_vectors(few).collect()} == {(1, 0, 0)}
    nameless = spark.createDataFrame([(None, [1.0] * 64, "x")], SCHEMA)
    assert cluster_vectors(nameless).count() == 1
    assert cluster_vectors(few.limit(0)).count() == 0


def test_components_too_large_for_exact_sums(spark):
    with pytest.raises(Exception, match="component is beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, "x")], SCHEMA)).count()
