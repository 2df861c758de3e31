"""Clusters against k-means in plain Python integers, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from vitalflow.llm import centroids


def slow_clusters(vectors, seeds, rounds, scale):
    """Cluster and squared distance of each vector."""
    ints = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    middles = [ints[i] for i in seeds]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middles))

    for _ in range(rounds):
        groups = {}
        for v in ints.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, group in groups.items():
            middles[k] = [sum(x) // len(group) for x in zip(*group)]
    return {i: nearest(v)[::-1] for i, v in ints.items()}, middles


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_same_as_plain_integers(spark, spread):
    pick = random.Random(7)
    hubs = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    vectors = {i: [x + pick.gauss(0, spread) for x in pick.choice(hubs)] for i in range(400)}
    vectors |= {400 + i: vectors[3] for i in range(150)}  # one vector many times
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id bigint, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(rows.repartition(5), "vec_id", components=6, clusters=7, rounds=4)
    expected, middles = slow_clusters(vectors, range(7), 4, 1024)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.assigned.collect()} == expected
    assert found.centroids.tolist() == middles


def test_bounds_save_distances():
    make = np.random.default_rng(2)
    hubs = make.integers(-9000, 9000, (8, 16))
    vectors = (hubs[make.integers(0, 8, 1000)] + make.integers(-50, 50, (1000, 16)))
    pivots = centroids.far_apart(vectors, 8)
    to_pivots = np.sqrt(centroids.squared_distances(vectors, pivots).astype(float))
    cluster, best, computed = centroids.nearest(vectors, to_pivots, hubs, pivots)
    every = centroids.squared_distances(vectors, hubs)
    assert (cluster == every.argmin(1)).all() and (best == every.min(1)).all()
    assert computed < 1200 < every.size


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [0.0, 0.0])], "vec_id bigint, embedding array<float>")
    found = centroids.cluster_vectors(rows, "vec_id", components=2, rounds=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.assigned.collect()) == [(0, 1, 0), (2, 0, 0), (2, 1, 0)]
    assert centroids.cluster_vectors(rows.limit(0), "vec_id", components=2).assigned.count() == 0
    with pytest.raises(Exception, match="must lie within"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], rows.schema), "vec_id", components=2)
