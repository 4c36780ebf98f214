"""k-means over whole numbers against a plain version."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import clusters


def plain(rows, count, rounds):
    """Assignments, squared distances and centroids of k-means that compares every vector with every centroid."""
    order = sorted(rows, key=lambda r: r[0])
    vectors = np.array([v for _, v in order], np.int64)
    centroids = vectors[:count].copy()
    for _ in range(rounds):
        nearest = ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)
        for c in set(nearest.tolist()):
            own = vectors[nearest == c]
            centroids[c] = [int(s) // len(own) for s in own.sum(0)]
    apart = ((vectors[:, None] - centroids) ** 2).sum(2)
    return {key: (int(a.argmin()), int(a.min())) for (key, _), a in zip(order, apart)}, centroids.tolist()


@pytest.mark.parametrize("spread, count", [(3, 5), (1000, 4), (0, 3)])
def test_equals_a_plain_version(spark, spread, count):
    draw = np.random.default_rng(spread)
    rows = [(i, draw.integers(-spread, spread + 1, 6).tolist()) for i in range(400)]  # a small spread gives many ties
    df = spark.createDataFrame(rows, "key int, v array<int>").repartition(7)
    found = clusters.cluster(df, F.col("key"), "v", clusters=count, rounds=4, pivots=3, pivot_sample=20).collect()
    expected, centroids = plain(rows, count, 4)
    assert {r.key: (r.cluster.number, r.cluster.distance) for r in found} == expected
    total = sum(d for _, d in expected.values())
    for r in found:
        assert r.cluster.centroid == centroids[r.cluster.number] and r.cluster.total_inertia == total
        assert r.cluster.inertia == sum(d for n, d in expected.values() if n == r.cluster.number)


def test_bounds_never_rule_out_the_nearest():
    draw = np.random.default_rng(1)
    vectors, centroids = draw.integers(-(2**27), 2**27, (500, 8)), draw.integers(-(2**27), 2**27, (9, 8))
    pivots = clusters.spread_out(vectors[:50], 4)
    number, distance = clusters.nearest_centroids(vectors, clusters.to_pivots(vectors, pivots), centroids, pivots)
    apart = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (number == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_odd_vectors_and_columns(spark):
    vectors = [[0.5, -0.25], [0.5, -0.25], None, [], [1.0], [None, 1.0], [math.nan, 0.0], [math.inf, 0.0], [1e300, -1e300], [-0.0001, 0.0]]
    rows = [(i if i else None, v, 7, i) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "key int, v array<double>, number int, _known int")
    whole = clusters.whole_vectors(df, "v", 2, 1024)
    assert {r["_known"]: r.v for r in whole.collect()} == {0: [512, -256], 1: [512, -256], 8: [2**27, -(2**27)], 9: [-1, 0]}
    found = clusters.cluster(whole, clusters.start_hash(3, F.col("key")), "v", clusters=8, rounds=2).collect()
    assert sorted((r["_known"], r.number) for r in found) == [(0, 7), (1, 7), (8, 7), (9, 7)]
    assert len({r.cluster.number for r in found}) == 3
    assert clusters.cluster(whole.limit(0), F.col("key"), "v").count() == 0
