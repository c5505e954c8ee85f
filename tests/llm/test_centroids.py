"""Clusters of small made-up vectors against plain rounds of whole-number arithmetic."""

import math

import numpy as np
from pyspark.sql import functions as F

from pointerflow.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_rounds(points, count, rounds):
    """Centroids and clusters by comparing every vector with every centroid."""
    found = [list(p) for p in points[:count]]
    for turn in range(rounds + 1):
        apart = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in found] for p in points]
        nearest = [row.index(min(row)) for row in apart]
        if turn < rounds:
            for n in set(nearest):
                own = [p for p, m in zip(points, nearest) if m == n]
                found[n] = [sum(values) // len(own) for values in zip(*own)]
    return found, [(n, row[n]) for n, row in zip(nearest, apart)]


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(4)
    rows = [(centre + rng.standard_normal(6) * rng.choice([0.01, 1])).tolist()
            for centre in rng.standard_normal((5, 6)) * 3 for _ in range(40)]
    rows = [rows[0], [0.5] * 6, [-0.5] * 6, *rows, [0.0] * 6, [0.0] * 6, rows[7], [1e4] * 6]
    table = [(i, row, "clash") for i, row in enumerate(rows)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0] * 5, ""), (903, [None] + [1.0] * 5, ""), (904, [math.nan] + [1.0] * 5, ""),
           (905, [math.inf] * 6, ""), (906, [1e300] * 6, "")]
    vectors = centroids.whole_numbers(spark.createDataFrame(table + odd, SCHEMA), 6, 1024)
    found, points = centroids.cluster(vectors, F.format_string("%09d", "vec_id"), 4, 6)
    expected, nearest = plain_rounds([[math.floor(1024 * x) for x in row] for row in rows], 4, 6)
    assert points.tolist() == expected
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == dict(enumerate(nearest))


def test_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3000, 3000, (300, 3))
    vectors[:50] //= 1000
    found = centroids.Centroids(vectors[40:60], vectors[:8])
    exact = np.square(vectors[:, None] - found.points).sum(axis=2)
    bounds = found.bounds(centroids.distances(vectors, found.pivots))
    assert (bounds <= exact).all() and (bounds > 0.5 * exact).mean() > 0.2


def test_fewer_vectors_than_centroids_and_none_at_all(spark):
    for rows in ([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [0.0, 2.0], "")], []):
        vectors = centroids.whole_numbers(spark.createDataFrame(rows, SCHEMA), 2, 1)
        found, points = centroids.cluster(vectors, F.col("vec_id"), 8, 3)
        assert sorted(r.distance for r in found.collect()) == [0] * len(rows) and len(points) == len(rows)
