"""Clustering of integer vectors around centroids, exact and repeatable, with Ptolemaic pivots.

A few fixed vectors serve as pivots, and every vector's distances to them are
computed once.  Ptolemy's inequality, ``d(x, c) * d(p, q) >= |d(x, p) *
d(c, q) - d(x, q) * d(c, p)|``, then bounds the distance between a vector and
a centroid from below without looking at the vector again.  Bounds are
rounded down, so a centroid is only passed over if it is surely farther away
than the nearest one so far; all others are compared in whole numbers.

Each round reads all vectors and returns one row of sums per cluster and
task.  Only the centroids are kept by the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointerflow.functions.shipping import ship_by_value
from pointerflow.sources.shared import keep

# Pivots 0 and 1 form a pair, as do 2 and 3, and so on.
PIVOTS = 8
# Components from this size on could make a squared distance exceed 64 bits.
LARGEST = 1 << 27
# Relative error allowed for in a bound, far above that of double precision.
MARGIN = 1e-12


def whole_numbers(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id, vector``: embeddings (vec_id, embedding) times ``scale``, rounded down.

    Vectors of another length are left out, as are those with a component
    that is null, not finite, or ``LARGEST`` or more once scaled.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.when(
        F.abs(x.cast("double")) * scale < LARGEST, x.cast("double") * scale)).cast("int"))
    return vectors.where(F.size("embedding") == length).select("vec_id", scaled.alias("vector")) \
        .where(~F.exists("vector", lambda x: x.isNull()))


def distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each of ``vectors`` to each of ``others``; exact but for the last square root."""
    squares = [np.square(vectors - other).sum(axis=1) for other in others]
    return np.sqrt(np.stack(squares, axis=1).astype(np.float64)) if squares else np.zeros((len(vectors), 0))


@dataclass
class Centroids:
    """Centroids and pivots (rows of 64-bit whole numbers), and the distances between them."""

    points: np.ndarray
    pivots: np.ndarray

    def __post_init__(self) -> None:
        self.to_pivots = distances(self.points, self.pivots)
        self.apart = distances(self.pivots, self.pivots)

    def bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """For vectors with known distances to the pivots: squares that their distances to the centroids reach."""
        found = np.zeros((len(to_pivots), len(self.points)))
        for p in range(0, len(self.pivots) - 1, 2):
            if self.apart[p, p + 1] > 0:
                a = to_pivots[:, p, None] * self.to_pivots[:, p + 1]
                b = to_pivots[:, p + 1, None] * self.to_pivots[:, p]
                np.maximum(found, (np.abs(a - b) - MARGIN * (a + b)) / self.apart[p, p + 1], out=found)
        return np.square(found) * (1 - MARGIN)

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smallest of several, and its squared distance."""
        bounds = self.bounds(to_pivots)
        cluster = bounds.argmin(axis=1)
        best = np.square(vectors - self.points[cluster]).sum(axis=1)
        guess = cluster.copy()
        for number, point in enumerate(self.points):
            rows = np.flatnonzero((bounds[:, number] <= best) & (guess != number))
            found = np.square(vectors[rows] - point).sum(axis=1)
            nearer = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
            cluster[rows[nearer]], best[rows[nearer]] = number, found[nearer]
        return cluster, best


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``to_pivots``, the distances to all pivots."""

    def measure(column: pa.Array) -> pa.Array:
        return pa.array(list(distances(matrix(column, np.int64), pivots)), pa.list_(pa.float64()))

    return vectors.withColumn("to_pivots", F.arrow_udf(measure, "array<double>")("vector"))


def moved(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids.points), np.zeros(len(centroids.points), np.int64)
        for batch in batches:
            rows = matrix(batch.column("vector"), np.int64)
            cluster, _ = centroids.nearest(rows, matrix(batch.column("to_pivots"), np.float64))
            np.add.at(sums, cluster, rows)
            counts += np.bincount(cluster, minlength=len(counts))
        number, place = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([
            pa.array(number), pa.array(place), pa.array(sums.ravel()), pa.array(np.repeat(counts, sums.shape[1])),
        ], ["cluster", "place", "total", "members"])

    parts = vectors.mapInArrow(add_up, "cluster bigint, place bigint, total bigint, members bigint")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "members")]
    points = centroids.points.copy()
    for row in parts.groupBy("cluster", "place").agg(*exact).collect():
        if row["members"]:
            points[row["cluster"], row["place"]] = int(row["total"]) // int(row["members"])
    return points


def assigned(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector: its nearest centroid and the squared distance."""

    def assign(vector: pa.Array, to_pivots: pa.Array) -> pa.Array:
        cluster, distance = centroids.nearest(matrix(vector, np.int64), matrix(to_pivots, np.float64))
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                          ["cluster", "distance"])

    found = F.arrow_udf(assign, "struct<cluster: int, distance: bigint>")("vector", "to_pivots")
    return vectors.select("vec_id", found.alias("_found")).select("vec_id", "_found.*")


def cluster(vectors: DataFrame, starts: Column, count: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, vector), whole numbers of equal length, in ``rounds`` rounds.

    The ``count`` vectors with the smallest ``starts`` are the first
    centroids, and the pivots.  Returns ``vec_id, cluster, distance`` (squared)
    of every vector, and the last centroids.  Equal vectors and vectors as
    near to several centroids go to the centroid with the smallest number.
    """
    vectors = keep(vectors)
    first = vectors.orderBy(starts.asc_nulls_last(), "vector").limit(max(count, PIVOTS)).collect()
    points = np.array([row["vector"] for row in first], np.int64)
    if not len(points):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), points
    pivots, points = points[:PIVOTS], points[:count]
    measured = keep(with_pivot_distances(vectors, pivots))
    for _ in range(rounds):
        points = moved(measured, Centroids(points, pivots))
    return assigned(measured, Centroids(points, pivots)), points


ship_by_value(__name__)
