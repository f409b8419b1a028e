"""Exact k-means on whole-number vectors, with centroids filtered by distances to pivots.

The distances of a vector to a few fixed pivots are worked out once.  They place it
as the apex of a simplex over the pivots, in a space of few dimensions.  There the
distance between two apexes bounds the true one from below, and the distance to the
other apex mirrored in the pivots' plane bounds it from above.  Only centroids that
these bounds leave possible are compared in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.shared import saved
from tunemart.llm.text import list_array

PIVOTS = 16
# A pivot has to stand out of the plane of those before it by this share of its distance.
LEAST_HEIGHT = 0.1
# Bounds are loosened by this share of the largest squared distance, for rounding.
SLACK = 1e-9
# Up to this size of a component, squared distances of a thousand components fit into 64 bits.
LARGEST = 1 << 25


@dataclass(frozen=True)
class Simplex:
    """Pivots (one per row) and their corners: a lower triangular matrix with a first row of zeros."""

    pivots: np.ndarray
    corners: np.ndarray

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """The apex of each vector; its last coordinate is the height over the pivots' plane."""
        squares = np.stack([((vectors - pivot) ** 2).sum(axis=1) for pivot in self.pivots], axis=1).astype(np.float64)
        return _apexes(self.corners, squares)


def _apexes(corners: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Coordinates of points with the given squared distances to the corners."""
    base = corners[1:]
    sides = (squares[:, :1] + (base**2).sum(axis=1) - squares[:, 1:]) / 2
    inside = np.linalg.solve(base, sides.T).T if len(base) else sides
    height = np.sqrt(np.maximum(squares[:, 0] - (inside**2).sum(axis=1), 0))
    return np.column_stack([inside, height])


def simplex(candidates: np.ndarray) -> Simplex:
    """A simplex over the candidates, without those in or near the plane of earlier ones, such as copies."""
    pivots, corners = candidates[:1], np.zeros((1, 0))
    for candidate in candidates[1:]:
        squares = ((pivots - candidate) ** 2).sum(axis=1).astype(np.float64)
        apex = _apexes(corners, squares[None])[0]
        if apex[-1] > LEAST_HEIGHT * np.sqrt(squares[0]):
            pivots = np.vstack([pivots, candidate])
            corners = np.vstack([np.column_stack([corners, np.zeros(len(corners))]), apex])
    return Simplex(pivots, corners)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the smaller number of equally near ones) and its squared distance."""
    plane = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    lower = plane + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    upper = plane + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    slack = SLACK * max(upper.max(), 1.0)
    possible = lower <= upper.min(axis=1, keepdims=True) + slack
    best, least = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        at = np.flatnonzero(possible[:, number])
        distances = ((vectors[at] - centroid) ** 2).sum(axis=1)
        closer = distances < least[at]
        best[at[closer]], least[at[closer]] = number, distances[closer]
    return best, least


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _with_apexes(batches: Iterator[pa.RecordBatch], over: Simplex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            vectors = _matrix(batch.column("vector"), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, list_array(over.apexes(vectors), pa.float64())], ["vec_id", "vector", "apex"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, over: Simplex) -> Iterator[pa.RecordBatch]:
    centres = over.apexes(centroids)
    for batch in batches:
        if len(batch):
            cluster, distance = nearest(_matrix(batch.column("vector"), np.int64), _matrix(batch.column("apex"), np.float64), centroids, centres)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, over: Simplex) -> Iterator[pa.RecordBatch]:
    """One row per cluster and task: how many vectors it has there, and their sum."""
    centres, counts, sums = over.apexes(centroids), np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for batch in batches:
        if len(batch):
            vectors = _matrix(batch.column("vector"), np.int64)
            cluster, _ = nearest(vectors, _matrix(batch.column("apex"), np.float64), centroids, centres)
            for number in np.unique(cluster):
                counts[number] += (cluster == number).sum()
                sums[number] += vectors[cluster == number].sum(axis=0)
    found = np.flatnonzero(counts)
    if len(found):
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found]), list_array(sums[found], pa.int64())], ["cluster", "rows", "sums"])


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Group whole-number vectors around centroids that move for a fixed number of rounds.

    ``vectors`` has vec_id and vector (array<bigint>), all of one length and without
    nulls; more columns are ignored.  The first centroids are the vectors whose text
    "seed:vec_id" has the smallest sha256; rows with equal or missing ids follow in
    order of their components, missing ids last.  Each round assigns every vector to
    its nearest centroid and moves the centroids to the floor of their vectors' mean;
    one without vectors stays.  Ties go to the smaller number.

    Returns one row per vector: vec_id, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over its cluster and over all) and centroid (its
    components).  With fewer vectors than ``clusters`` each one starts a cluster; no
    vector gives no row.  A component beyond LARGEST raises an error, as distances
    would not be exact.

    Tasks return sums per cluster; the driver holds the centroids and pivots only.
    """
    spark = vectors.sparkSession
    too_large = F.exists("vector", lambda x: F.abs(x) > LARGEST)
    vectors = saved(vectors.select("vec_id", F.when(too_large, F.raise_error(F.lit("a component is too large")).cast("array<bigint>")).otherwise(F.col("vector")).alias("vector")), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(max(clusters, PIVOTS)).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    first = np.array([row[0] for row in first], np.int64)
    over, centroids = simplex(first[:PIVOTS]), first[:clusters]
    kind = vectors.schema["vec_id"].dataType.simpleString()
    placed = saved(vectors.mapInArrow(partial(_with_apexes, over=over), f"vec_id {kind}, vector array<bigint>, apex array<double>"), "vectors-with-apexes")
    size = centroids.shape[1]
    for _ in range(rounds):
        parts = placed.mapInArrow(partial(_sums, centroids=centroids, over=over), "cluster int, rows bigint, sums array<bigint>")
        moved = parts.groupBy("cluster").agg(F.sum("rows"), *(F.sum(F.col("sums")[k]) for k in range(size))).collect()
        centroids = centroids.copy()
        for number, rows, *sums in moved:
            centroids[number] = [total // rows for total in sums]
    found = saved(placed.mapInArrow(partial(_assigned, centroids=centroids, over=over), f"vec_id {kind}, cluster int, distance bigint"), "assigned-vectors")
    inertia = {row[0]: row[1] for row in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = spark.createDataFrame(
        [(number, total, sum(inertia.values()), centroids[number].tolist()) for number, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row per cluster.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
