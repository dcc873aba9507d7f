"""Clusters of vectors around centroids, with exact integer distances.

Most distances are never computed.  The starting centroids also serve as pivots, and
every vector is stored with its distances to them.  For two pivots p and s, Ptolemy's
inequality bounds the distance of a vector v to a centroid c from below:

    d(v, c) >= |d(v, p) * d(c, s) - d(v, s) * d(c, p)| / d(p, s)

A centroid whose bound exceeds the distance to a likely one is passed over; all others
are measured.  Bounds are rounded down by more than their floating-point error, so
the result equals that of measuring every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import quoted, stored

REACH = 1 << 27         # components stay within it, so that squared distances fit 64 bits
PAIRS = 3               # pivot pairs tried for each centroid
SLACK = 1e-12           # relative error granted to a bound
ROWS = 2048             # vectors measured at a time


def grid_points(vectors: DataFrame, dims: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, point) of the usable vectors; ``point`` holds floor(scale * x) of each component."""
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("v", lambda x: F.greatest(F.lit(-REACH), F.least(F.lit(REACH), F.floor(x * scale))).cast("int"))
    return vectors.select(quoted(id_col).alias("vec_id"), quoted(vector_col).cast("array<double>").alias("v")).filter(
        (F.size("v") == dims) & usable).select("vec_id", whole.alias("point"))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the center in the same row, or to a single one."""
    gap = points.astype(np.int64) - centers
    return np.einsum("ij,ij->i", gap, gap)


def pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with their squared distance to every pivot."""
    def run(batches):
        for batch in batches:
            found = as_matrix(batch.column(1), pivots.shape[1])
            far = np.stack([squared(found, p) for p in pivots], 1).ravel()
            ends = np.arange(0, len(far) + 1, len(pivots), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, far)],
                                             names=["vec_id", "point", "to_pivots"])

    return points.mapInArrow(run, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, "
                                  "point array<int>, to_pivots array<bigint>")


def assigner(centers: np.ndarray, pivots: np.ndarray):
    """A function from points and their squared pivot distances to (cluster, squared
    distance) arrays.  Of equally near centroids the first counts."""
    k = len(centers)
    near = np.sqrt(np.stack([squared(centers, p) for p in pivots], 1).astype(float))      # centroid to pivot
    apart = np.sqrt(np.stack([squared(pivots, p) for p in pivots], 1).astype(float))
    pairs = [(p, (p + step) % k) for step in range(1, min(PAIRS, k - 1) + 1) for p in range(k)]

    def least(far: np.ndarray) -> np.ndarray:
        """Lower bound of the distance of every point to every centroid."""
        bound = np.zeros(far.shape)
        for p, s in pairs:      # the pivot that a centroid started from is the nearest to it
            if apart[p, s] > 0:
                a, b = far[:, p] * near[p, s], far[:, s] * near[p, p]
                bound[:, p] = np.maximum(bound[:, p], (np.abs(a - b) - SLACK * (a + b)) / apart[p, s] * (1 - SLACK))
        return bound

    def assign(points: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        likely = to_pivots.argmin(1)
        reached = squared(points, centers[likely])
        open_ = least(np.sqrt(to_pivots.astype(float))) <= np.sqrt(reached.astype(float))[:, None] * (1 + SLACK)
        open_[np.arange(len(points)), likely] = False
        row, center = np.nonzero(open_)
        distances = np.full(open_.shape, np.iinfo(np.int64).max)
        distances[np.arange(len(points)), likely] = reached
        distances[row, center] = squared(points[row], centers[center])
        cluster = distances.argmin(1)
        return cluster, distances[np.arange(len(points)), cluster]

    return assign


def slices(batches, dims: int, pivots: int):
    """(ids, points, squared pivot distances) of at most ROWS rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part.column(0), as_matrix(part.column(1), dims), as_matrix(part.column(2), pivots)


def moved(points: DataFrame, centers: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of their vectors."""
    dims = centers.shape[1]

    def run(batches):
        assign, n, total = assigner(centers, pivots), np.zeros(len(centers), np.int64), np.zeros(centers.shape, np.int64)
        for _, found, far in slices(batches, dims, len(pivots)):
            cluster, _ = assign(found, far)
            n += np.bincount(cluster, minlength=len(n))
            np.add.at(total, cluster, found)
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.ravel()) for x in (cluster, place, total, np.broadcast_to(n[:, None], total.shape))],
            names=["cluster", "place", "total", "n"])

    sums = points.mapInArrow(run, "cluster bigint, place bigint, total bigint, n bigint").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).filter("n > 0")
    after = centers.copy()
    for row in sums.toLocalIterator():      # one row for each component of each centroid
        after[row.cluster, row.place] = int(row.total) // row.n
    return after


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: float = 64.0,
              id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per usable vector.

    Vectors with another number of components than ``dims``, or with a null, NaN or
    infinite one, are left out.  Components become floor(scale * x), held within
    +-2^27.  The ``k`` vectors with the smallest SHA-256 of "1:<id>" start as
    centroids 0, 1, ...; with fewer vectors there are fewer centroids.  Each round
    assigns every vector to the nearest centroid and moves centroids to the floor of
    their mean; empty ones stay.  ``distance`` is squared, and inertia is its sum over
    the cluster and over all.  Repeated rows count as often as they occur, rows
    without an id take part, other columns are ignored, and an empty table gives an
    empty result."""
    points = grid_points(vectors, dims, scale, id_col, vector_col)
    text = F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = points.orderBy(F.sha2(text, 256), "point").limit(k).select("point").collect()
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("bigint").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256"))
    pivots = np.array([r.point for r in first], np.int64)
    held = stored(pivot_distances(points, pivots), "points")
    centers = pivots
    for _ in range(rounds):
        centers = moved(held, centers, pivots)

    def run(batches):
        assign = assigner(centers, pivots)
        for ids, found, far in slices(batches, dims, len(pivots)):
            cluster, distance = assign(found, far)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = stored(held.mapInArrow(run, f"vec_id {held.schema['vec_id'].dataType.simpleString()}, "
                                           "cluster int, distance bigint"), "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    known = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest())
             for c, total in inertia.items()]       # one row per centroid
    about = held.sparkSession.createDataFrame(
        known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
