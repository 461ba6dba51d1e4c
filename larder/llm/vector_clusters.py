"""Cluster vectors around centroids with a progressive Walsh-Hadamard search.

Vectors become integers and are transformed once. The transform keeps squared
distances, times the vector length, so centroids are compared coefficient by
coefficient, coarse ones first: the sum so far never exceeds the distance, and a
centroid whose sum is beyond a distance already known drops out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.work import stored

# Components are whole numbers up to this size, so that all sums below are exact.
LARGEST = 1 << 24

# Vectors compared at once.
CHUNK = 4096


def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows with few sign changes first."""
    matrix = np.ones((1, 1))
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    if len(matrix) != size:
        raise ValueError("vectors need a power of two of components")
    return matrix[np.argsort((np.diff(matrix) != 0).sum(1), kind="stable")]


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroid nearest to each point, the first of equal ones, and its squared
    distance; both sides are transformed, and so is the distance."""
    size = points.shape[1]
    width = max(size // 16, 1)
    sums = ((points[:, None, :width] - centres[None, :, :width]) ** 2).sum(2)
    # One distance in full bounds the search.
    bound = ((points - centres[sums.argmin(1)]) ** 2).sum(1)
    point, centre = np.nonzero(sums <= bound[:, None])
    sums = sums[point, centre]
    while width < size:
        band = slice(width, 2 * width)
        sums += ((points[point, band] - centres[centre, band]) ** 2).sum(1)
        alive = sums <= bound[point]
        point, centre, sums = point[alive], centre[alive], sums[alive]
        width *= 2
    order = np.lexsort((centre, sums, point))
    first = order[np.searchsorted(point[order], np.arange(len(points)))]
    return centre[first], sums[first]


def transformed(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and the coefficients of each vector's integers floor(scale * x).
    Vectors of another length, or with null or non-finite components, are left out."""
    matrix = walsh(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.floor(scale * batch.column("x").flatten().to_numpy().reshape(-1, size))
            if numbers.size and np.abs(numbers).max() > LARGEST:
                raise ValueError(f"a vector component is beyond {LARGEST / scale:g}")
            found = (numbers @ matrix.T).astype(np.int64)
            offsets = pa.array(np.arange(len(found) + 1) * size, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], names=["vec_id", "coefficients"])

    finite = "forall(x, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x"))
    return whole.where(f"size(x) = {size} and {finite}").mapInArrow(run, "vec_id long, coefficients array<long>")


def coefficients(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("coefficients").flatten().to_numpy().reshape(-1, size)


def cluster_sums(points: DataFrame, centres: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums of the coefficients of each centroid's vectors, by (centroid, place);
    place -1 has the number of vectors. Each task adds up its own vectors first."""
    k, size = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            values = coefficients(batch, size)
            for start in range(0, len(values), CHUNK):
                part = values[start : start + CHUNK]
                found, _ = nearest(part, centres)
                order = np.argsort(found, kind="stable")
                own, firsts = np.unique(found[order], return_index=True)
                totals[own, :size] += np.add.reduceat(part[order], firsts)
                totals[:, size] += np.bincount(found, minlength=k)
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(np.where(place == size, -1, place)), pa.array(totals[cluster, place])],
            names=["cluster", "place", "total"],
        )

    parts = points.select("coefficients").mapInArrow(run, "cluster long, place long, total long")
    summed = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    return {(row.cluster, row.place): int(row.total) for row in summed.collect()}


def moved(centroids: np.ndarray, sums: dict[tuple[int, int], int]) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    size = centroids.shape[1]
    back = walsh(size).astype(int).astype(object)
    centroids = centroids.copy()
    for cluster in range(len(centroids)):
        if n := sums.get((cluster, -1)):
            total = np.array([sums.get((cluster, place), 0) for place in range(size)], object) @ back
            centroids[cluster] = total // (size * n)
    return centroids


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """``vec_id, cluster, distance`` of each vector of ``size`` components, with
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over
    all) and ``centroid_sha256`` (of its centroid's components, joined by commas).

    Components are counted in whole steps of 1/``scale``, and all arithmetic is
    exact, so the result does not depend on how the input is split. The vectors
    whose seeded ids have the smallest hashes are the first centroids; fewer than
    ``k`` vectors give fewer clusters. Each round moves every centroid to the
    rounded-down mean of its vectors. Vectors with null or non-finite components, or
    of another length, are left out. Rows without an id are clustered but start no
    cluster; repeated rows count each. Components beyond 65,536 end the job.

    Only the centroids and their sums pass through the driver: ``k`` times ``size``
    numbers a round.
    """
    spark = vectors.sparkSession
    points = stored(transformed(vectors, size, scale))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = points.where("vec_id is not null").orderBy(drawn, "coefficients").limit(k).collect()
    if not starts:  # without ids there is no draw: take the smallest vectors
        starts = points.orderBy("coefficients").limit(k).collect()
    matrix = walsh(size)
    centroids = np.array([row.coefficients for row in starts], float).reshape(-1, size) @ matrix / size
    centroids = centroids.astype(np.int64)
    for _ in range(rounds if starts else 0):
        centroids = moved(centroids, cluster_sums(points, (centroids @ matrix.T).astype(np.int64)))
    centres = (centroids @ matrix.T).astype(np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = coefficients(batch, size)
            for start in range(0, len(values), CHUNK):
                found, distance = nearest(values[start : start + CHUNK], centres)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").slice(start, CHUNK), pa.array(found, pa.int32()), pa.array(distance // size)],
                    names=["vec_id", "cluster", "distance"],
                )

    assigned = stored(points.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
