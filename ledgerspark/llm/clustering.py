"""Centroid clustering of whole-number vectors with scalar lookup tables.

Each component of a vector takes one of few integer values. In every round the squared difference to
each centroid is worked out once for each dimension and value that occurs in a block of vectors; a
distance is then the sum of one table entry per dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import map_batches, stored
from ledgerspark.llm.vectors import matrix, whole_vectors

BLOCK_ROWS = 4096


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of each vector to each centroid."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T, strict=True):
        occurring, place = np.unique(values, return_inverse=True)
        total += ((occurring[:, None] - centres) ** 2)[place]
    return total


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows with their vectors, nearest centroids (the first of equally near ones) and distances."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(first, BLOCK_ROWS)
            vectors = matrix(block["vector"], centroids.shape[1])
            distances = squared_distances(vectors, centroids)
            near = distances.argmin(axis=1)
            yield block, vectors, near, distances[np.arange(len(near)), near]


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of the vectors nearest to each; unused ones stay."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of each sum counts the vectors.
        sums = np.zeros((k, size + 1), np.int64)
        for _, rows, near, _ in _nearest(batches, centroids):
            order = np.argsort(near, kind="stable")
            used, first = np.unique(near[order], return_index=True)
            sums[used, :size] += np.add.reduceat(rows[order], first, axis=0)
            sums[used, size] += np.diff(np.append(first, len(near)))
        cluster, place = np.nonzero(sums)
        yield pa.record_batch([pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums[cluster, place])],
                              ["cluster", "place", "part"])

    parts = map_batches(vectors.select("vector"), add_up, "cluster int, place int, part long")
    total = np.zeros((k, size + 1), np.int64)
    for row in parts.groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect():  # k * (size + 1) rows at most
        total[row["cluster"], row["place"]] = row["total"]
    moved = total[:, :size] // np.maximum(total[:, size:], 1)
    return np.where(total[:, size:] > 0, moved, centroids)


def first_centroids(vectors: DataFrame, k: int, seed: int, size: int) -> np.ndarray:
    """The vectors of the ``k`` ids with the smallest hash of ``seed:id``; fewer if there are fewer vectors."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([row["vector"] for row in rows], np.int64).reshape(-1, size)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 0, size: int = 64) -> DataFrame:
    """``vectors (vec_id, vector)`` as ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    ``distance`` is the squared distance to the nearest centroid, in whole numbers (see ``whole_vectors``, which
    also says which rows are left out); the inertias are its sums over the cluster and over all rows.
    Equal vectors share a cluster and repeated ids give repeated rows. With fewer than ``k`` vectors each starts
    a cluster; an empty table gives no rows. Other columns are ignored.
    """
    rows = stored(whole_vectors(vectors.select(F.col("vec_id").cast("long"), "vector"), size), "vectors")
    centroids = first_centroids(rows, k, seed, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, near, distance in _nearest(batches, centroids):
            yield pa.record_batch([block["vec_id"], pa.array(near.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(map_batches(rows, assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    figures = [(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()]
    clusters = rows.sparkSession.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
