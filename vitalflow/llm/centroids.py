"""K-means over integer vectors, exact in every step, with a pivot table that saves distances.

The distances of every vector to a few fixed pivots are computed once and stored beside it (LAESA).
In each round the triangle inequality turns them into a lower bound on the distance to each centroid:
a centroid whose bound lies above the distance to a better one is never compared with the vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared import written

#: Squared distances of vectors within this range fit 64 bits for up to 1,024 components.
LARGEST = 1 << 25


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact, one row for each vector and one column for each point."""
    return np.stack([((vectors - point) ** 2).sum(1) for point in points], 1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid (ties: the smaller), squared distance, and how many
    distances were computed."""
    between = np.sqrt(squared_distances(centroids, pivots).astype(float))
    bounds = np.abs(to_pivots[:, None, :] - between).max(2)
    rows = np.arange(len(vectors))
    cluster = bounds.argmin(1)
    best = ((vectors - centroids[cluster]) ** 2).sum(1)
    computed, tried = len(vectors), cluster.copy()
    for k in range(len(centroids)):
        # The margin covers the rounding of square roots: no centroid is left out wrongly.
        left = rows[(tried != k) & (bounds[:, k] * (1 - 1e-9) - 1e-3 <= np.sqrt(best))]
        distance = ((vectors[left] - centroids[k]) ** 2).sum(1)
        better = (distance < best[left]) | (distance == best[left]) & (k < cluster[left])
        cluster[left[better]], best[left[better]] = k, distance[better]
        computed += len(left)
    return cluster, best, computed


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def far_apart(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` different vectors, each chosen for its large distances to those before it."""
    sample = np.unique(sample, axis=0)
    chosen, total = [0], np.zeros(len(sample))
    while len(chosen) < min(n, len(sample)):
        total += np.sqrt(squared_distances(sample, sample[chosen[-1:]])[:, 0])
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return sample[chosen]


def _with_pivots(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column("vector"))
                if np.abs(vectors).max() > LARGEST:
                    raise ValueError(f"vector components must lie within {LARGEST} after scaling")
                distances = np.sqrt(squared_distances(vectors, pivots).astype(float))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.FixedSizeListArray.from_arrays(distances.ravel(), len(pivots)).cast(pa.list_(pa.float64()))],
                    [*batch.schema.names, "to_pivots"])

    return run


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """Number and sum of the vectors nearest to each centroid, one row for each task and centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column("vector"))
                cluster, _, _ = nearest(vectors, _matrix(batch.column("to_pivots")), centroids, pivots)
                counts += np.bincount(cluster, minlength=len(centroids))
                for k in np.unique(cluster):
                    sums[k] += vectors[cluster == k].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(
            sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    return run


def _assign(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, best, _ = nearest(_matrix(batch.column("vector")), _matrix(batch.column("to_pivots")), centroids, pivots)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(best)],
                                                 ["id", "cluster", "distance"])

    return run


def next_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors; a centroid without any stays."""
    parts = table.mapInArrow(_sums(centroids, pivots), "cluster int, n bigint, sums array<bigint>")
    whole = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
             .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).where("n > 0"))
    moved = centroids.copy()
    for row in whole.collect():  # one row for each centroid and component
        moved[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return moved


class Clusters(NamedTuple):
    """``assigned``: ``id_col``, ``cluster`` and squared ``distance`` of every vector."""

    assigned: DataFrame
    centroids: np.ndarray


def cluster_vectors(vectors: DataFrame, seed_order: str, id_col: str = "vec_id", vector_col: str = "embedding",
                    components: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10, pivots: int = 16,
                    pivot_sample: int = 512) -> Clusters:
    """K-means over ``floor(scale * x)`` of every component ``x``.

    The first centroids are the vectors that come first by the SQL expression ``seed_order`` (ties:
    by the vector, so that the rows' order does not matter). With fewer vectors than ``clusters``,
    each is a centroid. Vectors that are NULL, have another number of components or hold a NULL,
    NaN or infinite one are left out. Rows with a NULL id and repeated rows count like any other.
    The pivots come from a sample of ``pivot_sample`` vectors; they change speed, never results.
    """
    vector = F.col(vector_col)
    whole = F.coalesce((F.size(vector) == components) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = written(vectors.where(whole).select(F.col(id_col).alias("id"), F.expr(seed_order).alias("seed"), scaled.alias("vector")), "vectors")
    first = rows.orderBy(F.col("seed").asc_nulls_last(), "vector").limit(max(pivot_sample, clusters)).select("vector").collect()
    sample = np.array([row["vector"] for row in first], np.int64).reshape(-1, components)
    centroids = sample[:clusters]
    if not len(sample):
        return Clusters(rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids)
    fixed = far_apart(sample, pivots)
    table = written(rows.select("id", "vector").mapInArrow(
        _with_pivots(fixed), f"id {rows.schema['id'].dataType.simpleString()}, vector array<bigint>, to_pivots array<double>"), "pivot-table")
    for _ in range(rounds):
        centroids = next_centroids(table, centroids, fixed)
    assigned = table.select("id", "vector", "to_pivots").mapInArrow(
        _assign(centroids, fixed), f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance bigint")
    return Clusters(written(assigned.withColumnRenamed("id", id_col), "clusters"), centroids)
