"""Clusters of vectors around centroids, with distances estimated from a VA-file.

Vectors become points of whole numbers, so that sums and distances are exact and
every run gives the same clusters. Beside each point stands its approximation:
the cell, one of sixteen, in which each component lies (four bits each).

For a set of centroids, tables give the least and the greatest squared distance
from each cell to each centroid, component by component. Added up over a point's
cells they bound its distance to every centroid. A centroid whose least distance
exceeds another's greatest cannot be the nearest. Only where more than one is
left are the point itself and its exact distances looked at.

Points stay where they are. A round sends the centroids to them and brings back
one sum per cluster and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read
from stockroom.session import saved

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
CELLS = 16
LARGEST = 1 << 27  # of a point's components; squared distances then fit in 64 bits


def cell_edges(points: DataFrame, dimensions: int) -> np.ndarray:
    """Edges of the cells of every component, from its least value to one above
    its greatest, with about as many points in each cell."""
    shares = [i / CELLS for i in range(1, CELLS)]
    value = [F.col("point")[i] for i in range(dimensions)]
    row = points.agg(
        F.array(*(F.array(F.min(v), F.max(v) + 1) for v in value)), F.array(*(F.percentile_approx(v, shares, 1000) for v in value))
    ).first()
    return np.sort(np.hstack([np.array(row[0]), np.array(row[1])]), axis=1)


def _points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def _approximate(edges: np.ndarray):
    """Adds the cells of each point, two in a byte."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch, len(edges))
            cells = np.column_stack([np.searchsorted(e[1:-1], p, "right") for e, p in zip(edges, points.T)]).astype(np.uint8)
            cells = np.hstack([cells, np.zeros((len(cells), len(edges) % 2), np.uint8)])
            packed = np.ascontiguousarray(cells[:, ::2] << 4 | cells[:, 1::2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([row.tobytes() for row in packed], pa.binary())], [*batch.schema.names, "cells"]
            )

    return place


def distance_bounds(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance by component, cell and centroid."""
    low, high = edges[:, :-1, None], edges[:, 1:, None] - 1
    at = centroids.T[:, None, :]
    return np.maximum(0, np.maximum(low - at, at - high)) ** 2, np.maximum(abs(at - low), abs(high - at)) ** 2


def nearest(cells: np.ndarray, points: np.ndarray, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of each point's nearest centroid, the smallest of equally near ones."""
    least = np.zeros((len(cells), len(centroids)), np.int64)
    greatest = least.copy()
    for cell, low, high in zip(cells.T, *distance_bounds(edges, centroids)):
        least += low[cell]
        greatest += high[cell]
    possible = least <= greatest.min(axis=1, keepdims=True)
    unsure = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[unsure])
    distance = np.full((len(unsure), len(centroids)), np.iinfo(np.int64).max)
    distance[row, centroid] = ((points[unsure[row]] - centroids[centroid]) ** 2).sum(axis=1)
    chosen = possible.argmax(axis=1)
    chosen[unsure] = distance.argmin(axis=1)
    return chosen


def _assigned(batches: Iterator[pa.RecordBatch], edges: np.ndarray, centroids: np.ndarray) -> Iterator[tuple]:
    for batch in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
        points = _points(batch, len(edges))
        packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(points), -1)
        cells = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(points), -1)[:, : len(edges)]
        yield batch, points, nearest(cells, points, edges, centroids)


def _sums(edges: np.ndarray, centroids: np.ndarray):
    """Number of points and sum of each component, by cluster, of a whole partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), len(edges) + 1), np.int64)
        for _, points, chosen in _assigned(batches, edges, centroids):
            order = np.argsort(chosen, kind="stable")
            found, first = np.unique(chosen[order], return_index=True)
            counted = np.hstack([np.ones((len(points), 1), np.int64), points])
            total[found] += np.add.reduceat(counted[order], first)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    return add


def _distances(edges: np.ndarray, centroids: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points, chosen in _assigned(batches, edges, centroids):
            distance = ((points - centroids[chosen]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return measure


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: str = "1") -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding) that can be clustered:
    ``vec_id``, ``cluster``, ``distance`` (squared, to the cluster's centroid),
    ``centroid``, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all).

    Components are multiplied by ``scale`` and rounded down. Clusters start at
    the vectors first by the SHA-256 digest of seed and vec_id, fewer if there
    are not enough. Each round moves every centroid to its vectors' mean, rounded
    down; one without vectors stays. Left out are vectors that are NULL, of
    another length, or hold NULL, non-finite or scaled components of 2**27 or
    more. Equal rows all count. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    points = vectors.where((F.size("embedding") == dimensions) & usable).select(
        F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")
    )
    first = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    starts = points.orderBy(first, "point").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame(
            [], "vec_id bigint, cluster int, distance bigint, centroid array<bigint>, cluster_inertia bigint, inertia bigint"
        )
    centroids = np.array([r.point for r in starts], np.int64)
    edges = cell_edges(points, dimensions)
    stored = saved(points.mapInArrow(_approximate(edges), "vec_id bigint, point array<int>, cells binary"), "clusters")
    for _ in range(rounds):
        sums = stored.mapInArrow(_sums(edges, centroids), "cluster int, sums array<bigint>")
        found = np.zeros((len(centroids), dimensions + 1), np.int64)
        for r in sums.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("sum")).collect():
            found[r.cluster, r.pos] = r["sum"]
        some = found[:, 0] > 0
        centroids[some] = found[some, 1:] // found[some, :1]
    placed = saved(stored.mapInArrow(_distances(edges, centroids), "vec_id bigint, cluster int, distance bigint"), "clusters")
    inertia = {r.cluster: r["sum"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    described = spark.createDataFrame(
        [(k, centroids[k].tolist(), own, sum(inertia.values())) for k, own in inertia.items()],
        "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint",
    )
    # One row per cluster, so small at any size.
    return placed.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia"
    )


def cluster_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table, each centroid as a digest."""
    return cluster_vectors(read(spark, root, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
