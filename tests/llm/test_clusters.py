"""Clusters against plain whole-number k-means."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockroom.llm.clusters import cluster_vectors, cluster_vectors_job, distance_bounds, nearest


def plain_clusters(rows, clusters, rounds, dimensions, scale, seed="1"):
    points = [
        (i, [math.floor(scale * float(x)) for x in v]) for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    starts = sorted(points, key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [list(p) for _, p in starts[:clusters]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p: min((away(p, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        chosen = [near(p)[1] for _, p in points]
        for k in range(len(centroids)):
            own = [p for (_, p), c in zip(points, chosen) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    placed = [(i, *near(p)[::-1]) for i, p in points]
    total = lambda k: sum(d for _, c, d in placed if k in (c, None))
    return sorted((i, c, d, centroids[c], total(c), total(None)) for i, c, d in placed)


def test_whole_table(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        table = pq.read_table(f"{root}/embeddings.parquet").to_pylist()
        expected = plain_clusters([(r["vec_id"], r["embedding"]) for r in table], 16, 3, 64, 64)
        found = sorted(tuple(r) for r in cluster_vectors_job(spark, root).collect())
        digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
        assert found == sorted((i, c, d, own, all_, digest(centre)) for i, c, d, centre, own, all_ in expected)


def test_ties_repeats_and_odd_vectors(spark):
    rows = [
        *((i, [float(i % 3), float(i % 2), 0.5]) for i in range(40)), *((7, [1.0, 1.0, 0.5]),) * 30,
        (50, None), (51, []), (52, [1.0]), (53, [1.0, None, 2.0]), (54, [1.0, float("nan"), 2.0]), (55, [1.0, float("inf"), 2.0]), (56, [-3.2, 9.0, -0.1]),
    ]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    for clusters in (1, 4, 100):
        found = sorted(tuple(r) for r in cluster_vectors(vectors, clusters, 2, 3, 4).collect())
        assert found == plain_clusters(rows, clusters, 2, 3, 4)
    assert cluster_vectors(vectors.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e300] * 3), (2, [0.0] * 3)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in cluster_vectors(huge, 2, 1, 3).collect()] == [2]


@pytest.mark.parametrize("spread", [1, 40])
def test_bounds_hold_and_settle_most_points(spread):
    draw = np.random.default_rng(spread)
    centres = draw.integers(-9, 9, (8, 64)) * spread
    points = centres[draw.integers(0, 8, 3000)] + draw.integers(-3, 4, (3000, 64))
    edges = np.sort(np.column_stack([np.quantile(points, np.arange(17) / 16, axis=0).astype(int).T]), axis=1)
    edges[:, 0], edges[:, -1] = points.min(axis=0), points.max(axis=0) + 1
    cells = np.column_stack([np.searchsorted(e[1:-1], p, "right") for e, p in zip(edges, points.T)])
    exact = ((points[:, None] - centres) ** 2).sum(axis=2)
    low, high = (sum(t[d][cells[:, d]] for d in range(64)) for t in distance_bounds(edges, centres))
    assert (low <= exact).all() and (exact <= high).all()
    assert ((low <= high.min(axis=1, keepdims=True)).sum(axis=1) == 1).mean() > 0.9
    assert (nearest(cells, points, edges, centres) == exact.argmin(axis=1)).all()
