"""Similar vectors against the cosine of all pairs."""

import numpy as np
import pytest

from stockroom.llm import vectors
from stockroom.llm.vectors import similar_vectors, similar_vectors_job


def brute_force(rows, cosine=0.93):
    good, near = {}, {}
    for i, vector, label in rows:
        near[i] = set()
        if vector is not None and label is not None and None not in vector:
            x = np.array(vector, float)
            if len(x) and np.isfinite(x).all() and x.any():
                good.setdefault((label, len(x)), []).append((i, x))
    for group in good.values():
        ids, x = [i for i, _ in group], np.stack([x for _, x in group])
        norms = np.sqrt((x * x).sum(axis=1))
        for a, b in np.argwhere((x @ x.T) / np.outer(norms, norms) >= cosine):
            if a != b:
                near[ids[a]].add(ids[b])
    out, seen = {}, {}
    for i in sorted(near):
        stack = [i]
        while stack:
            if (j := stack.pop()) not in seen:
                seen[j] = i
                stack += near[j]
        out[i] = (len(near[i]), seen[i], seen[i] == i)
    return out


def found(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 16))
    x = [base[k % 12] + rng.standard_normal(16) * 0.22 for k in range(300)] + [base[0]] * 30
    rows = [(5 * i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0], [2.0], [1.0, 1.0]]
    rows += [(10_001 + i, v, 1) for i, v in enumerate(odd)] + [(20_000, base[0].tolist(), None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, codes string")
    assert found(similar_vectors(df.repartition(3))) == brute_force(rows)
    assert similar_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_on_extracts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [tuple(r)[:3] for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert found(similar_vectors_job(spark, root)) == brute_force(rows)
