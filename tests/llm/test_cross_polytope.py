"""Links and components equal those of comparing all pairs."""

from __future__ import annotations

import numpy as np

from tessella.llm import cross_polytope

SCHEMA = "vec_id long, embedding array<double>, id string"


def _brute(ids, x):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cross_polytope.COSINE
    np.fill_diagonal(near, False)
    root = ids.copy()
    while True:
        new = np.minimum(root, np.where(near, root, np.iinfo(np.int64).max).min(axis=1))
        if (new == root).all():
            return dict(zip(ids.tolist(), zip(near.sum(axis=1).tolist(), root.tolist())))
        root = new


def test_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(cross_polytope, "BLOCK", 64)  # several blocks in the larger groups
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 40))
    x[100:400] = x[7] + 0.05 * rng.normal(size=(300, 40))
    x[400:500] = x[500:600] + 0.3 * rng.normal(size=(100, 40))
    x[600:620] = 3.0 * x[620]
    x[640:700] = x[641]
    ids = rng.permutation(5000)[:900]
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, x)]
    odd = [(9001, None, ""), (9002, [], ""), (9003, [0.0] * 40, ""), (9004, [None] + [1.0] * 39, ""), (9005, [float("nan")] * 40, ""), (9006, [float("inf")] * 40, ""), (9007, [1.0], "")]
    got = {r.vec_id: (r.n_links, r.component_id) for r in cross_polytope.near_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    for i, *_ in odd:
        assert got.pop(i) == (0, i)
    wanted = _brute(ids, x)
    found, there = sum(v[0] for v in got.values()), sum(v[0] for v in wanted.values())
    assert all(got[i][0] <= wanted[i][0] for i in wanted)
    assert found >= 0.995 * there
    assert sum(got[i][1] == wanted[i][1] for i in wanted) >= 0.99 * len(wanted)


def test_empty_table(spark):
    assert cross_polytope.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
