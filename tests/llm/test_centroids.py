"""Clusters, distances and digests equal those of a plain computation with whole numbers."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from tessella.llm import centroids, queries

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int"


def _plain(rows, dimensions, k=16):
    kept = {i: [math.floor(64 * float(v)) for v in x] for i, x in rows
            if x is not None and len(x) == dimensions and all(v is not None and math.isfinite(v) for v in x)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    means = [kept[i] for i in order[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, m)), c) for c, m in enumerate(means))

    for _ in range(3):
        near = {i: nearest(x)[1] for i, x in kept.items()}
        groups = [[kept[i] for i in kept if near[i] == c] for c in range(len(means))]
        means = [[sum(v) // len(g) for v in zip(*g)] if g else m for g, m in zip(groups, means)]
    last = {i: nearest(x) for i, x in kept.items()}
    inertia = [sum(d for d, c in last.values() if c == n) for n in range(len(means))]
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    return {i: (c, d, inertia[c], sum(inertia), digest[c]) for i, (d, c) in last.items()}


@pytest.mark.parametrize("chunk", [4096, 7])
def test_plain_computation(spark, monkeypatch, chunk):
    monkeypatch.setattr(centroids, "CHUNK_ROWS", chunk)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 40)).astype(np.float32)
    x[50:120] = x[3]  # ties and clusters that stay empty
    x[200] *= 3000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1001, None), (1002, []), (1003, [1.0]), (1004, [None] + [1.0] * 39), (1005, [float("nan")] * 40), (1006, [float("-inf")] * 40), (1007, [0.0] * 40)]
    got = centroids.clusters(spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA), 40).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == _plain(rows, 40) and len(got) == 301


def test_embeddings(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).collect()]
    got = {r.vec_id: tuple(r)[1:] for r in queries.embedding_clusters(spark, sf0001).collect()}
    assert got == _plain(rows, 64)


def test_few_repeated_and_huge_vectors(spark):
    assert centroids.clusters(spark.createDataFrame([], SCHEMA), 2).count() == 0
    rows = [(1, [1.0, 2.0], "x", 0), (1, [1.0, 2.0], "x", 0), (None, [3.0, 4.0], "x", 0)]
    got = centroids.clusters(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    with pytest.raises(Exception, match="a component beyond"):
        centroids.clusters(spark.createDataFrame([(1, [1e30, 0.0], "x", 0)], SCHEMA), 2).collect()
