"""Trips with the fewest steps against a plain search written for the test."""

from __future__ import annotations

import random

from tessella.operators import trips


def _plain(routes: dict, target: int) -> dict:
    """``{id: (steps, length)}`` by going back from the target one step at a time."""
    found, last = {target: (0, 0.0)}, {target: 0.0}
    while last:
        onward = {}
        for (src, dst), length in routes.items():
            if dst in last and src not in found:
                onward[src] = min(onward.get(src, float("inf")), last[dst] + length)
        steps = max(s for s, _ in found.values()) + 1
        found |= {i: (steps, length) for i, length in onward.items()}
        last = onward
    return found


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    routes = {(a, b): float(rng.randint(0, 9)) for a in range(40) for b in range(40) if a != b and rng.random() < 0.05}
    routes |= {(100 + i, 101 + i): 1.0 for i in range(6)}
    targets = [0, 7, 106, 500]
    rows = trips.fewest_steps(spark.createDataFrame([(*r, n) for r, n in routes.items()], "src long, dst long, length double"),
                              spark.createDataFrame([(t,) for t in targets], "id long")).collect()
    assert len({(r.id, r.target) for r in rows}) == len(rows)
    assert {(r.id, r.target): (r.steps, r.length) for r in rows} == {(i, t): v for t in targets for i, v in _plain(routes, t).items()}
    for r in rows:
        assert r.path[0] == r.id and r.path[-1] == r.target and len(set(r.path)) == r.steps + 1
        assert sum(routes[pair] for pair in zip(r.path, r.path[1:])) == r.length


def test_no_targets(spark):
    routes = spark.createDataFrame([(1, 2, 1.0)], "src long, dst long, length double")
    assert trips.fewest_steps(routes, spark.createDataFrame([], "id long")).count() == 0
