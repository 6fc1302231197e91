"""Distributed numbering and running totals against plain Python on shuffled data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessella.operators import relational


def test_running_totals_match_cumulative_sums(spark):
    rng = random.Random(3)
    # Made-up keyed values; groups of very different sizes, repeated order keys within a group.
    rows = [(g, i, rng.randint(-5, 20)) for g in range(4) for i in range(rng.randint(1, 300))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, x int, v int").repartition(5)
    bucketed = df.withColumn("b", (F.col("x") / 37).cast("int"))
    out = relational.running_totals(bucketed, ["g"], [F.col("x")], "b", {"cum": F.col("v")})
    got = {(r.g, r.x): r.cum for r in out.collect()}
    for g in range(4):
        total = 0
        for _, x, v in sorted(r for r in rows if r[0] == g):
            total += v
            assert got[(g, x)] == total


def test_assign_row_ids_dense_in_key_order(spark):
    keys = list(range(0, 5000, 3))
    random.Random(5).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7)
    out = sorted((r.k, r.n) for r in relational.assign_row_ids(df, "k", "n").collect())
    assert [n for _, n in out] == list(range(1, len(keys) + 1))


def test_ordered_row_numbers_with_composite_order(spark):
    rows = [(i % 7, f"w{i:04d}") for i in range(900)]
    df = spark.createDataFrame(rows, "n int, entity string").repartition(4)
    out = relational.ordered_row_numbers(df, [F.col("n").desc(), F.col("entity").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.n, r.entity) for r in sorted(out, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in out) == list(range(1, 901))
