"""Flight graph: tables against DuckDB, the worked seven-vertex graph, and laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tessella.operators import graph as g
from tessella.plans import flights, flights_sql
from tests.conftest import assert_same, data_root

CASES = [
    (flights.airport_vertices, flights_sql.AIRPORT_VERTICES_SQL),
    (flights.airport_in_degree, flights_sql.AIRPORT_IN_DEGREE_SQL),
    (flights.airport_out_degree, flights_sql.AIRPORT_OUT_DEGREE_SQL),
    (flights.top_out_degree, flights_sql.TOP_OUT_DEGREE_SQL),
    (flights.top_in_degree, flights_sql.TOP_IN_DEGREE_SQL),
    (flights.airport_pagerank, flights_sql.AIRPORT_PAGERANK_SQL),
    (flights.top_pagerank, flights_sql.TOP_PAGERANK_SQL),
    (flights.airport_scc, flights_sql.AIRPORT_SCC_SQL),
    (flights.largest_components, flights_sql.LARGEST_COMPONENTS_SQL),
    (flights.airport_triangles, flights_sql.AIRPORT_TRIANGLES_SQL),
    (flights.top_triangles, flights_sql.TOP_TRIANGLES_SQL),
    (flights.route_counts, flights_sql.ROUTE_COUNTS_SQL),
    (flights.top_destinations_per_origin, flights_sql.TOP_DESTINATIONS_PER_ORIGIN_SQL),
    (flights.airport_graph_metrics_from_table, flights_sql.AIRPORT_GRAPH_METRICS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    base = os.path.join(data_root(), scale)
    assert_same(query(spark, base), base, sql)


def _worked_graph(spark):
    ids = {c: i + 1 for i, c in enumerate("ABCDEFG")}
    pairs = ["AB", "AB", "BC", "CA", "AC", "CD", "DE", "ED", "EE", "BD", "DF"]
    edges = spark.createDataFrame([(ids[p[0]], ids[p[1]]) for p in pairs], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in ids.values()], "id bigint")
    return g.Graph(vertices, edges), ids


def test_worked_graph(spark):
    graph, ids = _worked_graph(spark)
    name = {v: k for k, v in ids.items()}
    pr = {name[r.id]: round(r.pagerank, 6) for r in g.pagerank(graph).collect()}
    assert pr == {"A": 0.634881, "B": 0.666923, "C": 0.771045, "D": 1.721963, "E": 1.850908,
                  "F": 1.048541, "G": 0.305739}
    comp = {name[r.id]: name[r.component] for r in g.strongly_connected_components(graph).collect()}
    assert comp == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "D", "F": "F", "G": "G"}
    tri = {name[r.id]: r.triangles for r in g.triangle_counts(graph).collect()}
    assert tri == {"A": 1, "B": 2, "C": 2, "D": 1, "E": 0, "F": 0, "G": 0}
    outd = {name[r.id]: r.out_degree for r in g.out_degrees(graph.edges).collect()}
    assert outd == {"A": 3, "B": 2, "C": 2, "D": 2, "E": 2}


def _graph(spark, pairs):
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    return g.Graph(spark.createDataFrame([(i,) for i in sorted({v for e in pairs for v in e})], "id bigint"), edges)


def test_components_of_chain_and_cycle(spark):
    chain = [(i, i + 1) for i in range(5)]
    found = g.strongly_connected_components(_graph(spark, chain), max_rounds=0)
    assert {r.id: r.component for r in found.collect()} == {i: i for i in range(6)}
    cycle = _graph(spark, [*chain, (5, 0)])
    assert {r.component for r in g.strongly_connected_components(cycle, max_rounds=1).collect()} == {0}
    with pytest.raises(RuntimeError, match="did not converge"):
        g.strongly_connected_components(cycle, max_rounds=0)


def test_pagerank_by_passengers(spark):
    # Made-up routes; null, negative and non-finite passenger numbers add nothing.
    routes = [(1, 2, 30.0), (1, 3, 10.0), (2, 1, 20.0), (3, 1, 5.0), (3, 4, 5.0), (4, 1, None), (4, 2, -1.0), (4, 3, math.nan), (4, 4, math.inf)]
    rows = [(a, str(a), None, b, str(b), None, n) for a, b, n in routes]
    segments = spark.createDataFrame(
        rows, "origin_airport_id bigint, origin string, origin_city_name string, dest_airport_id bigint, dest string, dest_city_name string, passengers double")
    got = {r.airport_id: round(r.pagerank, 6) for r in flights.passenger_pagerank(segments).collect()}
    assert got == {1: 1.565124, 2: 1.325799, 3: 0.609312, 4: 0.499765}


def test_laws_and_sampling(spark, sf001):
    n_rows = spark.read.parquet(f"{sf001}/flight_segments.parquet").count()
    assert flights.airport_in_degree(spark, sf001).agg(F.sum("in_degree")).first()[0] == n_rows
    pr = flights.airport_pagerank(spark, sf001)
    total, count = pr.agg(F.sum("pagerank"), F.count("*")).first()
    assert math.isclose(total, count, rel_tol=1e-9)
    kept = flights.segment_sample(spark, sf001)
    k = kept.count()
    assert abs(k - 0.1 * n_rows) <= 4 * math.sqrt(n_rows * 0.1 * 0.9)
    again = flights.segment_sample(spark, sf001.rstrip("/") + "/").select("segment_id")
    assert kept.select("segment_id").subtract(again).count() == 0
    tri = flights.airport_triangles(spark, sf001).agg(F.sum("triangles")).first()[0]
    assert tri % 3 == 0


def test_sampled_scc_is_scc_of_kept_edges(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/flight_segments.parquet")
    kept = flights.sampled_segment_edges(seg)
    full = flights.segment_graph(seg)
    sample = g.Graph(full.vertices, kept.select(F.col("origin_airport_id").alias("src"),
                                                F.col("dest_airport_id").alias("dst")))
    want = sorted(tuple(r) for r in g.strongly_connected_components(sample).collect())
    got = sorted(tuple(r) for r in flights.sampled_scc(spark, sf001).collect())
    assert got == want and len(got) == full.vertices.count()


def test_distinct_destination_estimates(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/flight_segments.parquet")
    exact = seg.groupBy("origin_airport_id").agg(F.countDistinct("dest_airport_id").alias("exact"))
    est = flights.approx_distinct_destinations(spark, sf001)
    bad = est.join(exact, "origin_airport_id").where(F.abs(F.col("estimate") - F.col("exact")) > 0.05 * F.col("exact") + 1)
    assert bad.count() == 0 and est.count() == exact.count()


def test_metrics_job_reads_csv(spark, sf0001, tmp_path):
    seg = spark.read.parquet(f"{sf0001}/flight_segments.parquet")
    seg.write.option("header", True).csv(str(tmp_path / "segments"))
    out = flights.run_graph_metrics(spark, str(tmp_path / "segments"), str(tmp_path / "out"))
    want = flights.airport_graph_metrics_from_table(spark, sf0001)
    a = sorted((r.airport_id, r.in_degree, r.out_degree, round(r.pagerank, 9), r.component, r.triangles) for r in out.collect())
    b = sorted((r.airport_id, r.in_degree, r.out_degree, round(r.pagerank, 9), r.component, r.triangles) for r in want.collect())
    assert a == b
