"""The flight graph: airports as vertices (one key space: airport ids from both ends of a
segment), one directed edge per segment record.  Degrees, PageRank, strongly connected
components, triangles, route weights and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.sampling import bernoulli_keep
from tessella.operators import graph as g
from tessella.operators import relational, trips
from tessella.session import materialize, scratch_path
from tessella.sources.csv import read_csv
from tessella.sources.tables import read_table

SAMPLE_SEED = 7
SAMPLE_FRACTION = 0.1

# Numeric columns of a segment record, for typing a CSV copy whose fields are all text.
SEGMENT_TYPES = {
    "segment_id": "bigint", "year": "int", "month": "int",
    "origin_airport_id": "bigint", "dest_airport_id": "bigint",
    "departures_scheduled": "double", "departures_performed": "double", "seats": "double",
    "passengers": "double", "freight": "double", "distance": "double", "air_time": "double",
}


def airport_vertex_table(segments: DataFrame) -> DataFrame:
    """``(airport_id, code, name)``: smallest code and smallest non-null city name seen
    for the airport on either end of any segment."""
    ends = segments.select(
        F.col("origin_airport_id").alias("airport_id"), F.col("origin").alias("code"),
        F.col("origin_city_name").alias("name"),
    ).unionByName(segments.select(
        F.col("dest_airport_id").alias("airport_id"), F.col("dest").alias("code"),
        F.col("dest_city_name").alias("name"),
    ))
    return ends.groupBy("airport_id").agg(F.min("code").alias("code"), F.min("name").alias("name"))


def segment_graph(segments: DataFrame) -> g.Graph:
    vertices = airport_vertex_table(segments).withColumnRenamed("airport_id", "id")
    edges = segments.select(F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
    return g.Graph(vertices, edges)


def typed_segments(raw: DataFrame) -> DataFrame:
    """Cast a text copy of the segment records to their types (lenient: bad numbers read as null)."""
    return raw.withColumns({c: F.expr(f"try_cast({c} AS {t})") for c, t in SEGMENT_TYPES.items() if c in raw.columns})


def _named_top(metric: DataFrame, vertices: DataFrame, value: str, k: int = 5) -> DataFrame:
    ranked = relational.top_k(metric, k, [F.col(value).desc(), F.col("airport_id").asc()])
    named = ranked.join(vertices.select("airport_id", "name"), "airport_id", "left")
    return named.select(F.col("rank").cast("int").alias("rank"), "airport_id", "name", value)


def metrics_table(segments: DataFrame) -> dict[str, DataFrame]:
    graph = segment_graph(segments)
    vertices = airport_vertex_table(segments)
    return {
        "vertices": vertices,
        "in_degree": g.in_degrees(graph.edges).withColumnRenamed("id", "airport_id"),
        "out_degree": g.out_degrees(graph.edges).withColumnRenamed("id", "airport_id"),
        "pagerank": g.pagerank(graph).withColumnRenamed("id", "airport_id"),
        "scc": g.strongly_connected_components(graph).withColumnRenamed("id", "airport_id"),
        "triangles": g.triangle_counts(graph).withColumnRenamed("id", "airport_id"),
    }


def run_graph_metrics(spark: SparkSession, segments_csv: str, out_dir: str) -> DataFrame:
    """Whole job: read segment records as header CSV text, cast, build the graph, write
    each metric table under ``out_dir`` and the combined per-airport table to
    ``<out_dir>/airport_metrics``."""
    segments = typed_segments(read_csv(spark, segments_csv, header=True))
    parts = metrics_table(segments)
    for name, frame in parts.items():
        frame.write.parquet(f"{out_dir}/{name}")
    t = {name: spark.read.parquet(f"{out_dir}/{name}") for name in parts}
    combined = (
        t["vertices"].select("airport_id", "name")
        .join(t["in_degree"], "airport_id", "left").join(t["out_degree"], "airport_id", "left")
        .join(t["pagerank"], "airport_id", "left").join(t["scc"], "airport_id", "left")
        .join(t["triangles"], "airport_id", "left")
        .select(
            "airport_id", "name",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            "pagerank", "component", "triangles",
        )
    )
    combined.write.parquet(f"{out_dir}/airport_metrics")
    return spark.read.parquet(f"{out_dir}/airport_metrics")


# ---------------------------------------------------------------- table-bound queries

def _segments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flight_segments")


def airport_vertices(spark: SparkSession, base: str) -> DataFrame:
    return airport_vertex_table(_segments(spark, base))


def airport_in_degree(spark: SparkSession, base: str) -> DataFrame:
    return g.in_degrees(segment_graph(_segments(spark, base)).edges).withColumnRenamed("id", "airport_id")


def airport_out_degree(spark: SparkSession, base: str) -> DataFrame:
    return g.out_degrees(segment_graph(_segments(spark, base)).edges).withColumnRenamed("id", "airport_id")


def top_out_degree(spark: SparkSession, base: str) -> DataFrame:
    return _named_top(airport_out_degree(spark, base), airport_vertices(spark, base), "out_degree")


def top_in_degree(spark: SparkSession, base: str) -> DataFrame:
    return _named_top(airport_in_degree(spark, base), airport_vertices(spark, base), "in_degree")


def airport_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return g.pagerank(segment_graph(_segments(spark, base))).withColumnRenamed("id", "airport_id")


def passenger_pagerank(segments: DataFrame) -> DataFrame:
    """PageRank in which a route counts by its passengers instead of its segment records."""
    edges = segments.select(F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"), "passengers")
    return g.pagerank(g.Graph(segment_graph(segments).vertices, edges), weight="passengers").withColumnRenamed("id", "airport_id")


def airport_weighted_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return passenger_pagerank(_segments(spark, base))


def top_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return _named_top(airport_pagerank(spark, base), airport_vertices(spark, base), "pagerank")


def airport_scc(spark: SparkSession, base: str) -> DataFrame:
    comp = g.strongly_connected_components(segment_graph(_segments(spark, base)))
    return comp.select(F.col("id").alias("airport_id"), "component")


def sampled_segment_edges(segments: DataFrame, seed: int = SAMPLE_SEED, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    return segments.where(bernoulli_keep(seed, fraction, "segment_id"))


def sampled_scc(spark: SparkSession, base: str, seed: int = SAMPLE_SEED, fraction: float = SAMPLE_FRACTION,
                kept_dir: str | None = None) -> DataFrame:
    """Components using only a seeded Bernoulli sample of segment records; every airport
    keeps a row.  The kept segment ids are written to ``kept_dir`` as Parquet, by default a new
    folder under the shared scratch folder."""
    segments = _segments(spark, base)
    kept = sampled_segment_edges(segments, seed, fraction)
    kept_path = kept_dir or scratch_path(spark, f"sampled-segments-seed{seed}")
    kept.select("segment_id").write.parquet(kept_path)
    full = segment_graph(segments)
    sample = g.Graph(full.vertices, kept.select(F.col("origin_airport_id").alias("src"),
                                                F.col("dest_airport_id").alias("dst")))
    return g.strongly_connected_components(sample).select(F.col("id").alias("airport_id"), "component")


def largest_components(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    sizes = airport_scc(spark, base).groupBy("component").agg(F.count("*").alias("size"))
    ranked = relational.top_k(sizes, k, [F.col("size").desc(), F.col("component").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "component", "size")


def airport_triangles(spark: SparkSession, base: str) -> DataFrame:
    return g.triangle_counts(segment_graph(_segments(spark, base))).withColumnRenamed("id", "airport_id")


def top_triangles(spark: SparkSession, base: str) -> DataFrame:
    return _named_top(airport_triangles(spark, base), airport_vertices(spark, base), "triangles")


def route_counts(spark: SparkSession, base: str) -> DataFrame:
    return _segments(spark, base).groupBy("origin_airport_id", "dest_airport_id").agg(
        F.count("*").alias("segments"), F.sum("passengers").alias("passengers")
    )


def top_destinations_per_origin(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    ranked = relational.top_k_per_group(
        route_counts(spark, base), k, ["origin_airport_id"], [F.col("segments").desc(), F.col("dest_airport_id").asc()]
    )
    return ranked.select("origin_airport_id", F.col("rank").cast("int").alias("rank"), "dest_airport_id", "segments")


def segment_sample(spark: SparkSession, base: str, seed: int = SAMPLE_SEED, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    return sampled_segment_edges(_segments(spark, base), seed, fraction).select(
        "segment_id", "origin_airport_id", "dest_airport_id"
    )


def approx_distinct_destinations(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per origin: fixed memory per group whatever the number of destinations."""
    return _segments(spark, base).groupBy("origin_airport_id").agg(
        F.approx_count_distinct("dest_airport_id", rsd).cast("bigint").alias("estimate")
    )


def airport_graph_metrics_from_table(spark: SparkSession, base: str) -> DataFrame:
    """The combined per-airport metrics computed straight from the Parquet table."""
    parts = metrics_table(_segments(spark, base))
    return (
        parts["vertices"].select("airport_id", "name")
        .join(parts["in_degree"], "airport_id", "left").join(parts["out_degree"], "airport_id", "left")
        .join(parts["pagerank"], "airport_id", "left").join(parts["scc"], "airport_id", "left")
        .join(parts["triangles"], "airport_id", "left")
        .select(
            "airport_id", "name",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            "pagerank", "component", "triangles",
        )
    )


def trips_to_hubs(spark: SparkSession, base: str) -> DataFrame:
    """The trip with the fewest flights from every airport to each of the five with the most incoming
    segments, and of such trips a shortest one."""
    flown = _segments(spark, base).where("origin_airport_id != dest_airport_id and distance >= 0 and distance < double('Infinity')")
    routes = flown.groupBy(F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst")).agg(F.min("distance").cast("double").alias("length"))
    found = trips.fewest_steps(materialize(routes, "routes"), top_in_degree(spark, base).select(F.col("airport_id").alias("id")))
    return found.select(F.col("id").alias("airport_id"), F.col("target").alias("hub_id"), F.col("steps").alias("flights"), F.col("length").alias("distance"), "path")
