"""Graph analytics on DataFrames: degrees, PageRank, strongly connected components and
triangle counts.

A graph is a vertex frame with an ``id`` column and an edge frame with ``src`` and
``dst``; one edge row per input record, so parallel edges and self-loops are kept unless
an algorithm says otherwise.  Iterative algorithms checkpoint their state into the shared
``spark.checkpoint.dir`` every round, so plans stay short and a lost executor costs at
most one round; the only values brought to the driver are convergence counts.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import checkpoint_dir, materialize


@dataclass
class Graph:
    vertices: DataFrame  # id, plus any attributes
    edges: DataFrame  # src, dst: one row per edge record

    @property
    def ids(self) -> DataFrame:
        return self.vertices.select("id")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for vertices with at least one incoming edge record."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for vertices with at least one outgoing edge record."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def weighted_edges(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """``(src, dst, w)``: parallel edges collapsed to a multiplicity, or to the sum of a
    ``weight`` column, of which only finite values above 0 count."""
    if weight is None:
        return edges.groupBy("src", "dst").agg(F.count("*").alias("w"))
    return edges.where((F.col(weight) > 0) & (F.col(weight) < float("inf"))).groupBy("src", "dst").agg(F.sum(weight).alias("w"))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pagerank(graph: Graph, reset: float = 0.15, iterations: int = 10, checkpoint_every: int = 5,
             weight: str | None = None) -> DataFrame:
    """``(id, pagerank)``: fixed-iteration PageRank on the multigraph.

    Every rank starts at 1; each round ``r(v) = reset + (1 - reset) * sum r(u) * w / outdeg(u)``
    over edges ``u -> v`` (parallel edges through ``w``, self-loops included); vertices
    without out-edges pass nothing on.  ``w`` sums the edge column ``weight`` where one is named.  Ranks are finally scaled to sum to the vertex count.
    The weighted edge list is partitioned by source once and checkpointed, so each round
    shuffles only vertex-sized data; ranks are checkpointed every ``checkpoint_every``
    rounds to keep the plan short.
    """
    spark = graph.edges.sparkSession
    checkpoint_dir(spark)
    n = _partitions(graph.edges)
    w = weighted_edges(graph.edges, weight)
    outdeg = w.groupBy("src").agg(F.sum("w").alias("outdeg"))
    coeff = (
        w.join(outdeg, "src").select("src", "dst", (F.col("w") / F.col("outdeg")).alias("c"))
        .repartition(n, "src").checkpoint(eager=True)
    )
    ids = graph.ids.distinct().repartition(n, "id").checkpoint(eager=True)
    ranks = ids.withColumn("r", F.lit(1.0))
    for i in range(iterations):
        sent = coeff.join(ranks.withColumnRenamed("id", "src"), "src").select(
            "dst", (F.col("r") * F.col("c")).alias("x")
        )
        received = sent.groupBy(F.col("dst").alias("id")).agg(F.sum("x").alias("s"))
        ranks = (
            ids.join(received, "id", "left")
            .select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))).alias("r"))
            .repartition(n, "id")
        )
        if (i + 1) % checkpoint_every == 0 or i + 1 == iterations:
            ranks = ranks.checkpoint(eager=True)
    total = ranks.select(F.sum("r"), F.count("*"))
    scale = total.select(F.col("count(1)") / F.col("sum(r)")).scalar()
    return ranks.select("id", (F.col("r") * scale).alias("pagerank"))


def _spread(labels: DataFrame, edges: DataFrame, how: str) -> DataFrame:
    """Propagate ``label`` along ``src -> dst`` edges to a fixpoint, keeping per vertex the
    minimum (``how='min'``) or maximum (``how='max'``) of its own and incoming labels."""
    n = _partitions(labels)
    agg = F.min if how == "min" else F.max
    pick = F.least if how == "min" else F.greatest
    while True:
        incoming = (
            edges.join(labels.withColumnRenamed("id", "src").withColumnRenamed("label", "l"), "src")
            .groupBy(F.col("dst").alias("id")).agg(agg("l").alias("m"))
        )
        new = materialize(
            labels.join(incoming, "id", "left")
            .select("id", pick(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label"))
            .repartition(n, "id"),
            "scc-labels",
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels


def _cyclic_part(ids: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices that lie on cycles or between them, and the edges among them: vertices without
    an in-edge or without an out-edge are removed until none is left."""
    count = ids.count()
    while True:
        edges = materialize(
            edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"), "scc-edges")
        ids = materialize(
            edges.select(F.col("src").alias("id")).distinct()
            .join(edges.select(F.col("dst").alias("id")), "id", "left_semi"), "scc-ids")
        before, count = count, ids.count()
        if count == before:
            return ids, edges


def strongly_connected_components(graph: Graph, max_rounds: int | None = None) -> DataFrame:
    """``(id, component)``: component = smallest vertex id among mutually reachable ones.

    Vertices outside all cycles are trimmed first, each its own component, so a chain costs a
    step per pair of vertices.  Each round then colours every vertex left with the smallest id
    that reaches it and walks backward from each colour's root inside its colour; the vertices
    reached form the root's component and leave the graph (forward-backward colouring, Orzan
    2004).  Rounds run until every vertex has a component; ``max_rounds`` turns a runaway into
    an error instead of a silently split component.
    """
    edges = graph.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    active = materialize(graph.ids.distinct(), "scc-ids")
    parts = []
    rounds = 0
    while True:
        core, edges = _cyclic_part(active, edges)
        parts.append(active.join(core, "id", "left_anti").select("id", F.col("id").alias("component")))
        if core.isEmpty():
            return functools.reduce(DataFrame.unionByName, parts)
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"strongly connected components did not converge in {max_rounds} rounds")
        colours = _spread(core.withColumn("label", F.col("id")), edges, "min")
        same = (
            edges.join(colours.withColumnRenamed("id", "src").withColumnRenamed("label", "cs"), "src")
            .join(colours.withColumnRenamed("id", "dst").withColumnRenamed("label", "cd"), "dst")
            .where(F.col("cs") == F.col("cd")).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        )
        seeds = colours.select("id", F.when(F.col("label") == F.col("id"), 1).otherwise(0).alias("label"))
        reached = _spread(seeds, materialize(same, "scc-coloured"), "max").where(F.col("label") == 1).select("id")
        found = materialize(colours.join(reached, "id").select("id", F.col("label").alias("component")), "scc-found")
        parts.append(found)
        active = materialize(core.join(found, "id", "left_anti"), "scc-ids")


def triangle_counts(graph: Graph) -> DataFrame:
    """``(id, triangles)`` on the simple undirected graph (direction, self-loops and
    parallel edges ignored); every vertex gets a row, 0 when in no triangle.

    Edges point from the lower to the higher (degree, id) end, so every vertex keeps at
    most about sqrt(2m) out-neighbours; each oriented edge u -> v intersects the two
    out-lists, which finds every triangle exactly once at its lowest vertex without
    enumerating neighbour pairs.
    """
    und = (
        graph.edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    )
    deg = und.select(F.col("a").alias("v")).unionByName(und.select(F.col("b").alias("v"))).groupBy("v").agg(
        F.count("*").alias("d")
    )
    da = deg.select(F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    ranked = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    )
    adj = oriented.groupBy("u").agg(F.collect_list("v").alias("out"))
    pairs = (
        oriented.join(adj.withColumnRenamed("out", "out_u"), "u")
        .join(adj.withColumnRenamed("u", "v").withColumnRenamed("out", "out_v"), "v")
    )
    tri = pairs.select("u", "v", F.explode(F.array_intersect("out_u", "out_v")).alias("w"))
    corners = tri.select(F.explode(F.array("u", "v", "w")).alias("id"))
    counts = corners.groupBy("id").agg(F.count("*").alias("triangles"))
    return graph.ids.distinct().join(counts, "id", "left").select(
        "id", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )
