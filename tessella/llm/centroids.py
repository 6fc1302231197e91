"""Exact k-means over whole-number coordinates, with the dimensions split over tasks.

Vectors are cut into column blocks, each a record of many rows.  In each round a task takes one
block and its slice of the centroids and returns exact partial distances; blocks of the same
rows are added up by key, and the nearest centroid is chosen from the sums.  Each block then
updates its own slice from the rows' choices.  Only centroids, ``k`` times the number of
dimensions, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.session import materialize, ship_package

CLUSTERS, ROUNDS, SCALE = 16, 3, 64
BLOCK_DIMENSIONS = 32
CHUNK_ROWS = 4096
LARGEST = 1 << 25
"""Coordinates up to this size keep squared distances of up to 2,000 dimensions within 63 bits."""


def _packed(x: np.ndarray) -> bytes:
    """Row-major numbers in the smallest type that holds them, after a byte that names it."""
    kind = next(i for i in range(4) if not x.size or (x.min() >= np.iinfo(f"<i{1 << i}").min and x.max() <= np.iinfo(f"<i{1 << i}").max))
    return bytes([kind]) + x.astype(f"<i{1 << kind}").tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{1 << data[0]}", offset=1).astype(np.int64).reshape(-1, width)


def _blocks(dimensions: int) -> list[slice]:
    return [slice(a, min(a + BLOCK_DIMENSIONS, dimensions)) for a in range(0, dimensions, BLOCK_DIMENSIONS)]


def _cut(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A record for each block of columns of up to ``CHUNK_ROWS`` rows; the first one has the rows' ids."""
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for a in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(a, CHUNK_ROWS)
                x = part.column("x").flatten().to_numpy().reshape(-1, dimensions)
                ids, blocks = part.column("id"), _blocks(dimensions)
                named = pa.ListArray.from_arrays(pa.array([0, len(ids), *[len(ids)] * (len(blocks) - 1)], pa.int32()), ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int32()), named, pa.array([_packed(x[:, b]) for b in blocks], pa.binary())],
                    ["chunk", "block", "ids", "x"])
                chunk += 1

    return run


def _distances(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each record's squared distances to the same columns of all centroids."""
        blocks = _blocks(centroids.shape[1])
        for batch in batches:
            for chunk, block, data in zip(*(batch.column(c).to_pylist() for c in ("chunk", "block", "x"))):
                c = centroids[:, blocks[block]]
                x = _unpacked(data, c.shape[1])
                part = np.stack([((x - y) ** 2).sum(axis=1) for y in c], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([_packed(part)], pa.binary())], ["chunk", "part"])

    return run


def _nearest(clusters: int):
    def run(parts: pa.Table) -> pa.Table:
        """The nearest centroid, the first of equally near ones, by the sum over all blocks."""
        total = sum(_unpacked(p, clusters) for p in parts["part"].to_pylist())
        best = total.argmin(axis=1)
        return pa.table({"chunk": parts["chunk"][:1], "cluster": pa.array([_packed(best)], pa.binary()),
                         "distance": pa.array([_packed(total[np.arange(len(best)), best])], pa.binary())})

    return run


def _sums(clusters: int, dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's row counts and coordinate sums by block and cluster."""
        blocks, found = _blocks(dimensions), {}
        for batch in batches:
            for block, data, cluster in zip(*(batch.column(c).to_pylist() for c in ("block", "x", "cluster"))):
                width = blocks[block].stop - blocks[block].start
                x, near = _unpacked(data, width), _unpacked(cluster, 1)[:, 0]
                total = found.setdefault(block, np.zeros((clusters, width + 1), np.int64))
                for k in np.unique(near):
                    mine = x[near == k]
                    total[k] += np.append(mine.sum(axis=0), len(mine))
        rows = [(b, k, int(t[k, -1]), t[k, :-1].tolist()) for b, t in found.items() for k in range(clusters) if t[k, -1]]
        yield pa.RecordBatch.from_pylist([dict(zip(("block", "cluster", "n", "sums"), r)) for r in rows], pa.schema(
            [("block", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    return run


def _assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(chunk, cluster, distance)``: packed choices of all rows of a chunk."""
    parts = blocks.select("chunk", "block", "x").mapInArrow(_distances(centroids), "chunk bigint, part binary")
    return parts.groupBy("chunk").applyInArrow(_nearest(len(centroids)), "chunk bigint, cluster binary, distance binary")


def _updated(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the rounded-down means of their rows; those without rows stay."""
    rows = blocks.select("chunk", "block", "x").join(_assigned(blocks, centroids).select("chunk", "cluster"), "chunk")
    parts = rows.select("block", "x", "cluster").mapInArrow(_sums(*centroids.shape), "block int, cluster int, n bigint, sums array<bigint>")
    slices = parts.select("block", "cluster", "n", F.posexplode("sums").alias("at", "v")).groupBy("block", "cluster", "at").agg(
        F.sum(F.col("v").cast("decimal(38,0)")).alias("v"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in slices.collect():
        moved[r.cluster, r.block * BLOCK_DIMENSIONS + r.at] = int(r.v) // r.n
    return moved


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            cluster, distance = (_unpacked(batch.column(c)[i].as_py(), 1)[:, 0] for c in ("cluster", "distance"))
            yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def clusters(vectors: DataFrame, dimensions: int, k: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1,
             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every usable vector.

    Usable are vectors of exactly ``dimensions`` finite components; each becomes the whole number
    ``floor(scale * x)``, and one beyond ``LARGEST`` is an error, as distances could not be exact.  The first centroids are the ``k`` vectors whose
    seeded id hashes lowest, or all if there are fewer.  After ``rounds`` rounds of moving
    centroids the vectors are assigned once more.  Distances are squared, and equal ones go to
    the lower cluster.  Rows that repeat an id are vectors of their own.  The digest is that of
    the centroid's numbers in decimal, joined by commas.
    """
    ship_package(vectors.sparkSession)
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fits = F.forall("x", lambda v: F.abs(v) <= LARGEST)
    usable = vectors.where((F.size(vector_col) == dimensions) & F.coalesce(sound, F.lit(False))).select(F.col(id_col).alias("id"), whole.alias("x")).withColumn(
        "x", F.when(fits, F.col("x")).otherwise(F.raise_error(F.lit(f"a component beyond {LARGEST} / {scale}")).cast("array<bigint>")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(order, "x").limit(k).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, dimensions)
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("block", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(kind)), T.StructField("x", T.BinaryType())])
    blocks = materialize(usable.mapInArrow(_cut(dimensions), schema), "column-blocks")
    for _ in range(rounds if len(first) else 0):
        centroids = _updated(blocks, centroids)
    result = T.StructType([T.StructField("id", kind), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    named = blocks.where("block = 0").select("chunk", "ids").join(_assigned(blocks, centroids), "chunk") if len(first) else blocks.selectExpr("ids", "x as cluster", "x as distance")
    rows = materialize(named.select("ids", "cluster", "distance").mapInArrow(_rows, result), "assigned")
    inertia = {r.cluster: int(r.d) for r in rows.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    described = [(c, d, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, d in inertia.items()]
    about = spark.createDataFrame(described, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
