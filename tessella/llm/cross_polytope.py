"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and Hadamard transforms, and hashed to the axis that it is
closest to.  A table's bucket joins several hashes; besides its own bucket a vector enters
those with one hash replaced by its second choice.  Vectors of a bucket are compared with one
another, those of a large bucket in blocks and those of small ones many buckets at a time.
Each comparison returns link counts and one representative per connected group, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.components import connected_components
from tessella.llm.words import mix
from tessella.session import materialize, ship_package

COSINE = 0.9
BLOCK = 1024
FEW = 16
"""Buckets of so many vectors at most are compared together, larger ones one by one."""
BIN_NUMBERS = 1 << 20
"""Buckets that need no split are compared in bins of about so many vector components."""
MISSED, HIT = 0.002, 0.65
"""Share of pairs just at the limit that all tables together may miss; chance that they agree in a hash, probes included."""


def _rotated(x: np.ndarray, seed: int) -> np.ndarray:
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for flip in signs:
        x = x * flip
        step = 1
        while step < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            step *= 2
    return x


def buckets(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket numbers of each vector by table: its own, then one for each hash replaced."""
    size = 1 << max(1, math.ceil(math.log2(x.shape[1])))
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    out = np.zeros((len(x), tables, hashes + 1), np.uint64)
    for t in range(tables):
        codes = np.zeros((2, hashes, len(x)), np.uint64)
        for k in range(hashes):
            turned = _rotated(x, t * hashes + k)
            far = np.abs(turned)
            for choice in range(2):
                axis = far.argmax(axis=1)[:, None]
                codes[choice, k] = (2 * axis + (np.take_along_axis(turned, axis, 1) > 0))[:, 0]
                np.put_along_axis(far, axis, -1.0, 1)
            codes[:, k] = mix(codes[:, k] + np.uint64((t * hashes + k) << 32))
        own = codes[0].sum(axis=0)
        out[:, t, 0] = own
        for k in range(hashes):
            out[:, t, k + 1] = own - codes[0, k] + codes[1, k]
    return out


def _unit(vectors: pa.Array) -> np.ndarray:
    x = np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hashed(tables: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(batch.column("vector").value_lengths())
            for n in np.unique(size):
                part = batch.filter(pa.array(size == n))
                found = mix(buckets(_unit(part.column("vector")), tables, hashes) + np.uint64(n)).view(np.int64).reshape(part.num_rows, -1)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.reshape(-1)), found.shape[1]).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "buckets"])

    return run


def _near_pairs(x: np.ndarray, bucket: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of equal bucket with a cosine of ``cosine`` or more; rows are sorted by bucket."""
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    sizes = np.diff(np.append(starts, len(bucket)))
    run, few = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes <= FEW, sizes)
    found = [np.zeros((2, 0), np.int64)]
    for apart in range(1, min(FEW, len(bucket))):
        at = np.flatnonzero(few[apart:] & (run[apart:] == run[:-apart]))
        at = at[np.einsum("ij,ij->i", x[at], x[at + apart]) >= cosine]
        found.append(np.stack([at, at + apart]))
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        part = x[start:start + size]
        found.append(start + np.stack(np.nonzero(np.triu(part @ part.T >= cosine, 1))))
    a, b = np.concatenate(found, axis=1)
    return a, b


def _linked(cosine: float, width: int):
    def run(table: pa.Table) -> pa.Table:
        """Links inside the buckets of a bin, or in or between blocks of a bucket that was split."""
        table = table.sort_by("bucket")
        ids, weight, side, bucket, place = (table[c].to_numpy() for c in ("id", "weight", "side", "bucket", "place"))
        a, b = _near_pairs(_unit(table["vector"].combine_chunks()), bucket, cosine)
        if table["low"][0] != table["high"][0]:
            across = side[a] != side[b]
            a, b = a[across], b[across]
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
        codes = table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1, width)
        for t in range(int(place.max()) // width + 1):  # a pair counts in the first bucket that it shares
            both = codes[a, t][:, :, None] == codes[b, t][:, None, :]
            first = np.where(both, codes[a, t][:, :, None], np.iinfo(np.int64).max).min(axis=(1, 2))
            at = place[a] // width
            keep = (at < t) | np.where(at > t, ~both.any(axis=(1, 2)), first == bucket[a])
            a, b = a[keep], b[keep]
        links = np.bincount(a, weight[b], minlength=len(ids)) + np.bincount(b, weight[a], minlength=len(ids))
        some = (links > 0) | (root != ids)
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": root[some]})

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row: how many other vectors have a cosine of ``cosine`` or
    more with it, the smallest id that such links reach, and whether that is its own.

    Vectors that are null, empty or zero, or that hold a null, NaN or infinite component, link
    with nothing, nor do vectors of different lengths.  Equal vectors are compared as one and
    counted each.  Tables and hashes per bucket follow from the number of vectors, so buckets
    stay small; all links that are returned are exact.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    sound = F.coalesce(sound, F.lit(False))
    classes = rows.where(sound).groupBy("vector").agg(F.min("id").alias("head"), F.count("*").alias("weight"))
    classes = materialize(classes.select(F.col("head").alias("id"), "weight", "vector"), "vectors")
    count, longest = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    axes = 2 << max(1, math.ceil(math.log2(longest or 2)))
    hashes = max(1, math.ceil(math.log(16 * max(count, 1), axes)))
    tables = math.ceil(math.log(MISSED) / math.log(1 - HIT**hashes))
    hashed = materialize(classes.mapInArrow(_hashed(tables, hashes), "id bigint, weight bigint, vector array<double>, buckets array<bigint>"), "hashed")

    bins = math.ceil(max(count, 1) * tables * (hashes + 1) * (longest or 1) / BIN_NUMBERS)
    entries = hashed.select("id", F.posexplode("buckets").alias("place", "bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK)
    met = entries.join(sizes, "bucket").withColumn("side", F.pmod(F.xxhash64("id"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = met.select("id", "place", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                        F.when(parts > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(bins))).alias("bin"))
    found = materialize(
        blocks.join(hashed, "id").groupBy("bin", "low", "high").applyInArrow(_linked(cosine, hashes + 1), "id bigint, links bigint, root bigint"), "links")
    groups = connected_components(found, "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (
        rows.withColumn("vector", F.when(sound, F.col("vector"))).join(joined, "vector", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
