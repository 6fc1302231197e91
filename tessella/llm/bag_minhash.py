"""Near-duplicate documents by BagMinHash signatures of word-shingle multisets.

The signature of a bag comes from Poisson processes over weight levels: level block ``b``
covers the weights ``(2**(b-2), 2**(b-1)]`` (the first block covers ``(0, 1]``), has a rate equal to its
width, and a point counts for a shingle when its level lies within the shingle's count.  Each
signature slot keeps its earliest point, so two slots agree with a probability equal to the
weighted Jaccard similarity of the bags.  Points later than the last slot filled cannot
matter, so time grows with the signature length, not with bag size times signature length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.components import connected_components
from tessella.llm.selection import named, small
from tessella.llm.words import mix, shingles, slices, within, words
from tessella.session import materialize, ship_package

BANDS, ROWS = 24, 5
SIMILARITY = 0.8
FEW, AHEAD = 2000, 64
"""When no more than FEW processes go on, AHEAD points of each are drawn at a time."""
BLOCK, BLOCK_BYTES = 512, 4 << 20
"""A bucket whose members are all compared is split into blocks of about so many texts and bytes at most."""
COLUMNS = 4096

_STEP = np.uint64(0xD1B54A32D192ED03)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _points(text, seed, weight, until) -> tuple[np.ndarray, ...]:
    """Texts, slots' random bits, times and identities of all accepted points up to ``until``."""
    found = []
    low, high, block = 0.0, 1.0, 0
    while len(text):
        at, x, k = np.arange(len(text)), np.zeros(len(text)), 0
        start = mix(seed ^ mix(np.full(1, block + 1, np.uint64)))
        while len(at):
            ahead = 1 if len(at) > FEW else AHEAD
            state = mix(start[at, None] + np.arange(k + 1, k + ahead + 1, dtype=np.uint64) * _STEP)
            times = -np.log(_uniform(state)) / (high - low)
            times[:, 0] += x
            times = np.cumsum(times, axis=1)
            live = times <= until[text[at], None]
            which, identity = at[np.nonzero(live)[0]], mix(state[live] ^ _STEP)
            inside = low + (high - low) * _uniform(mix(identity)) <= weight[which]
            found.append((text[which[inside]], times[live][inside], identity[inside]))
            at, x, k = at[live[:, -1]], times[live[:, -1], -1], k + ahead
        more = weight > high
        text, seed, weight = text[more], seed[more], weight[more]
        low, high, block = high, 2 * high, block + 1
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.uint64))


def signatures(texts: pa.Array, slots: int = BANDS * ROWS) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``slots`` values for each text, and whether the text has any word."""
    grams = shingles(words(texts))
    keys, counts = np.unique(within(grams.text, grams.hashes), return_counts=True)
    text, seed = (keys >> np.uint64(40)).astype(np.int64), mix(keys & np.uint64((1 << 40) - 1))
    total = np.bincount(text, counts, minlength=len(texts))
    out, until = np.zeros((len(texts), slots), np.uint64), slots * (np.log(slots) + 4) / np.maximum(total, 1)
    open_ = total > 0
    while open_.any():
        mine = open_[text]
        t, x, identity = _points(text[mine], seed[mine], counts[mine], until)
        cell = t * slots + (identity % np.uint64(slots)).astype(np.int64)
        earliest = np.full(out.size, np.inf)
        np.minimum.at(earliest, cell, x)
        filled = np.isfinite(earliest).reshape(out.shape).all(axis=1)
        won = (x == earliest[cell]) & filled[t]
        out.reshape(-1)[cell[won]] = identity[won]
        open_ &= ~filled
        until = until * 2
    return out, total > 0


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in slices(batch, "text"):
            signed, full = signatures(part.column("text"))
            bands = mix((signed.reshape(-1, BANDS, ROWS) * places).sum(axis=2)).view(np.int64)[full]
            ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("digest"), part.column("size"), pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1)))],
                ["id", "digest", "size", "bands"])


def overlap(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of each pair of texts; 0 if both are empty."""
    bags = [shingles(words(x)) for x in (a, b)]
    keys = np.concatenate([within(g.text, g.hashes) for g in bags])
    side = np.concatenate([np.ones(len(bags[0].text)), -np.ones(len(bags[1].text))])
    sizes = sum(np.bincount(g.text, minlength=len(a)) for g in bags)
    if not len(keys):
        return np.zeros(len(a))
    order = np.argsort(keys)
    keys, starts = np.unique(keys[order], return_index=True)
    apart = np.bincount((keys >> np.uint64(40)).astype(np.int64), np.abs(np.add.reduceat(side[order], starts)), minlength=len(a))
    return (sizes - apart) / np.maximum(sizes + apart, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a", "text_b"):
            score = overlap(part.column("text_a"), part.column("text_b"))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(score)], ["a", "b", "similarity"])


def similar_pairs(texts: pa.Array, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of texts whose bags have at least this weighted Jaccard similarity.

    Repeats of a shingle in one text are numbered, so bags become sets, and products of 0/1
    matrices count what two sets have in common."""
    rows, hashes = [], []
    for part in slices(pa.record_batch([texts, pa.array(np.arange(len(texts)))], ["text", "row"]), "text"):
        grams = shingles(words(part.column("text")))
        rows.append(part.column("row").to_numpy()[grams.text])
        hashes.append(grams.hashes)
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    sizes = np.bincount(rows, minlength=len(texts))
    order = np.lexsort((rows, hashes))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    repeat = np.arange(len(rows)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    _, column, met = np.unique(mix(hashes + mix(repeat.astype(np.uint64))), return_inverse=True, return_counts=True)
    shared = met[column] > 1
    rows, column = rows[shared], (np.cumsum(met > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(texts), len(texts)))
    for low in range(0, int((met > 1).sum()), COLUMNS):
        at = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        has = np.zeros((len(texts), COLUMNS), np.float32)
        has[rows[at], column[at] - low] = 1
        common += has @ has.T
    return np.nonzero(np.triu(common >= similarity * np.maximum(sizes[:, None] + sizes - common, 1), 1))


def _linked(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        """Each member of a block with the smallest id that links inside the block lead to."""
        ids = table["id"].to_numpy()
        a, b = similar_pairs(table["text"].combine_chunks(), similarity)
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
        return pa.table({"a": ids[root != ids], "b": root[root != ids]})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``cluster_id`` (the smallest id of its group) and ``kept``
    (whether it is that document).

    Groups are the connected components of verified links of at least ``similarity``.  Equal
    texts are one class and are compared once.  In each bucket the class that meets the most
    others over all bands leads, which in a group of edited copies is the one that they come
    from, and the rest are compared with it.  Where one of them does not link to the lead, as
    among pages made from one form, all members of the bucket are compared with one another.
    A null text or one without words stands alone.  Rows that repeat an id are one document
    with several texts.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.md5(text_col).alias("digest"))
    sized = rows.withColumn("size", F.octet_length("text").cast("bigint"))
    signed = materialize(sized.mapInArrow(_sign, "id bigint, digest string, size bigint, bands array<bigint>"), "signatures")
    classes = signed.where(F.size("bands") > 0).groupBy("digest").agg(F.min("id").alias("head"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    buckets = materialize(classes.select("head", "size", F.posexplode("bands").alias("band", "key")), "buckets")
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).where("n > 1")
    met = materialize(buckets.join(shared, ["band", "key"]), "shared-buckets")
    known = met.join(met.groupBy("head").agg(F.sum("n").alias("met")), "head")
    leads = known.groupBy("band", "key").agg(F.max_by("head", F.struct("met", -F.col("head"))).alias("lead"))
    led = materialize(met.join(leads, ["band", "key"]).select("band", "key", "n", "bytes", F.col("head").alias("a"), F.col("lead").alias("b")), "led-buckets")
    pairs = materialize(led.where("a != b").select("a", "b").distinct(), "pairs")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
    texts = named(rows.select("id", "text"), ids)
    scored = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a bigint, b bigint, similarity double")
    )
    links = materialize(scored.where(F.col("similarity") >= similarity).select("a", "b").distinct(), "lead-links")
    mixed = led.where("n > 2 and a != b").join(links, ["a", "b"], "left_anti").select("band", "key").distinct()
    parts = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("bytes") / BLOCK_BYTES))
    split = led.join(mixed, ["band", "key"]).withColumn("side", F.pmod(F.xxhash64("a"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = materialize(
        split.where((parts == 1) | (F.col("side") != F.col("other")))
        .select(F.col("a").alias("id"), F.xxhash64("band", "key", F.least("side", "other"), F.greatest("side", "other")).alias("block")), "blocks")
    rest = rows.select("id", "text").join(small(blocks), "id").groupBy("block").applyInArrow(_linked(similarity), "a bigint, b bigint")
    groups = connected_components(links.unionByName(rest), "a", "b")
    heads = signed.join(classes.select("digest", "head"), "digest", "left").select("id", F.coalesce("head", "id").alias("head"))
    return (
        heads.join(groups.withColumnRenamed("id", "head"), "head", "left")
        .groupBy("id").agg(F.min(F.coalesce("component", "head")).alias("cluster_id"))
        .select(F.col("id").alias(id_col), "cluster_id", (F.col("id") == F.col("cluster_id")).alias("kept"))
    )
