"""Draw documents that resemble a target corpus, by importance weights over hashed n-grams.

Words are joined by single spaces and the running CRC-32 after each word is kept, so a text is
scanned once for all its n-grams.  As a CRC is linear over GF(2), the CRC of any n-gram follows
from the running values at its two ends: the earlier one is shifted over the n-gram's length
and cancelled from the later one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.words import slices
from tessella.operators.relational import ordered_row_numbers
from tessella.session import materialize, ship_package

BUCKETS = 10_000
WORDS = 3
LEAST_WORDS = 20
PART = 1 << 20

_LETTERS = bytes(range(97, 123))
_KEPT = bytes(b if b >= 128 or 48 <= b < 58 or b in _LETTERS else b + 32 if 65 <= b < 91 else 32 for b in range(256))
"""ASCII capitals as small letters, and all ASCII characters other than letters and digits as spaces."""


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_BYTE = _byte_table()


def _shifted(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Shift by the operator of each row's length: ``by`` is one table or one table a row."""
    parts = [(crc >> np.uint32(8 * i)) & np.uint32(255) for i in range(4)]
    return by[..., 0, :][parts[0]] ^ by[..., 1, :][parts[1]] ^ by[..., 2, :][parts[2]] ^ by[..., 3, :][parts[3]]


def _short_shifts() -> np.ndarray:
    """``[n, i, b]``: byte ``b`` at place ``i`` of a CRC, shifted over ``n`` zero bytes, for ``n`` up to 255."""
    state = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None])
    out = np.empty((256, 4, 256), np.uint32)
    for n in range(256):
        out[n] = state
        state = (state >> np.uint32(8)) ^ _BYTE[state & np.uint32(255)]
    return out


_SHORT = _short_shifts()


def shift(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs as they stand after ``lengths`` more zero bytes."""
    low = (lengths & 255) * 1024
    flat = _SHORT.reshape(-1)
    out = flat[low + (crc & np.uint32(255))]
    for i in (1, 2, 3):
        out ^= flat[low + 256 * i + ((crc >> np.uint32(8 * i)) & np.uint32(255))]
    rest, table = lengths >> 8, None
    while rest.any():
        table = _shifted(_SHORT[255], _SHORT[1]) if table is None else _shifted(table, table)
        odd = (rest & 1).astype(bool)
        out[odd] = _shifted(out[odd], table)
        rest = rest >> 1
    return out


def _runs(texts: pa.Array) -> Iterator[tuple[int, list[bytes], int]]:
    """Row number, words, and how many of them were in the row's run before.  A long text comes
    in several runs, each with the last words of the one before."""
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        text, at, kept = text or b"", 0, []
        while at < len(text):
            end = at + PART
            while end < len(text) and _KEPT[text[end]] != 32:
                end += 1
            found = text[at:end].translate(_KEPT).split()
            yield row, kept + found, len(kept)
            kept, at = (kept + found)[1 - WORDS:], end


def features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number and bucket of every n-gram of one to ``WORDS`` words, repeats included, and the
    number of words of each row."""
    rows, found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
    for row, run, known in _joined(texts):
        lengths = np.fromiter(map(len, run), np.int64, len(run))
        after = np.fromiter(accumulate(run, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), np.uint32, len(run) + 1)
        inner = ~after[:-1]
        before = ~((inner >> np.uint32(8)) ^ _BYTE[(inner ^ np.uint32(32)) & np.uint32(255)])
        ends = np.cumsum(lengths + 1)
        np.add.at(counts, row[~known], 1)
        for n in range(1, min(WORDS, len(run)) + 1):
            last = np.arange(n - 1, len(run))
            last = last[(row[last] == row[last - n + 1]) & ~known[last]]
            first = last - n + 1
            crc = after[last + 1] ^ shift(before[first], ends[last] - ends[first] + lengths[first])
            rows.append(row[last])
            found.append(crc.astype(np.int64) % buckets)
    return np.concatenate(rows), np.concatenate(found), counts


def _joined(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Runs put together to about ``PART`` bytes: the row of each word, the words, and whether a
    word was in its row's run before."""
    rows, sizes, repeats, words, size = [], [], [], [], 0

    def whole():
        row, known = np.repeat(rows, sizes).astype(np.int64), np.zeros(len(words), bool)
        for at, n in zip(np.cumsum(sizes) - sizes, repeats):
            known[at:at + n] = True
        return row, words, known

    for row, run, kept in _runs(texts):
        if kept and words:
            yield whole()
            rows, sizes, repeats, words, size = [], [], [], [], 0
        rows.append(row)
        sizes.append(len(run))
        repeats.append(kept)
        words += run
        size += sum(map(len, run))
        if size >= PART:
            yield whole()
            rows, sizes, repeats, words, size = [], [], [], [], 0
    if words:
        yield whole()


def _counted(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(features(part.column("text"), buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, n)``: n-grams of all texts in each bucket that has any."""
    ship_package(texts.sparkSession)
    parts = texts.select(F.col(text_col).alias("text")).mapInArrow(_counted(buckets), "bucket bigint, n bigint")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def _weighed(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, found, words = features(part.column("text"), len(gains))
                n, weight = np.bincount(rows, minlength=len(words)), np.zeros(len(words), np.int64)
                np.add.at(weight, rows, gains[found])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(words), pa.array(n), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    return run


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much more often the target has its n-grams,
    with one added to each count, as a whole number (rounded down).  Only ``buckets`` numbers reach the driver."""
    counts = []
    for texts in (target, docs):
        n = np.zeros(buckets, np.int64)
        for r in bucket_counts(texts, text_col, buckets).collect():
            n[r.bucket] = r.n
        counts.append(n)
    t, s = counts
    ratio = (t + 1.0) * (s.sum() + buckets) / ((s + 1.0) * (t.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def _noise(id_col: str, seed: int) -> Column:
    """1000 times a Gumbel-distributed number made from the seed and the id, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` for every document.

    ``weight`` is the sum of bucket gains over the document's n-grams, ``score`` adds seeded
    Gumbel noise, so the highest scores are a sample without replacement by weight.  Of the
    documents with ``LEAST_WORDS`` words or more, ``percent`` in a hundred (rounded down) are drawn and
    ranked from 1, equal scores by id; the others have no rank.  A word is a run of letters,
    digits and non-ASCII characters, capitals A to Z count as small; a null or empty text has
    none and weighs 0.  Rows that repeat an id are rows of their own.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(docs, target, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    weighed = rows.mapInArrow(_weighed(gains), f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    scored = materialize(weighed.withColumn("score", F.col("weight") + _noise("id", seed)), "weights")
    enough = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(enough).count() * percent // 100
    ranked = ordered_row_numbers(scored.where(enough), [F.col("score").desc(), F.col("id").asc(), F.col("weight").asc(), F.col("n_features").asc()])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
