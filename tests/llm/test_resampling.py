"""Weights, scores and ranks equal those of a plain computation with zlib over every n-gram."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessella.llm import queries, resampling

SCHEMA = "doc_id long, text string, score string, id int"


def _grams(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _plain(docs, target):
    s, t = Counter(), Counter()
    found = [(i, *_grams(text)) for i, text in docs]
    for _, _, grams in found:
        s.update(grams)
    for text in target:
        t.update(_grams(text)[1])
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in range(10_000)]
    rows = []
    for i, n, grams in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[g] for g in grams)
        rows.append([i, n, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(long[:5 * len(long) // 100])}
    return {r[0]: (r[2], r[3], r[4], rank.get(r[0])) for r in rows}


def _texts(n):
    """Made-up texts with capitals, accents, signs and long words."""
    rng = random.Random(2)
    parts = ["The", "cat", "ÉTÉ", "é", "7", "a-b", "梦", "x" * 300, "y" * 70_000, "sat", "\0", "½"]
    return [" ".join(rng.choices(parts, weights=[9] * 7 + [2, 0.02] + [9] * 3, k=rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("part", [1 << 20, 40])
def test_plain_computation(spark, monkeypatch, part):
    monkeypatch.setattr(resampling, "PART", part)
    texts = _texts(400)
    assert all(sorted(g) == sorted(_grams(t)[1]) for t, g in zip(texts, _by_row(texts)))
    docs = [*enumerate(texts), (-1, None), (-2, ""), (-3, "...")]
    target = spark.createDataFrame([(t,) for t in [*texts[:20], None]], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(spark.createDataFrame([(i, t, "x", 0) for i, t in docs], SCHEMA), target).collect()}
    assert got == _plain(docs, texts[:20])


def _by_row(texts):
    rows, found, words = resampling.features(pa.array(texts))
    assert words.tolist() == [_grams(t)[0] for t in texts]
    return [found[rows == i].tolist() for i in range(len(texts))]


def test_documents(spark, sf0001):
    read = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).collect()
    wanted = _plain([(r.doc_id, r.text) for r in read("documents")], [r.text for r in read("benchmark")])
    assert {r.doc_id: tuple(r)[1:] for r in queries.resampled_documents(spark, sf0001).collect()} == wanted


def test_shift_over_zero_bytes():
    lengths = np.array([0, 1, 255, 256, 257, 70_000, 1 << 20])
    crc = zlib.crc32(b"start")
    wanted = [zlib.crc32(bytes(n), crc) ^ zlib.crc32(bytes(n)) for n in lengths.tolist()]
    assert resampling.shift(np.full(len(lengths), crc, np.uint32), lengths).tolist() == wanted


def test_repeats_and_empty_table(spark):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(spark.createDataFrame([], SCHEMA), target).count() == 0
    same = spark.createDataFrame([(1, "a b " * 20, "x", 0)] * 40 + [(None, "a", "x", 0)], SCHEMA)
    got = resampling.resample(same, target).collect()
    assert len(got) == 41 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
