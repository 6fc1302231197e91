"""Benchmark items are found in documents as by comparing every window, and clean documents stay."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tessella.llm.decontaminate import SHINGLE, SIMILARITY, drop_leaks, leaked_items

DOCS = "doc_id long, text string, similarity string, item string"
ITEMS = "item_id long, text string, size string"


def _bag(words):
    return Counter(tuple(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1))


def _best(text, item):
    """The highest weighted Jaccard similarity of the item and any window of its length."""
    words, wanted = text.lower().split(), item.lower().split()
    if min(len(words), len(wanted)) < SHINGLE:
        return 0.0
    bag, found = _bag(wanted), 0.0
    for start in range(max(1, len(words) - len(wanted) + 1)):
        here = _bag(words[start:start + len(wanted)])
        found = max(found, sum((here & bag).values()) / sum((here | bag).values()))
    return found


def test_equals_comparing_every_window(spark):
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(10**5)}" for _ in range(n)]

    items = {i: words(rng.choice([5, 12, 40, 90])) for i in range(20)}
    items[20] = ["again"] * 30
    items[21] = words(3)
    texts = {}
    for i in range(180):
        part = list(items[i % 22])
        for _ in range(i // 60):
            part[rng.randrange(len(part))] = "changed"
        if i % 7 == 0:
            part = part[:len(part) // 2]
        texts[i] = " ".join(words(rng.randrange(60)) + part + words(rng.randrange(60)))
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    odd = [(500, None, "x", "y"), (501, "", "x", "y"), (502, "a b c", "x", "y"), rows[1]]
    docs = spark.createDataFrame([*rows, *odd], DOCS)
    tests = spark.createDataFrame([(i, " ".join(w).upper(), "x") for i, w in items.items()] + [(600, None, "x"), (601, "", "x"), (0, " ".join(items[0]), "x")], ITEMS)
    wanted = {(i, j): s for i, t in texts.items() for j, w in items.items() if (s := _best(t, " ".join(w))) >= SIMILARITY}
    got = {(r.doc_id, r.item_id): r.similarity for r in leaked_items(docs, tests).collect()}
    assert len(wanted) > 50 and got == pytest.approx(wanted)
    kept = sorted(r.doc_id for r in drop_leaks(docs, tests).collect())
    assert kept == sorted(r[0] for r in [*rows, *odd] if r[0] not in {i for i, _ in wanted})


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f", "x", "y")], DOCS), spark.createDataFrame([(1, "a b c d e f", "x")], ITEMS)
    assert leaked_items(docs, items).count() == 1
    assert drop_leaks(docs, items.limit(0)).count() == 1
    assert drop_leaks(docs.limit(0), items).count() == 0
