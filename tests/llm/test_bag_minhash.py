"""Signatures estimate weighted Jaccard similarity, and groups equal those of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessella.llm import bag_minhash
from tessella.llm.bag_minhash import near_duplicates, overlap, signatures, similar_pairs

SCHEMA = "doc_id long, text string, kept string"


def _similarity(a: str, b: str) -> float:
    def bag(text):
        w = text.lower().split()
        return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / max(sum((x | y).values()), 1)


def _edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = str(rng.randrange(10**6))
    return " ".join(words)


def test_signatures_are_unbiased():
    rng = random.Random(1)
    base = " ".join(rng.choices("abcdefgh", k=300)) + " same" * 60
    for edits in (0, 4, 20):
        other = _edited(rng, base, edits)
        signed, _ = signatures(pa.array([base, other]), 4000)
        wanted = _similarity(base, other)
        assert abs((signed[0] == signed[1]).mean() - wanted) < 0.04
        assert np.isclose(overlap(pa.array([base]), pa.array([other]))[0], wanted)


def test_groups(spark):
    rng = random.Random(2)
    texts = {}
    for g in range(25):
        base = " ".join(str(rng.randrange(5000)) for _ in range(rng.choice([3, 40, 300])))
        for k in range(rng.choice([1, 2, 12])):
            texts[len(texts) * 7 % 1009] = _edited(rng, base, rng.choice([0, 0, 1, 3, 30]) if k else 0)
    root = {i: i for i in texts}
    for _ in range(len(texts)):
        changed = False
        for i in texts:
            for j in texts:
                if root[j] < root[i] and _similarity(texts[i], texts[j]) >= 0.8:
                    root[i], changed = root[j], True
        if not changed:
            break
    rows = [(i, t, "x") for i, t in texts.items()] + [(2001, None, "x"), (2002, "", "x"), (2003, "", "x"), min((i, t, "x") for i, t in texts.items())]
    got = {r.doc_id: r.cluster_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got.pop(i) for i in (2001, 2002, 2003)] == [2001, 2002, 2003]
    assert got == root


def test_similar_pairs_match_their_definition():
    rng = random.Random(3)
    base = " ".join(rng.choices("abc", k=90)) + " same" * 30
    texts = [_edited(rng, base, n) for n in (0, 1, 2, 3, 4, 6, 9)] + ["", "one two", "one two", None]
    wanted = {(i, j) for j in range(10) for i in range(j) if _similarity(texts[i], texts[j]) >= 0.8}
    assert set(zip(*(x.tolist() for x in similar_pairs(pa.array(texts), 0.8)))) == wanted


@pytest.mark.parametrize("block", [bag_minhash.BLOCK, 20])
def test_copies_among_pages_of_one_form(spark, monkeypatch, block):
    """Pages of one form have a similarity of 0.78, and two copies of a page one of 0.84."""
    monkeypatch.setattr(bag_minhash, "BLOCK", block)
    rng = random.Random(5)
    form, rows = [str(rng.randrange(10**6)) for _ in range(400)], []
    for page in range(80):
        both = {at: f"{page}-{at}" for at in (20, 60, 100)}
        for copy in range(2):
            own = {at: f"{page}-{at}-{copy}" for at in range(140, 400, 40)}
            rows.append((2 * page + copy, " ".join((both | own).get(i, w) for i, w in enumerate(form)), "x"))
    got = {r.doc_id: r.cluster_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i - i % 2 for i in range(160)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
