"""Repeated passages are found with their exact characters, and nothing else is."""

from __future__ import annotations

import random

import pyarrow as pa

from tessella.llm import passages
from tessella.llm.passages import drop_repeated_passages, repeated_passages, window_keys

SCHEMA = "doc_id long, text string, first_id string"


def _words(rng, n):
    return [f"{rng.choice('aéß')}{rng.randrange(10**6)}" for _ in range(n)]


def test_passages(spark):
    rng = random.Random(4)
    shared, near, line = _words(rng, 51), _words(rng, 120), _words(rng, 20)
    other = list(near)
    other[60] = "changed"
    texts = {i: " ".join(_words(rng, 200) + line + _words(rng, 60)) for i in range(30)}
    texts[1] = " ".join(_words(rng, 30) + shared + _words(rng, 70))
    texts[40] = " ".join(_words(rng, 90) + shared + _words(rng, 10))
    texts[41] = " ".join(near)
    texts[42] = " ".join(_words(rng, 40) + other)
    texts[43] = "one two three"
    texts[44] = "one two three"
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(50, None, "x"), (51, "", "x"), (40, texts[40], "x")], SCHEMA)
    found = {(r.doc_id, r.first_id): texts[r.doc_id][r.begin_char:r.end_char] for r in repeated_passages(rows).collect()}
    assert found == {(40, 1): " ".join(shared), (42, 41): " ".join(other)}
    cut = {r.doc_id: r.text for r in drop_repeated_passages(rows).collect()}
    assert cut.pop(50) is None and cut.pop(51) == ""
    assert cut[40] == texts[40].replace(" ".join(shared) + " ", "")
    assert all(t == texts[i] for i, t in cut.items() if i not in (40, 42))


def test_edited_passages_share_a_key():
    """One changed word in the middle of 50 leaves a similarity of 0.8."""
    rng, texts, pairs = random.Random(8), [], 4000
    for _ in range(pairs):
        passage = _words(rng, 50)
        texts += [" ".join(passage), " ".join(passage[:25] + ["changed"] + passage[26:])]
    rows, keys = window_keys(pa.array(texts), 46)
    found = [set() for _ in texts]
    for row, key in zip(rows.tolist(), keys.tolist()):
        found[row].add(key)
    assert sum(a.isdisjoint(b) for a, b in zip(found[::2], found[1::2])) <= pairs / 1000


def test_repeats_around_a_common_line(spark):
    """The first document of the line has only the line, the repeats have six more words in common."""
    rng = random.Random(5)
    texts = []
    for n in (30, 40, 44):
        line = _words(rng, n)
        texts.append(" ".join(_words(rng, 40) + line + _words(rng, 40)))
        for _ in range(60):
            passage = _words(rng, 3) + line + _words(rng, 47 - n)
            texts += [" ".join(_words(rng, 20) + passage + _words(rng, 20)) for _ in range(2)]
    found = {(r.doc_id, r.first_id) for r in repeated_passages(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert found == {(121 * k + 2 * i + 2, 121 * k + 2 * i + 1) for k in range(3) for i in range(60)}


def test_edited_repeats_around_a_common_line(spark):
    """As above, but one word near the edge of each repeat differs, so no whole stretch is the same."""
    rng = random.Random(15)
    line = _words(rng, 41)
    texts = [" ".join(_words(rng, 40) + line + _words(rng, 40))]
    for _ in range(400):
        passage = _words(rng, 5) + line + _words(rng, 5)
        texts += [" ".join(_words(rng, 20) + p + _words(rng, 20)) for p in (passage, passage[:1] + ["changed"] + passage[2:])]
    found = {(r.doc_id, r.first_id) for r in repeated_passages(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert found == {(2 * i + 2, 2 * i + 1) for i in range(400)}


def _shared_with_an_earlier(texts):
    """Documents of which 50 consecutive words stand in an earlier one, by comparing all windows."""
    seen, found = set(), set()
    for i, text in enumerate(texts):
        words = text.split()
        mine = {tuple(words[a:a + 50]) for a in range(len(words) - 49)}
        if mine & seen:
            found.add(i)
        seen |= mine
    return found


def test_all_windows(spark, monkeypatch):
    """No repeat is lost, and cutting the input otherwise gives the same rows."""
    rng = random.Random(9)
    pool, texts = [_words(rng, rng.choice([20, 30, 45, 50, 70])) for _ in range(40)], []
    for _ in range(400):
        texts.append(" ".join(sum((rng.choice([_words(rng, 15), rng.choice(pool)]) for _ in range(6)), [])))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = set(map(tuple, repeated_passages(rows).collect()))
    assert {r[0] for r in found} >= _shared_with_an_earlier(texts)
    monkeypatch.setattr(passages, "HELD_KEYS", 50)
    assert set(map(tuple, repeated_passages(rows.repartition(7)).collect())) == found


def test_groups_of_copies(spark):
    rng = random.Random(6)
    shared = " ".join(_words(rng, 60))
    rows = spark.createDataFrame([(i, " ".join(_words(rng, 30)) + " " + shared, "x") for i in range(300)], SCHEMA)
    found = [(r.doc_id, r.first_id) for r in repeated_passages(rows).collect()]
    assert {i for i, _ in found} == set(range(1, 300)) and all(first < i for i, first in found)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
