"""Byte-level encoding gives exactly what the tiktoken library gives, and decoding restores the text."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tessella.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.BYTE_PAIR_RANKS)


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})


def _texts() -> list[str]:
    """Made-up texts of spaces, accents, contractions, control strings and long runs."""
    rng = random.Random(3)
    parts = ["a", "ing", " ", "   ", "\n", "\t", "é", "ß", "梦", "\U0001F600", "1", "23", "er", "'s", "'", "the", "</s>", "<|endoftext|>", "\0", "́", "\r", "\xa0", "　", "½", "-" * 9]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    return made + [c * n for c in " a-\n" for n in (*range(1, 9), 63, 127, 128, 129, 500)] + ["".join(rng.choices("abcdeéß", k=20_000)), ""]


def test_round_trip(spark, path, library):
    texts = _texts()
    rows = spark.createDataFrame([(f"t{i}", t, i) for i, t in enumerate(texts)] + [("none", None, 0), (None, "a b", 0), ("t0", "again", 0)], "doc_id string, text string, ids int")
    got = {}
    for r in byte_pairs.decode(byte_pairs.encode(rows, path), path).collect():
        got.setdefault(r.doc_id, []).append((r.ids, bytes(r.bytes)))
    assert got.pop("none") == [([], b"")]
    assert got.pop(None) == [(library.encode_ordinary("a b"), b"a b")]
    assert sorted(got["t0"]) == sorted((library.encode_ordinary(t), t.encode()) for t in (texts[0], "again"))
    assert all(got[f"t{i}"] == [(library.encode_ordinary(t), t.encode())] for i, t in enumerate(texts) if i)


def test_words_merged_together(path):
    """Made-up words, among them repeated letters, whose unions overlap."""
    ranks, rng = byte_pairs.read_ranks(path), random.Random(5)
    words = [bytes(rng.choices(b"aaaeinst \xc3\xa9\n", k=rng.randint(1, 40))) for _ in range(3000)] + [b"a" * 128, b"\xff"]
    ids, sizes = byte_pairs.merged_together(
        np.array([ranks[bytes([b])] for w in words for b in w]), np.array([len(w) for w in words]), byte_pairs.merge_table(ranks))
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [byte_pairs.merged(w, ranks) for w in words]
    assert [len(x) for x in byte_pairs._word_ids([], ranks, byte_pairs.merge_table(ranks))] == [0, 0]


def test_parts_of_a_long_text(spark, path, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART", 50)
    rng = random.Random(4)
    text = "".join(rng.choices(["word", " ", "  ", "\n", "7", "!", "'s"], k=5000))
    assert len(list(byte_pairs._parts(text))) > 50 and "".join(byte_pairs._parts(text)) == text
    assert sum((library.encode_ordinary(p) for p in byte_pairs._parts(text)), []) == library.encode_ordinary(text)


def test_documents(spark, path, library, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    assert {r.doc_id: r.ids for r in byte_pairs.encode(rows, path).collect()} == {i: library.encode_ordinary(t) for i, t in texts.items()}


def test_digests(spark, path, library, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    got = {r.doc_id: tuple(r)[1:] for r in queries.byte_pair_round_trip(spark, sf0001).collect()}
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert got[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_empty_table(spark, path):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(rows, path), path).count() == 0
