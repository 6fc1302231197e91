"""The pipeline keeps clean documents and acts on what each stage finds."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up texts in two alphabets, a copy, a near copy, a shared passage and a benchmark item."""
    rng = random.Random(9)
    texts = {i: _words(rng, 120, "abcdefg" if i % 2 else "opqrstu") for i in range(40)}
    texts[100] = texts[2]
    texts[101] = texts[3] + " extra words"
    texts[102] = _words(rng, 80, "opqrstu") + " " + " ".join(texts[4].split()[:70])
    item = _words(rng, 30, "abcdefg")
    texts[103] = f"{_words(rng, 60, 'abcdefg')} {item} {_words(rng, 60, 'abcdefg')}"
    rows = [(i, t, ("xx", "yy")[i % 2] if i < 100 else None, "s", len(t)) for i, t in texts.items()] + [(104, None, None, None, None), (105, "", "xx", "s", 0), (5, texts[5], "yy", "s", 1)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_stages(spark, folder):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == set(range(40)) | {102}
    assert all(r.exact for r in got.values())
    assert got[102].n_tokens < got[4].n_tokens


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.count() == 0
