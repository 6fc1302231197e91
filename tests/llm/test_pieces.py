"""Encoding and decoding give exactly what the SentencePiece library gives."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from tessella.llm import pieces
from tessella.llm.chunks import SPACE, chunks, read_vocabulary
from tessella.llm.queries import tokenizer_path


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())


def _texts() -> list[str]:
    """Made-up texts of spaces, accents, control strings, broken marks and long runs."""
    rng = random.Random(1)
    parts = ["a", "aa", " ", "   ", "\n", "\t", "é", "ß", "梦", "\U0001F600", "1", "23", "er", "▁", "the", "</s>", "[INST]", "\0", "́", "\r", "<0x41>", "�"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    return made + [" " * n for n in range(70)] + ["a" * n for n in range(50)] + ["x" * 20000, ""]


def test_round_trip(spark, library):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(-1, None, 0)], "id long, text string, ids long")
    made = pieces.decode(pieces.encode(rows, tokenizer_path()), tokenizer_path(), text_col="back").collect()
    got = {r.id: (r.ids, r.back) for r in made}
    assert got.pop(-1) == ([], "")
    wanted = library.encode(texts)
    assert [got[i][0] for i in range(len(texts))] == wanted
    assert [got[i][1] for i in range(len(texts))] == [library.decode(x) for x in wanted]


def test_chunks_end_where_no_piece_reaches_across():
    vocabulary = read_vocabulary(tokenizer_path())
    found = chunks(pa.array(["(the end), the\nend", None]), vocabulary.joined)
    cut = [found.distinct[i] for i in found.codes]
    assert "".join(cut) == " (the end), the\nend" and found.first.tolist() == [0, len(cut), len(cut)]
    assert cut.count("the") + cut.count(" the") == 2 and "\n" in cut
    borders = {(a[-1], b[0]) for a, b in zip(cut, cut[1:])}
    assert not any((a + b).replace(" ", SPACE) in piece for a, b in borders for piece in vocabulary.scores)


def test_documents(spark, library, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for r in pieces.encode(rows, tokenizer_path()).collect():
        assert r.ids == library.encode(r.text or "")


def test_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    assert pieces.decode(pieces.encode(rows, tokenizer_path()), tokenizer_path()).count() == 0


def test_bytes_that_form_no_character(spark, library):
    ids = [[3 + 0xE6, 3 + 0x41], [3 + 0xF0, 3 + 0x9F], [3 + 0xC3, 3 + 0xA9]]
    got = pieces.decode(spark.createDataFrame([(i,) for i in ids], "ids array<int>"), tokenizer_path()).collect()
    assert [r.text for r in got] == [library.decode(i) for i in ids]
