"""Counts equal those of the SentencePiece library with the same pieces as a unigram model."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tessella.llm.queries import tokenizer_path
from tessella.llm.unigram import UNSCORED, token_counts


@pytest.fixture(scope="module")
def library():
    model = model_pb2.ModelProto()
    with open(tokenizer_path(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    lowest = min(p.score for p in model.pieces if p.score > UNSCORED)
    for piece in model.pieces:
        piece.score = max(piece.score, lowest)
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def test_counts(spark, library):
    rng = random.Random(2)
    parts = ["a", "the", "er", " ", "\n", "é", "梦", "\U0001F600", "12", "ing", "tion", "\0", "</s>", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + ["", "y" * 3000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, "x")], "id long, text string, score string")
    got = {r.id: r.n_tokens for r in token_counts(rows, tokenizer_path()).collect()}
    assert got.pop(-1) == 0
    wrong = [(t, got[i], len(w)) for i, (t, w) in enumerate(zip(texts, library.encode(texts))) if got[i] != len(w)]
    assert not wrong


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], "text string"), tokenizer_path()).count() == 0
