"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

All vocabulary matches come from one pass over a chunk.  For each end the best sum of scores
and its number of pieces are kept; of equal sums, that whose last piece is longest wins, which
is the rule of the SentencePiece library.
"""

from __future__ import annotations

import functools

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.chunks import KEPT, SPACE, Vocabulary, chunks, read_vocabulary
from tessella.llm.words import slices
from tessella.session import ship_package

UNKNOWN_PENALTY = 10.0
UNSCORED = -1e8
"""Scores below this stand for none; such pieces count as the lowest of the others."""


class Counter:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, tuple[float, int]] = {}
        lowest = min(x for x in vocabulary.scores.values() if x > UNSCORED)
        self.unknown = lowest - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.matches.add_word(piece, (len(piece), max(score, lowest)))
        self.matches.make_automaton()

    def best(self, chunk: str) -> tuple[float, int]:
        """The best sum of scores and the number of its pieces.  A character that is no piece
        counts as its UTF-8 bytes."""
        found = self.known.get(chunk)
        if found is None:
            if len(self.known) > KEPT:
                self.known.clear()
            text = chunk.replace(" ", SPACE)
            ends: list[list[tuple[int, float]]] = [[] for _ in text]
            for end, piece in self.matches.iter(text):  # at each end, the longest piece first
                ends[end].append(piece)
            sums, pieces = [0.0], [0]
            for end, c in enumerate(text):
                total, n = None, 0
                for size, score in ends[end]:
                    if total is None or sums[end + 1 - size] + score > total:
                        total, n = sums[end + 1 - size] + score, pieces[end + 1 - size] + 1
                if c not in self.vocabulary.scores and (total is None or sums[end] + self.unknown > total):
                    total, n = sums[end] + self.unknown, pieces[end] + len(c.encode())
                sums.append(total)
                pieces.append(n)
            found = self.known[chunk] = (sums[-1], pieces[-1])
        return found

    def count(self, texts: pa.Array) -> pa.Array:
        found = chunks(texts, self.vocabulary.joined)
        best = np.array([self.best(c) for c in found.distinct]).reshape(-1, 2)[found.codes]
        text = np.repeat(np.arange(len(texts)), np.diff(found.first))
        score, n = (np.bincount(text, best[:, i], minlength=len(texts)) for i in (0, 1))
        return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(score)], ["n_tokens", "score"])


@functools.lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(read_vocabulary(path))


def token_counts(df: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``score``, the sum of the scores of the best segmentation.

    The pieces and scores of any SentencePiece model serve as the unigram vocabulary.  A null
    or empty text has no token.  Rows and other columns stay; columns of these names are replaced.
    """
    ship_package(df.sparkSession)

    def run(texts: pa.Array) -> pa.Array:
        made = [counter(model_path).count(part.column("text")) for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        return pa.concat_arrays(made) if made else counter(model_path).count(texts)

    kept = [c for c in df.columns if c not in ("n_tokens", "score")]
    return df.withColumn("__counted", F.arrow_udf(run, "n_tokens bigint, score double")(F.col(text_col))).select(*kept, "__counted.*")
