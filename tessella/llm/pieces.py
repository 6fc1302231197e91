"""SentencePiece BPE encoding and decoding of whole texts.

Encoding takes the longest vocabulary match at each position and goes back when two adjacent
pieces could not stand side by side in a BPE result.  A pair can if merging its joined text
anew gives the pair again; a sequence whose adjacent pairs all can is the BPE encoding.
Positions from which no such sequence was found are marked, so each is given up once only.
"""

from __future__ import annotations

import functools
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.chunks import KEPT, SPACE, Vocabulary, chunks, gathered, read_vocabulary
from tessella.llm.words import slices
from tessella.session import ship_package


DECODED_IDS = 1 << 18
"""About as many ids are decoded at a time; a longer list is decoded on its own."""


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, list[int]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.characters = frozenset(p for p in vocabulary.scores if len(p) == 1)
        self.matches = ahocorasick.Automaton()
        for piece in vocabulary.scores:
            if self.merged(piece) == [piece]:
                self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.shorter = {}
        for piece in self.matches:
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.matches), None)

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored adjacent pair, the leftmost of equals, until none is a piece."""
        parts, scores = list(text), self.vocabulary.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        key = (left, right)
        found = self.pairs.get(key)
        if found is None:
            if len(self.pairs) > KEPT:
                self.pairs.clear()
            found = self.pairs[key] = self.merged(left + right) == [left, right]
        return found

    def backtracked(self, text: str) -> list[str]:
        """The BPE pieces of a text whose characters are all in the vocabulary."""
        size, fits = len(text), self.pairs.get
        longest: list[str | None] = [None] * (size + 1)
        for end, (back, piece) in self.matches.iter(text):  # by end, so the last match from a position is its longest
            longest[end - back] = piece
        failed, pieces, at, piece, last = bytearray(size + 1), [], 0, longest[0], None
        while at < size:
            while piece is not None and (failed[at + len(piece)] or last is not None and not (
                    found if (found := fits((last, piece))) is not None else self.fits(last, piece))):
                piece = self.shorter[piece]
            if piece is not None:
                pieces.append(piece)
                at += len(piece)
                last, piece = piece, longest[at]
            else:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
                last = pieces[-1] if pieces else None
        return pieces

    def encode(self, chunk: str) -> list[int]:
        ids = self.known.get(chunk)
        if ids is None:
            if len(self.known) > KEPT:
                self.known.clear()
            text, ids = chunk.replace(" ", SPACE), []
            for known, run in [(True, text)] if self.characters.issuperset(text) else groupby(text, self.characters.__contains__):
                if known:
                    ids += map(self.vocabulary.ids.__getitem__, self.backtracked("".join(run)))
                else:
                    ids += map(self.vocabulary.byte_ids.__getitem__, "".join(run).encode())
            self.known[chunk] = ids
        return ids

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        found = chunks(texts, self.vocabulary.joined)
        return gathered([self.encode(c) for c in found.distinct], found)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(read_vocabulary(path))


@functools.lru_cache(maxsize=2)
def _surfaces(path: str) -> tuple[pa.Array, np.ndarray]:
    vocabulary = read_vocabulary(path)
    spaced = np.zeros(len(vocabulary.surface), bool)
    spaced[[i for piece, i in vocabulary.ids.items() if piece.startswith(SPACE)]] = True
    return pa.array(vocabulary.surface, pa.large_binary()), spaced


def _repaired(raw: bytes) -> str:
    """Text in which each byte that begins no valid character is replaced by U+FFFD."""
    out = []
    while raw:
        try:
            out.append(raw.decode())
            break
        except UnicodeDecodeError as e:
            out += [raw[:e.start].decode(), "�"]
            raw = raw[e.start + 1:]
    return "".join(out)


def decode_all(ids: pa.ListArray, path: str) -> pa.Array:
    """Text of each list of ids, without the leading space that encoding adds."""
    pieces, spaced = _surfaces(path)
    ends = ids.offsets.to_numpy().astype(np.int64)
    flat = ids.values.to_numpy()[ends[0]:ends[-1]]
    ends = ends - ends[0]
    joined = pieces.take(pa.array(flat))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[:len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    starts, stops = offsets[ends[:-1]].copy(), offsets[ends[1:]]
    data = np.frombuffer(joined.buffers()[2], np.uint8) if len(flat) and joined.buffers()[2] is not None else np.zeros(0, np.uint8)
    full = np.flatnonzero(starts < stops)
    starts[full[spaced[flat[ends[:-1][full]]]]] += 1
    raw = data.tobytes()
    out = []
    for a, b in zip(starts.tolist(), stops.tolist()):
        try:
            out.append(raw[a:b].decode())
        except UnicodeDecodeError:
            out.append(_repaired(raw[a:b]))
    return pa.array(out, pa.string())


def _encoded(model_path: str):
    def run(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        made = [encoder(model_path).encode_all(part.column("text")) for part in parts]
        return pa.concat_arrays(made) if made else pa.array([], pa.list_(pa.int32()))

    return run


def _decoded(model_path: str):
    def run(ids: pa.Array) -> pa.Array:
        part = np.diff(ids.offsets.to_numpy(), prepend=0).cumsum()[1:] // DECODED_IDS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(ids)]
        return pa.concat_arrays([decode_all(ids.slice(a, b - a), model_path) for a, b in zip(cuts, cuts[1:])])

    return run


def encode(df: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the piece ids of each whole text, exactly those that the model's own library gives,
    without begin or end ids.  A null or empty text has an empty list.  All other columns and
    repeated rows stay; a column named ``ids_col`` is replaced."""
    ship_package(df.sparkSession)
    return df.withColumn(ids_col, F.arrow_udf(_encoded(model_path), "array<int>")(F.col(text_col)))


def decode(df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of each list of piece ids.  A null or empty list gives an empty text; byte
    pieces that form no valid character give U+FFFD."""
    ship_package(df.sparkSession)
    return df.withColumn(text_col, F.arrow_udf(_decoded(model_path), "string")(F.coalesce(F.col(ids_col), F.array().cast("array<int>"))))
