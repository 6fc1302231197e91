"""Cut texts where no vocabulary piece can reach across, so that each distinct chunk is
tokenized once per worker and whole texts are put together from chunk results."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tessella.llm.words import text_bytes

SPACE = "▁"
KEPT = 200_000
"""Chunks whose results a worker keeps; when full, it forgets them all and starts again."""


WORDS = np.ones((256, 256), bool)
"""Cuts texts before each run of spaces and around each line break."""
WORDS[:, 32], WORDS[32, 32] = False, True
WORDS[:, 10] = WORDS[10] = False


class Vocabulary(NamedTuple):
    """Ordinary pieces with their ids and scores, ids of the 256 byte pieces, all pieces
    by id as the bytes that they stand for, and for the last byte of a character and the first byte
    of the next one whether any piece holds them side by side."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surface: list[bytes]
    joined: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model that adds one leading space and changes no text otherwise."""
    model = model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    norm, kind = model.normalizer_spec, model_pb2.ModelProto.SentencePiece
    if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"{path}: only models without text normalisation and with a leading space are supported")
    if any(p.type == kind.USER_DEFINED for p in model.pieces) or not model.trainer_spec.byte_fallback:
        raise ValueError(f"{path}: only models with byte fallback and without user-defined pieces are supported")
    scores, ids, byte_ids, surface = {}, {}, [0] * 256, []
    for i, p in enumerate(model.pieces):
        if p.type == kind.BYTE:
            byte_ids[int(p.piece[3:-1], 16)] = i
            surface.append(bytes([int(p.piece[3:-1], 16)]))
        elif p.type in (kind.NORMAL, kind.UNUSED):
            scores[p.piece], ids[p.piece] = p.score, i
            surface.append(p.piece.replace(SPACE, " ").encode())
        else:
            surface.append(model.trainer_spec.unk_surface.encode() if p.type == kind.UNKNOWN else b"")
    joined = np.zeros((256, 256), bool)
    for piece in scores:
        characters = [c.encode() for c in piece.replace(SPACE, " ")]
        for a, b in zip(characters, characters[1:]):
            joined[a[-1], b[0]] = True
    return Vocabulary(scores, ids, byte_ids, surface, joined)


class Chunks(NamedTuple):
    """``codes[first[d]:first[d + 1]]`` are the positions in ``distinct`` of the chunks of text ``d``."""

    codes: np.ndarray
    distinct: list[str]
    first: np.ndarray


def chunks(texts: pa.Array, joined: np.ndarray = WORDS) -> Chunks:
    """Chunks of each text with the leading space added; an empty or null text has none.

    A chunk ends between two characters that no piece holds side by side, as ``joined`` tells by
    their bytes.  The character that marks spaces in pieces counts as a space.
    """
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    data, offsets = text_bytes(pc.if_else(pa.array(empty), pa.scalar("", texts.type), pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))))
    begins = np.zeros(len(data), bool)
    begins[1:] = ((data[1:] & 0xC0) != 0x80) & ~joined[data[:-1], data[1:]]
    begins[offsets[:-1][~empty]] = True
    begins = np.flatnonzero(begins)
    ends = pa.py_buffer(np.append(begins, len(data)).astype(np.int64))
    coded = pa.LargeStringArray.from_buffers(len(begins), ends, pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    return Chunks(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist(), np.searchsorted(begins, offsets))


def gathered(values: list[list[int]], found: Chunks) -> pa.ListArray:
    """The values of all chunks of a text in a row, as one list per text."""
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    flat = np.fromiter((x for v in values for x in v), np.int32, int(sizes.sum()))
    size = sizes[found.codes]
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat((np.cumsum(sizes) - sizes)[found.codes] - ends[:-1], size) + np.arange(ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends[found.first].astype(np.int32)), pa.array(flat[at]))
