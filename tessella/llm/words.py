"""Hashes of the words and word shingles of whole Arrow text columns, computed with NumPy.

A word is a run of bytes other than ASCII white space; ASCII capitals count as small letters.
A shingle is ``size`` consecutive words; a text with fewer words has one shingle of them all,
a null text or one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of each unsigned 64-bit value (the splitmix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_BYTE = mix(_FOLD)
_PLACES = mix(np.arange(64, dtype=np.uint64)) | np.uint64(1)


class Words(NamedTuple):
    """``first[d]`` to ``first[d + 1]`` are the words of text ``d``; begins and ends are byte
    offsets into ``data``, the joined UTF-8 bytes of the texts, which start at ``offsets``."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class Shingles(NamedTuple):
    """``at`` is the index of each shingle's first word; ``text`` the row it belongs to."""

    hashes: np.ndarray
    at: np.ndarray
    text: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and the offset where each text begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, *columns: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of text at most, which keeps temporary arrays
    small; a longer text is a run of its own.  Memory that is no longer used then goes back to
    the system, as workers live on for later stages."""
    lengths = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    gap = _SPACE[data]
    inside = ~gap
    full = offsets[:-1] < offsets[1:]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= gap[:-1]
    closes[:-1] &= gap[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    begins, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(begins, offsets)
    if not len(begins):
        return Words(np.zeros(0, np.uint64), begins, ends, first, data, offsets)
    lengths = ends - begins
    at = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    powers = np.full(int(lengths.max()), 0x100000001B3, np.uint64)
    hashes = np.add.reduceat(_BYTE[data[inside]] * np.cumprod(powers)[place], at)
    return Words(mix(hashes), begins, ends, first, data, offsets)


def shingles(found: Words, size: int = SHINGLE) -> Shingles:
    count = np.diff(found.first)
    text = np.repeat(np.arange(len(count)), count)
    n = len(text)
    if n >= size:
        whole = np.flatnonzero(text[:n - size + 1] == text[size - 1:])
        hashes = sum(found.hashes[j:n - size + 1 + j] * _PLACES[j] for j in range(size))[whole]
    else:
        whole, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    few = np.flatnonzero((count > 0) & (count < size))
    if len(few):
        short = found.first[few]
        rest = sum(np.where(j < count[few], found.hashes[np.minimum(short + j, n - 1)] * _PLACES[j], np.uint64(0)) for j in range(size))
        whole, hashes = np.concatenate([whole, short]), np.concatenate([hashes, rest])
        order = np.argsort(whole, kind="stable")
        whole, hashes = whole[order], hashes[order]
    return Shingles(mix(hashes), whole, text[whole])


def within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that sort by text and then by hash: 24 bits of row number, 40 bits of hash."""
    return (text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
