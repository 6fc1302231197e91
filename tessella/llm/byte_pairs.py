"""Exact byte-level BPE encoding and decoding of whole texts.

Texts are split into words task by task, and each run of texts keeps its distinct words once.
The ranked merges run over the bytes of all these words together: in each step the two
neighbours of a word whose union has the lowest rank become one.  The rank map is laid out so
that a pair of neighbours is found with two array reads.  Ids of whole texts are then gathered
from the words, so no text is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.llm.words import slices
from tessella.session import ship_package

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
JOINT_BYTES = 128
"""Merging words together takes a step for each union of the longest one, so longer words, which are rare, are merged with a heap."""
PART = 1 << 20
RUN_BYTES = 16 << 20
"""Texts of about so many bytes share one list of distinct words; a longer list is merged less often but takes more memory."""
ID_BITS = 18
"""Pieces have ids below 262,143."""
PLACE_BITS = 40
"""Bits for a place in the joined words."""


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank, which is also the id, of every piece in a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(bytes.strip, f))}


def merge_table(ranks: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """``(left, right, cells)``: a table of all pairs of pieces ``a`` and ``b`` that side by side
    form a piece.  Their key ``a << ID_BITS | b`` stands, with the id of that piece in the lower bits, in cell
    ``key % left`` or in cell ``left + key % right`` (cuckoo hashing).  Free cells hold a key
    that no pair has."""
    free = (1 << 3 * ID_BITS) - 1
    if max(ranks.values()) >= (1 << ID_BITS) - 1:
        raise ValueError(f"ids must be below {(1 << ID_BITS) - 1}")
    pairs = [(ranks[piece[:cut]] << ID_BITS | ranks[piece[cut:]], rank)
             for piece, rank in ranks.items() for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks]
    entries = np.array([key << ID_BITS | rank for key, rank in pairs], np.int64)
    left = 5 * len(entries) // 4 | 1
    while True:
        sizes, waiting = (left, left + 2), entries
        halves = [np.full(n, -1, np.int64) for n in sizes]
        for turn in range(200):
            half, at = halves[turn % 2], (waiting >> ID_BITS) % sizes[turn % 2]
            evicted = np.unique(half[at])
            half[at] = waiting
            waiting = np.concatenate([waiting[half[at] != waiting], evicted[evicted >= 0]])
            if not len(waiting):
                cells = np.concatenate(halves)
                return *sizes, np.where(cells < 0, free, cells)
        left = 2 * left + 1


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a long word by the same rule: lowest rank first, leftmost of equal ones."""
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    waiting = [(ranks[word[i:i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapq.heapify(waiting)

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(word):
            end = ends[ends[i]]
            rank = ranks.get(word[i:end])
            if rank is not None:
                heapq.heappush(waiting, (rank, i, end))

    while waiting:
        _, i, end = heapq.heappop(waiting)
        if ends[i] in (0, end) or ends[i] >= len(word) or ends[ends[i]] != end:
            continue
        ends[ends[i]], ends[i] = 0, end
        if end < len(word):
            before[end] = i
        offer(before[i])
        offer(i)
    out, i = [], 0
    while i < len(word):
        out.append(ranks[word[i:ends[i]]])
        i = ends[i]
    return out


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about ``PART`` characters.  No match holds white space after other
    characters, so a cut between them changes none."""
    at = 0
    while len(text) - at > PART:
        cut = regex.search(r"\S(?=\s)", text, pos=at + PART - 1)
        if not cut:
            break
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:] if at else text


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together until they hold ``RUN_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= RUN_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def unions(left_ids: np.ndarray, right_ids: np.ndarray, table: tuple[int, int, np.ndarray]) -> np.ndarray:
    """The id of the piece that each pair of neighbours forms, or a number of ``1 << ID_BITS`` or more.

    A cell xor the key of a pair is the id of their union where the cell belongs to that pair,
    and a larger number elsewhere, so the lesser of a pair's two cells decides."""
    left, right, cells = table
    keys = left_ids << ID_BITS | right_ids
    return np.minimum(cells[keys % left] ^ keys << ID_BITS, cells[keys % right + left] ^ keys << ID_BITS).clip(max=1 << ID_BITS)


def merged_together(ids: np.ndarray, sizes: np.ndarray, table: tuple[int, int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of many words in a row and how many each has, from the ids and numbers of their bytes.

    Every step makes the lowest-ranked union of each word, the leftmost of equal ones, and sets
    aside the words that have none."""
    none = 1 << ID_BITS
    out, at, word = np.full(len(ids), -1, np.int64), np.arange(len(ids)), np.repeat(np.arange(len(sizes)), sizes)
    ids, union = ids.astype(np.int64), np.full(len(ids), none)
    inner = np.flatnonzero(word[1:] == word[:-1])
    union[inner] = unions(ids[inner], ids[inner + 1], table)
    while len(ids):
        heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        best = np.minimum.reduceat(union << PLACE_BITS | np.arange(len(ids)), heads)
        open_ = best >> PLACE_BITS < none
        place = best[open_] & (1 << PLACE_BITS) - 1
        ids[place] = union[place]
        kept = np.repeat(open_, np.diff(heads, append=len(ids)))
        out[at[~kept]] = ids[~kept]
        kept[place + 1] = False
        moved = (np.cumsum(kept) - 1)[place]
        ids, at, word, union = ids[kept], at[kept], word[kept], union[kept]
        for i in (moved, moved[moved > 0] - 1):
            inside = i + 1 < len(ids)
            inside[inside] = word[i[inside]] == word[i[inside] + 1]
            union[i[~inside]] = none
            i = i[inside]
            union[i] = unions(ids[i], ids[i + 1], table)
    made = out >= 0
    return out[made], np.bincount(np.repeat(np.arange(len(sizes)), sizes)[made], minlength=len(sizes))


def _word_ids(words: list[bytes], ranks: dict[bytes, int], table: tuple[int, int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each has."""
    single = np.array([ranks[bytes([b])] for b in range(256)])
    ready = {i: [ranks[w]] if w in ranks else merged(w, ranks) for i, w in enumerate(words) if w in ranks or len(w) > JOINT_BYTES}
    rest = [i for i in range(len(words)) if i not in ready]
    ids, counts = merged_together(single[np.frombuffer(b"".join(words[i] for i in rest), np.uint8)], np.array([len(words[i]) for i in rest], np.int64), table)
    sizes = np.zeros(len(words), np.int64)
    sizes[rest] = counts
    sizes[list(ready)] = [len(v) for v in ready.values()]
    joint = np.ones(len(words), bool)
    joint[list(ready)] = False
    joint = np.repeat(joint, sizes)
    flat = np.empty(len(joint), np.int32)
    flat[joint], flat[~joint] = ids, [x for v in ready.values() for x in v]
    return flat, sizes


def _encoded(ranks: dict[bytes, int], pattern: str):
    table = merge_table(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for joined in _joined(batches):
            for part in slices(joined, "text", size=RUN_BYTES):
                known = defaultdict(count().__next__)
                codes = [np.concatenate([np.fromiter(map(known.__getitem__, split.findall(p)), np.int32) for p in _parts(t or "")])
                         for t in part.column("text").to_pylist()]
                flat, sizes = _word_ids([w.encode() for w in known], ranks, table)
                begins = np.cumsum(sizes) - sizes
                found = [flat[np.repeat(begins[c] - np.cumsum(sizes[c]) + sizes[c], sizes[c]) + np.arange(sizes[c].sum())] for c in codes]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], ["id", "ids"])

    return run


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """``(id, ids)``: the ids of each whole text, each match of ``pattern`` encoded by itself,
    without special tokens.  A null or empty text has an empty list, a null id stays, and rows
    that repeat an id stay rows of their own.  Other columns are left out."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(_encoded(read_ranks(ranks_path), pattern), schema).withColumnRenamed("id", id_col)


def decode(df: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "bytes") -> DataFrame:
    """Add the bytes that each list of ids stands for; a null or empty list gives none.  All
    columns and rows stay; a column named ``bytes_col`` is replaced."""
    ranks = read_ranks(ranks_path)
    surface = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        surface[rank] = piece.hex()
    pieces = F.split(F.lit(" ".join(surface)), " ")
    joined = F.array_join(F.transform(F.coalesce(F.col(ids_col), F.array().cast("array<int>")), lambda i: F.get(pieces, i)), "")
    return df.withColumn(bytes_col, F.unhex(joined))
