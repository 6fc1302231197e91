"""Passages of about fifty words or more that documents repeat from earlier ones.

Each word shingle gets a min-hash value from several functions.  In the Cartesian tree over
one function's values, every node that spans a passage length or more is a compact window: all
passages inside the span that contain the node share its value as their signature.  Those
nodes are exactly the runs of equal minima as a window of that length slides over the text, so
the runs are computed and the tree is not stored.  Runs of two functions are intersected, and
documents that share a pair of values are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.selection import named, small
from tessella.llm.words import SHINGLE, mix, shingles, slices, within, words
from tessella.session import materialize, ship_package

PASSAGE_WORDS = 50
PAIRS_OF_HASHES = 8
"""Passages with a similarity of 0.8 agree in a pair with a chance of 0.64, so about one in 3,500 agrees in none."""
HELD_KEYS = 1 << 20
HELD_WINDOWS = 1 << 13
"""So many windows are copied at a time, which takes about 3 MB."""
FOUND_SHARE = 8 / 9
"""Two equally long passages that share 8/9 of their shingles have a Jaccard similarity of 0.8."""
PART_SHARE = 1 / 2
"""Where a document has no more than half of a window, all keys of the window lead to it with a chance below one in 50,000."""

NAMES = ["id", "lead", "begins", "ends", "key", "others"]


def _minima(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (span - size)], values[span - size:]) if span > size else values


def window_keys(texts: pa.Array, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of all intersections of compact windows."""
    grams = shingles(words(texts))
    if len(grams.text) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = grams.text[:len(grams.text) - span + 1]
    whole = text == grams.text[span - 1:]
    rows, keys = [], []
    for pair in range(PAIRS_OF_HASHES):
        a, b = (_minima(mix(grams.hashes ^ mix(np.full(1, 2 * pair + k + 1, np.uint64))), span) for k in (0, 1))
        new = whole.copy()
        new[1:] &= (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (text[1:] != text[:-1])
        rows.append(text[new])
        keys.append(mix(a[new] + mix(b[new])))
    return np.concatenate(rows), np.concatenate(keys)


def _grouped(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row for each key: its smallest id and its other ids."""
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    head, again = np.ones(len(keys), bool), np.zeros(len(keys), bool)
    head[1:] = keys[1:] != keys[:-1]
    again[1:] = ~head[1:] & (ids[1:] == ids[:-1])
    other = ~head & ~again
    ends = np.append(np.concatenate([[0], np.cumsum(other)])[:-1][head], other.sum()).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[head].view(np.int64)), pa.array(ids[head]), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids[other]))], ["key", "id", "others"])


def _keyed(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys with the documents that have them.  Rows are put together for about ``HELD_KEYS``
        keys at a time, so a common key is no large group later."""
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                rows, found = window_keys(part.column("text"), span)
                held.append((part.column("id").to_numpy(zero_copy_only=False)[rows], found))
                size += len(found)
                if size >= HELD_KEYS:
                    yield _grouped(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield _grouped(*map(np.concatenate, zip(*held)))

    return run


def shared_passages(a: pa.Array, b: pa.Array, span: int) -> tuple[np.ndarray, ...]:
    """Row numbers, first and end characters of the passages of each text in ``a`` that the text beside it in
    ``b`` has too: unions of windows of ``span`` shingles of which ``FOUND_SHARE`` occur there.

    Then row numbers and hashes of the windows of which ``PART_SHARE`` or more occur there, but too few, and
    row numbers and hashes of shingles that ``b`` lacks in them.  Two windows that differ in no more shingles than
    a passage may have in common one of the least missing ones, so these are taken from each window."""
    found = words(a)
    mine, theirs = shingles(found), shingles(words(b))
    none = np.zeros(0, np.int64)
    if len(mine.text) < span or not len(theirs.text):
        return none, none, none, none, none, none, none
    known = np.isin(within(mine.text, mine.hashes), within(theirs.text, theirs.hashes))
    total = np.concatenate([[0], np.cumsum(known)])
    met, whole = total[span:] - total[:-span], mine.text[:len(known) - span + 1] == mine.text[span - 1:]
    good = (met >= FOUND_SHARE * span) & whole
    partly = np.flatnonzero((met >= PART_SHARE * span) & whole & ~good)
    least = int(span - FOUND_SHARE * span) + 1
    missing = np.where(known, np.uint64(2**64 - 1), mine.hashes)
    views = np.lib.stride_tricks.sliding_window_view(missing, span)
    missing = np.concatenate([np.partition(views[partly[i:i + HELD_WINDOWS]], least - 1, axis=1)[:, :least].copy()
                              for i in range(0, len(partly) or 1, HELD_WINDOWS)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(mine.hashes))])
    partly = mine.text[partly], mix(sums[partly + span] - sums[partly]), np.repeat(mine.text[partly], least), missing.ravel()
    depth = np.zeros(len(known) + 1, np.int64)
    depth[:len(good)] += good
    depth[span:span + len(good)] -= good
    covered = np.cumsum(depth)[:-1] > 0
    same = np.concatenate([[False], (mine.text[1:] == mine.text[:-1]) & covered[1:] & covered[:-1]])
    group = np.cumsum(~same)
    at = np.flatnonzero(covered & known)
    if not len(at):
        return none, none, none, *partly
    _, first = np.unique(group[at], return_index=True)
    last = np.append(first[1:], len(at)) - 1
    rows = mine.text[at[first]]
    final = np.minimum(mine.at[at[last]] + SHINGLE, found.first[rows + 1]) - 1
    characters = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
    base = characters[found.offsets[rows]]
    return rows, characters[found.begins[mine.at[at[first]]]] - base, characters[found.ends[final]] - base, *partly


def _compared(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shared passages, then keys as ``_keyed`` gives them: stretches of which
        a lead has only a part, and each such lead with a shingle that it lacks."""
        for batch in batches:
            for part in slices(batch, "text", "text_b"):
                rows, begins, ends, partly, windows, lacking, missing = shared_passages(part.column("text"), part.column("text_b"), span)
                ids, leads = part.column("id"), part.column("lead").to_numpy()
                found = pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(leads[rows]), pa.array(begins), pa.array(ends)], NAMES[:4])
                keys = _grouped(ids.to_numpy()[np.concatenate([partly, lacking])],
                                np.concatenate([windows, mix(missing ^ mix(leads.view(np.uint64))[lacking])]))
                for made in (found, keys):
                    yield pa.RecordBatch.from_arrays([
                        made.column(c) if c in made.schema.names else pa.nulls(made.num_rows, pa.list_(pa.int64()) if c == "others" else pa.int64()) for c in NAMES], NAMES)

    return run


def _compare(rows: DataFrame, pairs: DataFrame, span: int) -> DataFrame:
    """Shared passages of each document and its lead, by a written table of pairs, and keys to further leads."""
    leads = materialize(pairs.select("lead").distinct(), "passage-leads")
    first = named(rows.select(F.col("id").alias("lead"), F.col("text").alias("text_b")), leads, "lead")
    both = rows.join(small(pairs), "id").join(first, "lead").select("id", "lead", "text", "text_b")
    return both.mapInArrow(_compared(span), "id bigint, lead bigint, begins bigint, ends bigint, key bigint, others array<bigint>")


def _leads(keyed: DataFrame) -> DataFrame:
    """Each document with the first one of every key that it has."""
    return keyed.withColumn("lead", F.min("id").over(Window.partitionBy("key"))).where("id != lead or size(others) > 0").select(
        F.explode(F.concat(F.array("id"), "others")).alias("id"), "lead").where("id != lead").distinct()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``(id, first_id, begin_char, end_char)``: a passage of the document that an earlier one,
    ``first_id``, has too.  Earlier means a smaller id; characters count from 0, the end excluded.

    A passage has ``passage_words`` words or more, and in each stretch of that length 8/9 of
    the five-word shingles occur in the earlier document.  Each document is compared with the
    first one of every key that it has.  Where that one has only a part of a stretch, such as a
    line found in many documents, the document is also compared with the first one that has the
    very same stretch, and with the first ones that have the same part and more of the stretch.
    Null and short texts have no passage; what a document repeats from itself does not count; rows that repeat an id are one document with several texts.
    """
    ship_package(docs.sparkSession)
    span = passage_words - SHINGLE + 1
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    keyed = rows.mapInArrow(_keyed(span), "key bigint, id bigint, others array<bigint>")
    pairs = materialize(_leads(keyed), "passage-pairs")
    found = materialize(_compare(rows, pairs, span), "passages")
    more = materialize(_leads(found.where("key is not null")).join(pairs, ["id", "lead"], "left_anti"), "passage-pairs")
    return found.unionByName(_compare(rows, more, span)).where("key is null").select(
        F.col("id").alias(id_col), F.col("lead").alias("first_id"), F.col("begins").alias("begin_char"), F.col("ends").alias("end_char")).distinct()


def _without(text: str | None, spans: list) -> str | None:
    """The text without its marked characters; what remains on both sides is joined by one space."""
    kept, at = [], 0
    for begin, end in sorted(spans):
        kept.append(text[at:max(begin, at)].strip(" "))
        at = max(at, end)
    return " ".join(x for x in [*kept, text[at:].strip(" ")] if x)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents without the passages that an earlier document has.  All rows and columns
    stay; a text that consists of such passages becomes empty."""
    cuts = repeated_passages(docs, id_col, text_col, passage_words).groupBy(F.col(id_col).alias("__id")).agg(
        F.collect_set(F.array("begin_char", "end_char")).alias("__cuts"))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if not s or t is None else _without(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    joined = docs.join(cuts, F.col(id_col) == F.col("__id"), "left")
    return joined.withColumn(text_col, F.arrow_udf(cut, "string")(F.col(text_col), F.col("__cuts"))).select(*docs.columns)
