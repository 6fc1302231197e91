"""Find benchmark items inside documents, with DataFrame functions only.

A document window as long as an item gets a SimHash fingerprint of its word shingles.  The
fingerprints are cut into one block more than the radius, so two that differ in no more bits
than the radius agree in a block, and joins on blocks find every such pair.  An exact
comparison of the weighted shingles decides.  Windows that share no shingle with any item have
a similarity of zero and get no fingerprint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.selection import named
from tessella.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
RADIUS, BITS = 20, 64
"""At a similarity of 0.8, fingerprints differ in ten bits on average, and in more than twenty for about one pair in 3,000."""
BROADCAST_SHINGLES = 2_000_000
"""Distinct benchmark shingles, of under 50 bytes each, that are sent to all executors; more are joined by a shuffle."""

_LANES = 0x0001000100010001


def word_array(text: str | Column) -> Column:
    """Lower-case words between ASCII white space; a null text has none."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\f\r", "     ")
    return F.array_remove(F.split(plain, " "), "")


def _shingle(words: str, at: Column) -> Column:
    """Hash of the shingle that begins at the word ``at``, counted from 0."""
    return F.xxhash64(*[F.get(F.col(words), at + j) for j in range(SHINGLE)])


def _exploded(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``n`` (shingles of the text), ``at`` (from 0) and ``gram`` for each shingle."""
    worded = rows.where(F.size("words") >= SHINGLE).withColumn("n", F.size("words") - (SHINGLE - 1))
    return worded.select(*keys, "n", "words", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at")).select(
        *keys, "n", "at", _shingle("words", F.col("at")).alias("gram"))


def _fingerprints(grams: DataFrame, *keys: str) -> DataFrame:
    """SimHash of each group's shingles: a bit is set where more than half of them have it."""
    lanes = [F.sum(F.shiftrightunsigned("gram", k).bitwiseAND(F.lit(_LANES))).alias(f"s{k}") for k in range(16)]
    summed = grams.groupBy(*keys).agg(F.count("*").alias("total"), *lanes)
    bits = [F.when(F.shiftrightunsigned(F.col(f"s{k}"), 16 * lane).bitwiseAND(F.lit(0xFFFF)) * 2 > F.col("total"),
                   F.shiftleft(F.lit(1).cast("long"), 16 * lane + k)).otherwise(F.lit(0).cast("long")) for k in range(16) for lane in range(4)]
    return summed.select(*keys, "total", reduce(Column.bitwiseOR, bits).alias("print"))


def _blocks(prints: DataFrame, *keep: str) -> DataFrame:
    """One row for each of the ``RADIUS + 1`` blocks of every fingerprint."""
    width = BITS // (RADIUS + 1)
    parts = F.array(*[F.shiftrightunsigned("print", width * k).bitwiseAND(F.lit((1 << width) - 1)) for k in range(RADIUS + 1)])
    return prints.select(*keep, "print", F.posexplode(parts).alias("block", "part"))


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``(id, item, similarity, begin_word)``: the best window for each item that a document holds.

    The similarity is the weighted Jaccard similarity of five-word shingles, ``similarity`` at
    least; ``begin_word`` counts from 0, the earliest of equals.  Null texts and those of fewer
    than five words match nothing.  Repeated rows count once; if an id or item comes with
    several texts, its first by text order counts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), word_array(text_col).alias("words"))
    tested = items.select(F.col(item_col).alias("item"), word_array(item_text_col).alias("words")).groupBy("item").agg(F.min("words").alias("words"))
    item_grams = materialize(_exploded(tested, "item"), "item-shingles")
    anchors = item_grams.select("gram", F.col("at").alias("item_at"), F.col("n").alias("size")).distinct()
    if anchors.count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("n") - F.col("size")))
    windows = materialize(_exploded(rows, "id").join(anchors, "gram").select("id", start.alias("start"), "size").distinct(), "windows")

    ids = materialize(windows.select("id").distinct(), "leak-ids")
    held = named(rows, ids).groupBy("id").agg(F.min("words").alias("words")).where(F.size("words") >= SHINGLE)
    arrays = held.select("id", F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE), lambda i: _shingle("words", i)).alias("grams"))
    cut = arrays.join(windows, "id").select("id", "start", "size", F.explode(F.slice("grams", F.col("start") + 1, F.col("size"))).alias("gram"))
    cut = materialize(cut, "window-shingles")

    item_prints = _fingerprints(item_grams.withColumnRenamed("n", "size"), "item", "size").withColumnRenamed("total", "item_total")
    near = (
        _blocks(_fingerprints(cut, "id", "start", "size"), "id", "start", "size", "total")
        .join(_blocks(item_prints, "item", "size", "item_total").withColumnRenamed("print", "item_print"), ["size", "block", "part"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("id", "start", "size", "item", "total", "item_total").distinct()
    )
    counted = cut.groupBy("id", "start", "size", "gram").agg(F.count("*").alias("here"))
    there = item_grams.groupBy("item", "gram").agg(F.count("*").alias("there"))
    common = F.sum(F.least("here", "there"))
    exact = (
        near.join(counted, ["id", "start", "size"]).join(there, ["item", "gram"])
        .groupBy("id", "item", "start", "total", "item_total").agg(common.alias("common"))
        .withColumn("similarity", F.col("common") / (F.col("total") + F.col("item_total") - F.col("common")))
        .where(F.col("similarity") >= similarity)
    )
    best = exact.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.before")).alias("begin_word"))


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = leaked_items(docs, items, id_col, text_col, **options).select(F.col(id_col).alias("__leak")).distinct()
    return docs.join(leaks, F.col(id_col) == F.col("__leak"), "left_anti")
