"""Prepare ``documents`` for training: from raw texts to token ids in five stages.

Every stage takes ``(spark, docs, folder)``, works on all documents that the one before kept,
and returns a DataFrame that is written as Parquet and read again as the next one's input.
Null and empty texts leave at the first stage, rows without a ``doc_id`` at the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm import bag_minhash, decontaminate, language, passages, pieces
from tessella.llm.queries import tokenizer_path
from tessella.session import materialize
from tessella.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language; a missing ``lang`` is filled in.  Where no document has a
    language to learn from, all stay."""
    if docs.where("text is not null and lang is not null").isEmpty():
        return docs
    found = language.identify(docs, language.train(docs)).where("accepted")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.  Of rows that
    repeat an id, the first in order of text and then of the other columns stays."""
    kept = bag_minhash.near_duplicates(docs).where("kept").select("doc_id")
    order = Window.partitionBy("doc_id").orderBy("text", *[c for c in docs.columns if c not in ("doc_id", "text")])
    first = docs.join(kept, "doc_id", "left_semi").withColumn("__place", F.row_number().over(order)).where("__place = 1")
    return first.select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    cut = passages.drop_repeated_passages(docs).where("text != ''")
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its very text."""
    ids = pieces.encode(docs, tokenizer_path())
    return pieces.decode(ids, tokenizer_path(), text_col="decoded").select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("exact"))


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("repeated_passages", without_repeats),
    ("benchmark", decontaminated),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
