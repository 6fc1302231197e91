"""Whole-table jobs over a folder of Parquet tables, one function per result."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import bag_minhash, byte_pairs, centroids, chat, cross_polytope, decontaminate, language, licenses, passages, pieces, resampling, unigram, warc
from tessella.session import scratch_path
from tessella.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str = PIECE_MODEL) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return bag_minhash.near_duplicates(read_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece count of every document, and digests of its ids and of the text they decode to."""
    path = model_path or tokenizer_path()
    ids = pieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return pieces.decode(ids.select("doc_id", "ids"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def _id_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids as little-endian 32-bit numbers."""
    ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
    return pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())


def byte_pair_round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document under byte-level BPE, and digests of its ids and of the bytes they decode to."""
    path = ranks_path or tokenizer_path(BYTE_PAIR_RANKS)
    ids = byte_pairs.encode(read_table(spark, folder, "documents"), path)
    return byte_pairs.decode(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.arrow_udf(_id_digest, "string")("ids").alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight as a sample of the benchmark's language, and the rank of those drawn."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives, equal payloads once, and describe the records read back."""
    path = scratch_path(spark, "archives")
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    warc.write_archives(warc.with_revisits(pages), path)
    read = warc.read_archives(spark, path)
    response = F.col("record_type") == "response"
    return read.select(
        warc.record_number("record_id").alias("page_id"), F.when(response, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", warc.record_number("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models that a quarter of the documents is held out from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def passages_repeated(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document repeats from an earlier one."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontaminate.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link count and component of every embedding."""
    return cross_polytope.near_vectors(read_table(spark, folder, "embeddings"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding of 64 components."""
    return centroids.clusters(read_table(spark, folder, "embeddings"), 64)


def unigram_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document under a unigram vocabulary."""
    return unigram.token_counts(read_table(spark, folder, "documents").select("doc_id", "text"), model_path or tokenizer_path()).drop("text")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, and describe them as read back from the formatted windows."""
    return chat.conversation_digests(chat.chat_windows(turns))


def licensed_files(files: DataFrame) -> DataFrame:
    """The license of every file by its own text or its nearest license file."""
    return licenses.file_licenses(files, licenses.templates(files.sparkSession))
