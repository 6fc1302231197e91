"""A term index of plots that grows by deliveries.

Each delivery becomes a segment: the term counts of its own plots, how many of them hold each
term, and their line ids.  Document counts of segments add up, so new plots change the
weights of old ones without any old text being read again.  A segment also holds the weighted index
of all plots so far.  It counts once the folder's log names it, which is the last step, so a delivery
that was lost half-way can simply come again.  One delivery is added at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import tfidf
from tessella.plans.plots import records_with_terms
from tessella.sources import delimited
from tessella.sources.published import log_version, versions


def _read(spark: SparkSession, folder: str, segments: list[str], part: str) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/{segment}/{part}" for segment in segments])


def weighted_index(spark: SparkSession, folder: str, segments: list[str]) -> DataFrame:
    """``(line_id, wiki_id, term, tf, df, idf, tfidf)`` over the plots of all given segments."""
    counts = _read(spark, folder, segments, "counts").groupBy("term").agg(F.sum("df").alias("df"))
    n_docs = _read(spark, folder, segments, "documents").select(F.count("*")).scalar()
    index = tfidf.tfidf_index(_read(spark, folder, segments, "postings"), tfidf.log10_idf(counts, n_docs))
    return index.select("line_id", "wiki_id", "term", "tf", "df", "idf", "tfidf")


def add_plots(lines: DataFrame, folder: str) -> DataFrame:
    """Add the plots of ``lines``, ``(line_id, value)``, to the index in ``folder`` and return the updated
    index.  An empty or missing folder starts a new one.

    Lines whose id was added before are skipped, whatever they hold, so a repeated delivery changes
    nothing.  Lines that cannot be parsed are set aside once, see ``rejected_lines``; a mended line may
    come later under the same id.
    """
    spark = lines.sparkSession
    earlier = versions(spark, folder)
    segment = f"segment-{uuid.uuid4().hex}"
    records, rejects = delimited.plot_records(lines), delimited.plot_rejects(lines)
    if earlier:
        records = records.join(_read(spark, folder, earlier, "documents"), "line_id", "left_anti")
        rejects = rejects.subtract(_read(spark, folder, earlier, "rejects"))
    rejects.write.parquet(f"{folder}/{segment}/rejects")
    records.select("line_id").write.parquet(f"{folder}/{segment}/documents")
    tfidf.term_frequency(records_with_terms(records), ["line_id", "wiki_id"]).write.parquet(f"{folder}/{segment}/postings")
    tfidf.document_frequency(_read(spark, folder, [segment], "postings")).write.parquet(f"{folder}/{segment}/counts")
    weighted_index(spark, folder, [*earlier, segment]).write.parquet(f"{folder}/{segment}/index")
    log_version(spark, folder, segment)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index after the last complete delivery."""
    return _read(spark, folder, versions(spark, folder)[-1:], "index")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, value)`` of all lines that could not be parsed."""
    return _read(spark, folder, versions(spark, folder), "rejects")
