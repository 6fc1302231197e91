"""Entity counting over books: join each book's lines into one text, find capitalised-name
mentions, count them overall and per book."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import entities, relational
from tessella.sources.lines import read_lines
from tessella.sources.tables import read_table


def texts_from_lines(lines: DataFrame) -> DataFrame:
    """``(book_id, n_lines, text)``: lines joined in ``line_no`` order by single spaces;
    lines are not trimmed, so blank lines add spaces and carriage returns stay."""
    return relational.concat_lines(lines, "book_id", "line_no").select("book_id", "n_lines", "text")


def mentions_from_lines(lines: DataFrame) -> DataFrame:
    return entities.extract_entities_from_lines(lines, "book_id", "line_no").select("book_id", "pos", "entity")


def ranked_counts(mentions: DataFrame) -> DataFrame:
    counts = entities.entity_frequency(mentions)
    ranked = relational.ordered_row_numbers(counts, [F.col("n").desc(), F.col("entity").asc()])
    return ranked.select("rank", "entity", "n")


def listed_counts(mentions: DataFrame, names: DataFrame) -> DataFrame:
    """``(rank, entity, n, n_books)`` of the mentions whose spelling is in ``names``, a table with
    an ``entity`` column that may repeat names."""
    counts = mentions.join(names.select("entity"), "entity", "left_semi").groupBy("book_id", "entity").agg(F.count("*").alias("n"))
    counts = counts.groupBy("entity").agg(F.sum("n").alias("n"), F.count("*").alias("n_books"))
    ranked = relational.ordered_row_numbers(counts, [F.col("n").desc(), F.col("entity").asc()])
    return ranked.select("rank", "entity", "n", "n_books")


def name_network(mentions: DataFrame, span: int = 200) -> DataFrame:
    """``(book_id, entity_a, entity_b, n)``: how many pairs of mentions of two different names lie at most
    ``span`` characters apart in a book; ``entity_a`` comes first by code point.

    A mention meets only those in its own stretch of ``span`` characters and the next one, so
    no group grows with the length of a book.
    """
    cell = F.floor(F.col("pos") / span)
    first = mentions.select("book_id", F.col("pos").alias("at"), F.col("entity").alias("one"), F.explode(F.array(cell, cell + 1)).alias("cell"))
    near = first.join(mentions.withColumn("cell", cell), ["book_id", "cell"]).where(
        (F.col("pos") > F.col("at")) & (F.col("pos") - F.col("at") <= span) & (F.col("one") != F.col("entity")))
    return near.groupBy("book_id", F.least("one", "entity").alias("entity_a"), F.greatest("one", "entity").alias("entity_b")).agg(F.count("*").alias("n"))


def run_name_network(spark: SparkSession, lines_path: str, out_dir: str, span: int = 200) -> DataFrame:
    """Whole job: read book text files as ``run_entity_counts`` does and write the network of
    names to ``<out_dir>/name_network`` (Parquet)."""
    lines = read_lines(spark, lines_path).withColumnRenamed("line_id", "line_no")
    name_network(mentions_from_lines(lines), span).write.parquet(f"{out_dir}/name_network")
    return spark.read.parquet(f"{out_dir}/name_network")


def run_entity_counts(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Whole job: read book text files as lines (one ``book_id=<id>`` folder per book,
    files in line order), count mentions, and write the ranked counts to
    ``<out_dir>/entity_counts`` (Parquet)."""
    lines = read_lines(spark, lines_path).withColumnRenamed("line_id", "line_no")
    ranked_counts(mentions_from_lines(lines)).write.parquet(f"{out_dir}/entity_counts")
    return spark.read.parquet(f"{out_dir}/entity_counts")


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "book_lines").select("book_id", "line_no", "value")


def book_texts(spark: SparkSession, base: str) -> DataFrame:
    return texts_from_lines(_lines(spark, base))


def entity_mentions(spark: SparkSession, base: str) -> DataFrame:
    return mentions_from_lines(_lines(spark, base))


def entity_counts_from_table(spark: SparkSession, base: str) -> DataFrame:
    return ranked_counts(entity_mentions(spark, base))


def listed_entity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Mentions of the places that tweets name as their location."""
    return listed_counts(entity_mentions(spark, base), read_table(spark, base, "tweets").select(F.col("tweet_location").alias("entity")))


def top_entities_per_book(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    counts = entity_mentions(spark, base).groupBy("book_id", "entity").agg(F.count("*").alias("n"))
    ranked = relational.top_k_per_group(counts, k, ["book_id"], [F.col("n").desc(), F.col("entity").asc()])
    return ranked.select("book_id", F.col("rank").cast("int").alias("rank"), "entity", "n")


def entity_counts_sql(spark: SparkSession, base: str) -> DataFrame:
    """The counts again through SQL over a temporary view of the mentions."""
    view = f"mentions_{uuid.uuid4().hex[:8]}"
    entity_mentions(spark, base).createOrReplaceTempView(view)
    return spark.sql(f"SELECT entity, count(entity) AS n FROM {view} GROUP BY entity ORDER BY 2 DESC")
