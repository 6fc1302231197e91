"""Movie-plot search: parse plot and metadata lines, index summaries, answer term and
multi-term queries with titles.

Term search ranks plots by ``tf * log10(N / df)`` on whitespace terms with stop words
removed.  Cosine search ranks plots by the dot product of unit-length smoothed TF-IDF
vectors on word tokens.  Both answer a whole query batch with one lazy plan: query terms
are small tables that Spark broadcasts when they fit, postings are restricted to them before any per-term
aggregation, top-k per query uses a per-partition group limit, and titles are looked up
only for the hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.text import (
    ASCII_WHITESPACE, clean_text, is_stop_word, whitespace_terms, whitespace_tokens, word_tokens,
)
from tessella.operators import relational, similarity, sketches, tfidf
from tessella.session import materialize, sized_tasks
from tessella.sources import delimited
from tessella.sources.lines import read_lines
from tessella.sources.tables import read_table

SINGLE_TERM_FILE = "single_terms.txt"
MULTI_TERM_FILE = "multi_terms.txt"
TOP_K = 10
PLOTS_PER_PARTITION = 4000


# ---------------------------------------------------------------- DataFrame-level steps

def records_with_terms(records: DataFrame) -> DataFrame:
    """``(line_id, wiki_id, terms)``: cleaned, lower-cased whitespace terms per plot."""
    return records.select("line_id", "wiki_id", whitespace_terms(clean_text("summary")).alias("terms"))


def corpus_size(records: DataFrame):
    """N as a scalar subquery: every valid plot line counts, with or without terms."""
    return records.select(F.count("*")).scalar()


def term_index(records: DataFrame) -> DataFrame:
    """The full term index ``(line_id, wiki_id, term, tf, df, idf, tfidf)``."""
    tf = tfidf.term_frequency(records_with_terms(records), ["line_id", "wiki_id"])
    idf = tfidf.log10_idf(tfidf.document_frequency(tf), corpus_size(records))
    return tfidf.tfidf_index(tf, idf).select("line_id", "wiki_id", "term", "tf", "df", "idf", "tfidf")


def single_term_queries(search_lines: DataFrame) -> DataFrame:
    """``(query_line_id, query, term)``: the trimmed, lower-cased single-term lines."""
    trimmed = F.regexp_replace(F.col("value"), f"^{ASCII_WHITESPACE}|{ASCII_WHITESPACE}$", "")
    return search_lines.where(F.col("file_name") == SINGLE_TERM_FILE).select(
        "query_line_id", F.col("value").alias("query"), F.lower(trimmed).alias("term")
    )


def attach_titles(hits: DataFrame, metadata_lines: DataFrame) -> DataFrame:
    """Left-join titles onto hits by wiki id; only metadata lines of hit ids are parsed
    and aggregated, and a missing title leaves the hit in place with a null title."""
    wanted = delimited.movie_titles(metadata_lines, only_ids=hits.select("wiki_id").distinct())
    return hits.join(wanted.select("wiki_id", "title"), "wiki_id", "left")


def term_search_frames(
    plot_lines: DataFrame, metadata_lines: DataFrame, search_lines: DataFrame, k: int = TOP_K
) -> DataFrame:
    records = delimited.plot_records(plot_lines)
    queries = single_term_queries(search_lines)
    # Stop words and empty lines never match an index term, so they are removed from the
    # (small) query side instead of checking every corpus token against the stop list.
    wanted = queries.select("term").distinct().where((F.col("term") != "") & ~is_stop_word("term"))
    exploded = records.select(
        "line_id", "wiki_id", F.explode(whitespace_tokens(clean_text("summary"))).alias("term")
    )
    postings = exploded.join(wanted, "term", "left_semi")
    # The query-term postings feed both the term counts and the document frequencies;
    # writing them once keeps the corpus from being tokenised twice.
    tf = materialize(postings.groupBy("line_id", "wiki_id", "term").agg(F.count("*").alias("tf")), "term-postings")
    idf = tfidf.log10_idf(tfidf.document_frequency(tf), corpus_size(records))
    scored = tfidf.tfidf_index(tf, idf)
    hits = scored.join(queries, "term")
    ranked = materialize(relational.top_k_per_group(
        hits, k, ["query_line_id"], [F.col("tfidf").desc(), F.col("line_id").asc()]
    ), "term-hits")
    return attach_titles(ranked, metadata_lines).select(
        "query_line_id", "query", F.col("rank").cast("int").alias("rank"), "line_id", "wiki_id", "title", "tfidf"
    )


def word_token_frequency(records: DataFrame) -> DataFrame:
    docs = records.select("line_id", word_tokens("summary").alias("tokens"))
    return tfidf.term_frequency(docs, ["line_id"], "tokens")


def smoothed_vectors(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(doc_vectors, idf)``: unit-length smoothed TF-IDF rows per plot and the idf table."""
    tf = word_token_frequency(records)
    idf = tfidf.smoothed_idf(tfidf.document_frequency(tf), corpus_size(records))
    return tfidf.unit_weights(tf, idf, ["line_id"]), idf


def multi_term_queries(search_lines: DataFrame) -> DataFrame:
    return search_lines.where(F.col("file_name") == MULTI_TERM_FILE).select(
        "query_line_id", F.col("value").alias("query")
    )


def query_weights(queries: DataFrame, idf: DataFrame) -> DataFrame:
    """Unit-length query vectors over known corpus terms; unknown tokens are dropped."""
    q_tf = tfidf.term_frequency(queries.select("query_line_id", word_tokens("query").alias("tokens")),
                                ["query_line_id"], "tokens")
    q_terms = q_tf.select("term").distinct()
    known_idf = idf.join(q_terms, "term", "left_semi")
    return tfidf.unit_weights(q_tf, known_idf, ["query_line_id"])


def cosine_search_frames(
    plot_lines: DataFrame, metadata_lines: DataFrame, search_lines: DataFrame, k: int = TOP_K
) -> DataFrame:
    records = delimited.plot_records(plot_lines)
    doc_vectors, idf = smoothed_vectors(records)
    queries = multi_term_queries(search_lines)
    q_vectors = query_weights(queries, idf)
    scores = tfidf.cosine_scores(q_vectors, doc_vectors, "query_line_id", "line_id")
    ranked = materialize(relational.top_k_per_group(
        scores, k, ["query_line_id"], [F.round("score", 12).desc(), F.col("line_id").asc()]
    ), "cosine-hits")
    with_ids = ranked.join(records.select("line_id", "wiki_id"), "line_id").join(queries, "query_line_id")
    return attach_titles(with_ids, metadata_lines).select(
        "query_line_id", "query", F.col("rank").cast("int").alias("rank"), "line_id", "wiki_id", "title", "score"
    )


def similar_movie_frames(plot_lines: DataFrame, metadata_lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` movies with the most similar plots for every movie, with both titles.  A movie's
    plot is its first record; weights come from all records."""
    records = delimited.plot_records(plot_lines)
    vectors, _ = smoothed_vectors(records)
    movies = records.groupBy("wiki_id").agg(F.min("line_id").alias("line_id"))
    found = materialize(similarity.most_similar(vectors.join(movies, "line_id").select(F.col("wiki_id").alias("id"), "term", "weight"), k), "similar-movies")
    titles = delimited.movie_titles(metadata_lines).select("wiki_id", "title")
    return (
        found.join(titles.withColumnRenamed("wiki_id", "id"), "id", "left")
        .join(titles.select(F.col("wiki_id").alias("other"), F.col("title").alias("similar_title")), "other", "left")
        .select(F.col("id").alias("wiki_id"), "title", F.col("rank").cast("int").alias("rank"), F.col("other").alias("similar_wiki_id"), "similar_title", "score")
    )


# ---------------------------------------------------------------- path-bound jobs

def build_plot_index(spark: SparkSession, plot_path: str, out_dir: str) -> DataFrame:
    """Whole indexing job: read the plot file as text lines, set unparsable lines aside in
    ``<out_dir>/rejects``, and write the term index to ``<out_dir>/index`` (Parquet)."""
    lines = read_lines(spark, plot_path)
    delimited.plot_rejects(lines).write.parquet(f"{out_dir}/rejects")
    records = delimited.plot_records(lines)
    with sized_tasks(spark, records.count() // PLOTS_PER_PARTITION):
        term_index(records).write.parquet(f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index")


def _search_files(spark, search, file_name: str, plot_path: str, metadata_path: str, query_path: str, out_dir: str, k: int) -> DataFrame:
    q = read_lines(spark, query_path, line_sep=None)
    search_lines = q.select((F.col("line_id") + 1).alias("query_line_id"), F.lit(file_name).alias("file_name"), "value")
    found = search(read_lines(spark, plot_path), read_lines(spark, metadata_path), search_lines, k)
    found.withColumnRenamed("query_line_id", "line_no").write.parquet(f"{out_dir}/results")
    return spark.read.parquet(f"{out_dir}/results")


def run_term_search(
    spark: SparkSession, plot_path: str, metadata_path: str, query_path: str, out_dir: str, k: int = TOP_K
) -> DataFrame:
    """Whole term-search job over three text files: the ``k`` best plots for each line of the
    query file, keyed by its line number from 1.  Results are written to ``<out_dir>/results``."""
    return _search_files(spark, term_search_frames, SINGLE_TERM_FILE, plot_path, metadata_path, query_path, out_dir, k)


def run_cosine_search(
    spark: SparkSession, plot_path: str, metadata_path: str, query_path: str, out_dir: str, k: int = TOP_K
) -> DataFrame:
    """The same for lines of several terms, by cosine similarity."""
    return _search_files(spark, cosine_search_frames, MULTI_TERM_FILE, plot_path, metadata_path, query_path, out_dir, k)


# ---------------------------------------------------------------- table-bound queries

def _plot_lines(spark, base):
    return read_table(spark, base, "plot_summary_lines").select("line_id", "value")


def _meta_lines(spark, base):
    return read_table(spark, base, "movie_metadata_lines").select("line_id", "value")


def _search_lines(spark, base):
    return read_table(spark, base, "search_terms")


def plot_records(spark: SparkSession, base: str) -> DataFrame:
    return delimited.plot_records(_plot_lines(spark, base))


def movie_titles(spark: SparkSession, base: str) -> DataFrame:
    return delimited.movie_titles(_meta_lines(spark, base))


def plots_with_titles(spark: SparkSession, base: str) -> DataFrame:
    titles = delimited.movie_titles(_meta_lines(spark, base)).select("wiki_id", "title")
    return plot_records(spark, base).join(titles, "wiki_id").select("line_id", "wiki_id", "summary", "title")


def plot_row_ids(spark: SparkSession, base: str) -> DataFrame:
    numbered = relational.assign_row_ids(plot_records(spark, base), "line_id", "doc_no")
    return numbered.select("line_id", "wiki_id", "doc_no")


def cleaned_summaries(spark: SparkSession, base: str) -> DataFrame:
    return plot_records(spark, base).select("line_id", clean_text("summary").alias("clean"))


def summary_terms(spark: SparkSession, base: str) -> DataFrame:
    return records_with_terms(plot_records(spark, base)).select("line_id", "terms")


def leading_queries(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return _search_lines(spark, base).where(F.col("line_no").between(1, n)).select(
        "query_line_id", "file_name", "line_no", "value"
    )


def plot_term_frequency(spark: SparkSession, base: str) -> DataFrame:
    return tfidf.term_frequency(summary_terms(spark, base), ["line_id"])


def plot_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    return tfidf.document_frequency(plot_term_frequency(spark, base))


def plot_inverse_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    records = plot_records(spark, base)
    df_table = tfidf.document_frequency(tfidf.term_frequency(records_with_terms(records), ["line_id"]))
    return tfidf.log10_idf(df_table, corpus_size(records))


def plot_tfidf_index(spark: SparkSession, base: str) -> DataFrame:
    return term_index(plot_records(spark, base))


def term_search(spark: SparkSession, base: str) -> DataFrame:
    return term_search_frames(_plot_lines(spark, base), _meta_lines(spark, base), _search_lines(spark, base))


def plot_word_tokens(spark: SparkSession, base: str) -> DataFrame:
    return plot_records(spark, base).select("line_id", word_tokens("summary").alias("tokens"))


def plot_tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    vectors, _ = smoothed_vectors(plot_records(spark, base))
    return vectors.select("line_id", "term", "tf", "idf", "weight")


def query_vectors(spark: SparkSession, base: str) -> DataFrame:
    _, idf = smoothed_vectors(plot_records(spark, base))
    queries = multi_term_queries(_search_lines(spark, base))
    return query_weights(queries, idf).select("query_line_id", "term", "tf", "weight")


def query_plot_cosine(spark: SparkSession, base: str) -> DataFrame:
    records = plot_records(spark, base)
    doc_vectors, idf = smoothed_vectors(records)
    q_vectors = query_weights(multi_term_queries(_search_lines(spark, base)), idf)
    return tfidf.cosine_scores(q_vectors, doc_vectors, "query_line_id", "line_id")


def cosine_search(spark: SparkSession, base: str) -> DataFrame:
    return cosine_search_frames(_plot_lines(spark, base), _meta_lines(spark, base), _search_lines(spark, base))


def similar_movies(spark: SparkSession, base: str) -> DataFrame:
    return similar_movie_frames(_plot_lines(spark, base), _meta_lines(spark, base))


def plot_keywords(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    index = plot_tfidf_index(spark, base)
    ranked = relational.top_k_per_group(index, k, ["line_id"], [F.col("tfidf").desc(), F.col("term").asc()])
    return ranked.select("line_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf")


def top_document_frequency_terms(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    ranked = relational.top_k(plot_document_frequency(spark, base), k, [F.col("df").desc(), F.col("term").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "term", "df")


def approx_frequent_terms(spark: SparkSession, base: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Terms in at least ``support`` of the plots, with document frequencies estimated by
    per-partition Misra-Gries summaries in one pass over the (plot, distinct term) items.

    Summaries undercount by at most (items / (k + 1)); with ``k = ceil(L / error)``, L the
    mean number of distinct terms per plot (one scalar aggregate beforehand), that is
    below ``error * N``.  Reporting estimates of at least ``(support - error) * N`` then
    keeps every term with df >= support * N and no term with df < (support - error) * N.
    """
    import math

    records = plot_records(spark, base)
    per_doc = records_with_terms(records).select(F.array_distinct("terms").alias("terms"))
    n_docs, n_items = per_doc.agg(F.count("*"), F.sum(F.size("terms"))).first()
    if not n_docs or not n_items:
        return spark.createDataFrame([], "term string, df_estimate bigint")
    k = math.ceil(n_items / (error * n_docs))
    est = sketches.frequent_items(per_doc.select(F.explode("terms").alias("term")), "term", k)
    return est.where(F.col("estimate") >= F.lit((support - error) * n_docs)).select(
        F.col("item").alias("term"), F.col("estimate").cast("bigint").alias("df_estimate")
    )
