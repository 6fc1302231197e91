"""Plot search: every table against its DuckDB statement, plus the worked example."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessella.functions.text import word_tokens
from tessella.plans import plots, plots_sql
from tessella.sources.lines import write_lines
from tests.conftest import assert_same, normalise

CASES = [
    (plots.plot_records, plots_sql.PLOT_RECORDS_SQL),
    (plots.movie_titles, plots_sql.MOVIE_TITLES_SQL),
    (plots.plots_with_titles, plots_sql.PLOTS_WITH_TITLES_SQL),
    (plots.plot_row_ids, plots_sql.PLOT_ROW_IDS_SQL),
    (plots.cleaned_summaries, plots_sql.CLEANED_SUMMARIES_SQL),
    (plots.summary_terms, plots_sql.SUMMARY_TERMS_SQL),
    (plots.leading_queries, plots_sql.LEADING_QUERIES_SQL),
    (plots.plot_term_frequency, plots_sql.PLOT_TERM_FREQUENCY_SQL),
    (plots.plot_document_frequency, plots_sql.PLOT_DOCUMENT_FREQUENCY_SQL),
    (plots.plot_inverse_document_frequency, plots_sql.PLOT_INVERSE_DOCUMENT_FREQUENCY_SQL),
    (plots.plot_tfidf_index, plots_sql.PLOT_TFIDF_INDEX_SQL),
    (plots.term_search, plots_sql.TERM_SEARCH_SQL),
    (plots.plot_word_tokens, plots_sql.PLOT_WORD_TOKENS_SQL),
    (plots.plot_tfidf_vectors, plots_sql.PLOT_TFIDF_VECTORS_SQL),
    (plots.query_vectors, plots_sql.QUERY_VECTORS_SQL),
    (plots.query_plot_cosine, plots_sql.QUERY_PLOT_COSINE_SQL),
    (plots.cosine_search, plots_sql.COSINE_SEARCH_SQL),
    (plots.similar_movies, plots_sql.SIMILAR_MOVIES_SQL),
    (plots.plot_keywords, plots_sql.PLOT_KEYWORDS_SQL),
    (plots.top_document_frequency_terms, plots_sql.TOP_DOCUMENT_FREQUENCY_TERMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), scale)
    assert_same(query(spark, base), base, sql)


def _example(spark, tmp_path):
    """The four-plot worked example: plot 20 has no metadata, plot 40 only stop words.

    Plots, titles and queries are made up for the test."""
    plot_lines = [
        (0, "10\tThe spy, the spy and a war"),
        (1, "20\tWar  ends in love."),
        (2, "30\tA love story, a spy story"),
        (3, "40\tthe and a"),
        (4, "not a plot line"),
    ]
    meta = [(0, "10\tm1\tAlpha"), (1, "30\tm3\tGamma"), (2, "40\tm4\tDelta")]
    queries = [
        (1, "single_terms.txt", 1, "War"),
        (2, "multi_terms.txt", 1, "spy war"),
        (3, "multi_terms.txt", 2, "love story zebra"),
        (4, "multi_terms.txt", 3, "zebra"),
    ]
    base = tmp_path / "example"
    spark.createDataFrame(plot_lines, "line_id bigint, value string").write.parquet(str(base / "plot_summary_lines.parquet"))
    spark.createDataFrame(meta, "line_id bigint, value string").write.parquet(str(base / "movie_metadata_lines.parquet"))
    spark.createDataFrame(queries, "query_line_id bigint, file_name string, line_no int, value string").write.parquet(
        str(base / "search_terms.parquet"))
    return str(base)


def test_worked_example(spark, tmp_path):
    base = _example(spark, tmp_path)
    index = {(r.wiki_id, r.term): (r.tf, r.df, round(r.tfidf, 6)) for r in plots.plot_tfidf_index(spark, base).collect()}
    assert index == {
        (10, "spy"): (2, 2, 0.60206), (10, "war"): (1, 2, 0.30103),
        (20, "war"): (1, 2, 0.30103), (20, "ends"): (1, 1, 0.60206), (20, "love."): (1, 1, 0.60206),
        (30, "love"): (1, 1, 0.60206), (30, "story"): (2, 1, 1.20412), (30, "spy"): (1, 2, 0.30103),
    }
    hits = plots.term_search(spark, base).orderBy("rank").collect()
    assert [(h.wiki_id, h.title) for h in hits] == [(10, "Alpha"), (20, None)]
    cos = plots.cosine_search(spark, base).orderBy("query_line_id", "rank").collect()
    got = [(c.query_line_id, c.wiki_id, round(c.score, 6)) for c in cos]
    assert got == [(2, 10, 0.67082), (2, 20, 0.309565), (2, 30, 0.243467), (3, 30, 0.899077), (3, 20, 0.27105)]


def test_index_job_reads_text_and_sets_rejects_aside(spark, tmp_path):
    base = _example(spark, tmp_path)
    lines = spark.read.parquet(f"{base}/plot_summary_lines.parquet")
    from tessella.sources.lines import write_lines

    write_lines(lines, str(tmp_path / "plots.txt"))
    out = str(tmp_path / "out")
    index = plots.build_plot_index(spark, str(tmp_path / "plots.txt"), out)
    assert index.count() == 8
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r.line_id, r.value) for r in rejects] == [(4, "not a plot line")]


def test_search_plan_has_no_python_and_limits_groups(spark, sf001):
    plan = plots.term_search(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert F is not None


def test_frequent_terms_bounds(spark, sf001):
    exact = {r.term: r.df for r in plots.plot_document_frequency(spark, sf001).collect()}
    n = plots.plot_records(spark, sf001).count()
    got = {r.term: r.df_estimate for r in plots.approx_frequent_terms(spark, sf001).collect()}
    for term, df in exact.items():
        if df >= 0.01 * n:
            assert term in got
        if df < 0.009 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * n


def test_misra_gries_bound_under_pruning(spark):
    from tessella.operators import sketches

    # Made-up skewed items: item i appears 200 // (i + 1) times, plus 3000 singletons.
    items = [f"w{i}" for i in range(50) for _ in range(200 // (i + 1))] + [f"s{i}" for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in items], "term string").repartition(4)
    k = 20
    est = {r.item: r.estimate for r in sketches.frequent_items(df, "term", k).collect()}
    total = len(items)
    from collections import Counter

    for item, f in Counter(items).items():
        e = est.get(item, 0)
        assert f - total / (k + 1) <= e <= f


def test_lower_case_is_per_character(spark):
    rows = spark.createDataFrame([("\u039f\u0394\u039f\u03a3 \u0130ki",)], "t string")
    assert rows.select(word_tokens("t")).first()[0] == ["\u03bf\u03b4\u03bf\u03c3", "iki"]


@pytest.mark.parametrize("job,query,file_name", [
    (plots.run_term_search, plots.term_search, plots.SINGLE_TERM_FILE), (plots.run_cosine_search, plots.cosine_search, plots.MULTI_TERM_FILE)])
def test_search_by_file_equals_search_by_table(spark, sf0001, tmp_path, job, query, file_name):
    for table in ("plot_summary_lines", "movie_metadata_lines"):
        write_lines(spark.read.parquet(f"{sf0001}/{table}.parquet"), str(tmp_path / table))
    rows = spark.read.parquet(f"{sf0001}/search_terms.parquet").where(F.col("file_name") == file_name).orderBy("line_no", "query_line_id").collect()
    # Every kind of line end; a lone carriage return never stands before an empty line.
    ends = ["\r" if i % 3 == 0 and after.value else "\r\n" if i % 3 == 1 else "\n" for i, after in enumerate(rows[1:])] + ["\n"]
    (tmp_path / "queries.txt").write_bytes("".join(r.value + end for r, end in zip(rows, ends)).encode())
    got = job(spark, str(tmp_path / "plot_summary_lines"), str(tmp_path / "movie_metadata_lines"), str(tmp_path / "queries.txt"), str(tmp_path / "out"))
    number = {r.query_line_id: i + 1 for i, r in enumerate(rows)}
    assert got.columns[0] == "line_no" and got.count() > 0
    want = [(number[r[0]], *r[1:]) for r in query(spark, sf0001).collect()]
    assert normalise(map(tuple, got.collect())) == normalise(want)


def test_index_uses_more_partitions_for_more_plots(spark, tmp_path, monkeypatch):
    setting, seen, keep = "spark.sql.shuffle.partitions", [], plots.term_index
    before = spark.conf.get(setting)
    monkeypatch.setattr(plots, "PLOTS_PER_PARTITION", 2)
    monkeypatch.setattr(plots, "term_index", lambda records: seen.append(spark.conf.get(setting)) or keep(records))
    (tmp_path / "plots.txt").write_text("".join(f"{i}\tword{i}\n" for i in range(60)))
    assert plots.build_plot_index(spark, str(tmp_path / "plots.txt"), str(tmp_path / "out")).count() == 60
    assert seen == ["30"] and spark.conf.get(setting) == before
