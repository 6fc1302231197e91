"""DuckDB SQL stating what each plot-search table contains, used to test the Spark plans.

Each constant is a complete query over the input tables registered as views under their
own names.  The stop-word list is Spark's default English list (see
``tessella.functions.stop_words``), inlined as a SQL list.
"""

from tessella.functions.stop_words import english_stop_words, sql_string_list

_WS = "[ \\t\\n\\r\\x0B\\f]+"
_STOPS = "[" + sql_string_list(english_stop_words()) + "]"

_BASE = f"""
WITH records AS (
  SELECT line_id, CAST(split_part(value, chr(9), 1) AS BIGINT) AS wiki_id,
         substr(value, strpos(value, chr(9)) + 1) AS summary
  FROM plot_summary_lines
  WHERE strpos(value, chr(9)) > 0 AND regexp_full_match(split_part(value, chr(9), 1), '[0-9]{{1,18}}')
),
n_docs AS (SELECT count(*) AS n FROM records),
cleaned AS (
  SELECT line_id, wiki_id, replace(replace(summary, ',', ' '), '  ', ' ') AS clean FROM records
),
terms AS (
  SELECT line_id, wiki_id,
         list_filter(regexp_split_to_array(lower(clean), '{_WS}'),
                     lambda t: t <> '' AND NOT list_contains({_STOPS}, t)) AS terms
  FROM cleaned
),
tf AS (
  SELECT line_id, wiki_id, term, count(*) AS tf
  FROM (SELECT line_id, wiki_id, unnest(terms) AS term FROM terms) GROUP BY ALL
),
dfreq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
idx AS (
  SELECT tf.line_id, tf.wiki_id, tf.term, tf.tf, d.df,
         log10((SELECT n FROM n_docs) / d.df) AS idf,
         tf.tf * log10((SELECT n FROM n_docs) / d.df) AS tfidf
  FROM tf JOIN dfreq d USING (term)
),
meta AS (
  SELECT line_id, string_split(value, chr(9)) AS f FROM movie_metadata_lines
),
titles AS (
  SELECT CAST(f[1] AS BIGINT) AS wiki_id, arg_min(f[3], line_id) AS title, min(line_id) AS line_id
  FROM meta WHERE len(f) >= 3 AND regexp_full_match(f[1], '[0-9]{{1,18}}')
  GROUP BY 1
),
wtok AS (
  SELECT line_id, regexp_extract_all(lower(summary), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS tokens FROM records
),
wtf AS (
  SELECT line_id, term, count(*) AS tf FROM (SELECT line_id, unnest(tokens) AS term FROM wtok) GROUP BY ALL
),
widf AS (
  SELECT term, ln((1 + (SELECT n FROM n_docs)) / (1 + count(*))) + 1 AS idf FROM wtf GROUP BY term
),
dvec AS (
  SELECT line_id, term, tf, idf,
         tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY line_id)) AS weight
  FROM wtf JOIN widf USING (term)
),
mq AS (
  SELECT query_line_id, value AS query FROM search_terms WHERE file_name = 'multi_terms.txt'
),
qtf AS (
  SELECT query_line_id, term, count(*) AS tf
  FROM (SELECT query_line_id, unnest(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM mq)
  GROUP BY ALL
),
qvec AS (
  SELECT query_line_id, term, tf,
         tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY query_line_id)) AS weight
  FROM qtf JOIN widf USING (term)
),
cos AS (
  SELECT q.query_line_id, d.line_id, sum(q.weight * d.weight) AS score
  FROM qvec q JOIN dvec d USING (term) GROUP BY ALL HAVING sum(q.weight * d.weight) > 0
)
"""

PLOT_RECORDS_SQL = _BASE + "SELECT line_id, wiki_id, summary FROM records"

MOVIE_TITLES_SQL = _BASE + "SELECT wiki_id, title, line_id FROM titles"

PLOTS_WITH_TITLES_SQL = _BASE + (
    "SELECT r.line_id, r.wiki_id, r.summary, t.title FROM records r JOIN titles t USING (wiki_id)"
)

PLOT_ROW_IDS_SQL = _BASE + (
    "SELECT line_id, wiki_id, row_number() OVER (ORDER BY line_id) AS doc_no FROM records"
)

CLEANED_SUMMARIES_SQL = _BASE + "SELECT line_id, clean FROM cleaned"

SUMMARY_TERMS_SQL = _BASE + "SELECT line_id, terms FROM terms"

LEADING_QUERIES_SQL = (
    "SELECT query_line_id, file_name, line_no, value FROM search_terms WHERE line_no BETWEEN 1 AND 5"
)

PLOT_TERM_FREQUENCY_SQL = _BASE + "SELECT line_id, term, tf FROM tf"

PLOT_DOCUMENT_FREQUENCY_SQL = _BASE + "SELECT term, df FROM dfreq"

PLOT_INVERSE_DOCUMENT_FREQUENCY_SQL = _BASE + (
    "SELECT term, df, (SELECT n FROM n_docs) AS n_docs, log10((SELECT n FROM n_docs) / df) AS idf FROM dfreq"
)

PLOT_TFIDF_INDEX_SQL = _BASE + "SELECT line_id, wiki_id, term, tf, df, idf, tfidf FROM idx"

TERM_SEARCH_SQL = _BASE + f"""
, q AS (
  SELECT query_line_id, value AS query,
         lower(regexp_replace(value, '^{_WS}|{_WS}$', '', 'g')) AS term
  FROM search_terms WHERE file_name = 'single_terms.txt'
),
ranked AS (
  SELECT q.query_line_id, q.query, i.line_id, i.wiki_id, i.tfidf,
         row_number() OVER (PARTITION BY q.query_line_id ORDER BY i.tfidf DESC, i.line_id) AS rank
  FROM q JOIN idx i USING (term)
)
SELECT r.query_line_id, r.query, CAST(r.rank AS INTEGER) AS rank, r.line_id, r.wiki_id, t.title, r.tfidf
FROM ranked r LEFT JOIN titles t USING (wiki_id) WHERE r.rank <= 10
"""

PLOT_WORD_TOKENS_SQL = _BASE + "SELECT line_id, tokens FROM wtok"

PLOT_TFIDF_VECTORS_SQL = _BASE + "SELECT line_id, term, tf, idf, weight FROM dvec"

QUERY_VECTORS_SQL = _BASE + "SELECT query_line_id, term, tf, weight FROM qvec"

QUERY_PLOT_COSINE_SQL = _BASE + "SELECT query_line_id, line_id, score FROM cos"

COSINE_SEARCH_SQL = _BASE + """
, ranked AS (
  SELECT c.query_line_id, c.line_id, c.score,
         row_number() OVER (PARTITION BY c.query_line_id ORDER BY round(c.score, 12) DESC, c.line_id) AS rank
  FROM cos c
)
SELECT r.query_line_id, m.query, CAST(r.rank AS INTEGER) AS rank, r.line_id, rec.wiki_id, t.title, r.score
FROM ranked r JOIN mq m USING (query_line_id) JOIN records rec USING (line_id)
LEFT JOIN titles t ON t.wiki_id = rec.wiki_id
WHERE r.rank <= 10
"""

PLOT_KEYWORDS_SQL = _BASE + """
SELECT line_id, CAST(rank AS INTEGER) AS rank, term, tfidf FROM (
  SELECT line_id, term, tfidf, row_number() OVER (PARTITION BY line_id ORDER BY tfidf DESC, term) AS rank
  FROM idx) WHERE rank <= 5
"""

TOP_DOCUMENT_FREQUENCY_TERMS_SQL = _BASE + """
SELECT CAST(rank AS INTEGER) AS rank, term, df FROM (
  SELECT term, df, row_number() OVER (ORDER BY df DESC, term) AS rank FROM dfreq) WHERE rank <= 20
"""

SIMILAR_MOVIES_SQL = _BASE + """
, movie AS (SELECT wiki_id, min(line_id) AS line_id FROM records GROUP BY wiki_id),
vec AS (SELECT m.wiki_id AS id, d.term, d.weight FROM dvec d JOIN movie m USING (line_id)),
alike AS (
  SELECT a.id, b.id AS other, round(sum(a.weight * b.weight), 9) AS score
  FROM vec a JOIN vec b ON a.term = b.term AND a.id <> b.id GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, other) AS rank FROM alike WHERE score > 0)
SELECT r.id AS wiki_id, t.title, CAST(r.rank AS INTEGER) AS rank, r.other AS similar_wiki_id, o.title AS similar_title, r.score
FROM ranked r LEFT JOIN titles t ON t.wiki_id = r.id LEFT JOIN titles o ON o.wiki_id = r.other
WHERE r.rank <= 10
"""
