"""DuckDB SQL stating the tweet tables that need no model."""

from tessella.functions.stop_words import english_stop_words, sql_string_list

_WS = "[ \\t\\n\\r\\x0B\\f]+"
_STOPS = "[" + sql_string_list(english_stop_words()) + "]"

TWEET_CORPUS_SQL = """
SELECT tweet_id, text, airline_sentiment FROM tweets WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL
"""

TWEET_TOKENS_SQL = f"""
SELECT tweet_id, list_filter(regexp_split_to_array(lower(text), '{_WS}'),
                             lambda t: t <> '' AND NOT list_contains({_STOPS}, t)) AS tokens
FROM tweets WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL
"""

SENTIMENT_LABEL_INDEX_SQL = """
SELECT airline_sentiment, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, airline_sentiment) - 1 AS INTEGER) AS label
FROM tweets WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL GROUP BY airline_sentiment
"""

AIRLINE_SENTIMENT_COUNTS_SQL = """
SELECT airline,
       count(*) FILTER (WHERE airline_sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE airline_sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE airline_sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE airline_sentiment IS NULL OR airline_sentiment NOT IN ('negative', 'neutral', 'positive'))
         AS unlabelled,
       count(*) AS total
FROM tweets GROUP BY airline
"""
