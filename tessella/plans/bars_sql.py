"""DuckDB SQL stating the price-bar tables, used to test the Spark plans."""

TREND_EXPR = (
    "CASE WHEN open IS NULL OR close IS NULL THEN NULL "
    "WHEN isnan(open) OR isnan(close) OR isnan(close - open) THEN 0 "
    "WHEN close - open > 0 THEN 1 ELSE 0 END"
)

_LABELLED = f"WITH lb AS (SELECT *, CAST({TREND_EXPR} AS INTEGER) AS trend FROM price_bars)\n"

_FEATURES = _LABELLED + """,
feat AS (
  SELECT open, close, trend AS label FROM lb
  WHERE open IS NOT NULL AND close IS NOT NULL AND NOT isnan(open) AND NOT isnan(close) AND trend IS NOT NULL
)
"""

LABELLED_BARS_SQL = _LABELLED + (
    "SELECT file_no, date, open, high, low, close, volume, name, trend FROM lb"
)

TREND_SQL_SQL = _LABELLED + "SELECT file_no, date, open, close, name, trend FROM lb"

DISTINCT_BARS_SQL = """
SELECT date, open, high, low, close, volume, name, min(file_no) AS first_file_no, count(*) AS copies
FROM price_bars GROUP BY date, open, high, low, close, volume, name
"""

TICKER_TREND_ENTROPY_SQL = _LABELLED + """,
c AS (SELECT name, trend, count(*) AS k FROM lb WHERE trend IS NOT NULL GROUP BY name, trend),
t AS (SELECT name, sum(k) AS n, count(*) AS n_classes FROM c GROUP BY name)
SELECT t.name, CAST(t.n AS BIGINT) AS n, t.n_classes,
       CASE WHEN t.n_classes <= 1 THEN 0.0 ELSE -sum((c.k / t.n) * log2(c.k / t.n)) END AS entropy
FROM c JOIN t ON c.name IS NOT DISTINCT FROM t.name GROUP BY t.name, t.n, t.n_classes
"""

TICKER_MAJORITY_TREND_SQL = _LABELLED + """,
c AS (SELECT name, trend, count(*) AS k FROM lb WHERE trend IS NOT NULL GROUP BY name, trend)
SELECT name, CAST(arg_max(trend, k * 10 - trend) AS INTEGER) AS majority, max(k) / sum(k) AS share
FROM c GROUP BY name
"""

TREND_SPLIT_GAINS_SQL = _FEATURES + """,
longf AS (SELECT 'open' AS feature, open AS x, label FROM feat UNION ALL SELECT 'close', close, label FROM feat),
vals AS (SELECT DISTINCT feature, x AS threshold FROM longf),
sides AS (
  SELECT v.feature, v.threshold,
         count(*) FILTER (WHERE l.x <= v.threshold) AS nl,
         count(*) FILTER (WHERE l.x <= v.threshold AND l.label = 1) AS nl1,
         count(*) FILTER (WHERE l.x > v.threshold) AS nr,
         count(*) FILTER (WHERE l.x > v.threshold AND l.label = 1) AS nr1
  FROM vals v JOIN longf l ON l.feature = v.feature GROUP BY v.feature, v.threshold
),
h AS (
  SELECT *, nl + nr AS n, nl1 + nr1 AS n1 FROM sides
)
SELECT feature, threshold, nl AS n_left, nr AS n_right,
  CASE WHEN nl = 0 OR nr = 0 THEN 0.0 ELSE
    (CASE WHEN n1 = 0 OR n1 = n THEN 0 ELSE -(n1 / n) * log2(n1 / n) - ((n - n1) / n) * log2((n - n1) / n) END)
    - (nl / n) * (CASE WHEN nl1 = 0 OR nl1 = nl THEN 0 ELSE -(nl1 / nl) * log2(nl1 / nl) - ((nl - nl1) / nl) * log2((nl - nl1) / nl) END)
    - (nr / n) * (CASE WHEN nr1 = 0 OR nr1 = nr THEN 0 ELSE -(nr1 / nr) * log2(nr1 / nr) - ((nr - nr1) / nr) * log2((nr - nr1) / nr) END)
  END AS gain
FROM h
"""

MONTHLY_BARS_SQL = """
WITH bars AS (
  SELECT DISTINCT date, open, high, low, close, volume, name, substr(date, 1, 7) AS month FROM price_bars WHERE name IS NOT NULL
)
SELECT name, month,
       arg_min(open, (date, open)) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS open,
       max(high) FILTER (WHERE NOT isnan(high)) AS high, min(low) FILTER (WHERE NOT isnan(low)) AS low,
       arg_min(close, (-epoch(CAST(date AS DATE)), close)) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS close,
       sum(volume) FILTER (WHERE NOT isnan(volume)) AS volume, count(*) AS n_bars
FROM bars GROUP BY name, month
"""
