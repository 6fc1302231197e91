"""DuckDB SQL stating the flight-graph tables, used to test the Spark plans.

PageRank is unrolled into ten steps; strongly connected components come from a recursive
reachability closure, which is only practical for test-sized graphs.
"""

_EDGES = """
edges AS (SELECT origin_airport_id AS src, dest_airport_id AS dst FROM flight_segments),
ends AS (
  SELECT origin_airport_id AS airport_id, origin AS code, origin_city_name AS name FROM flight_segments
  UNION ALL
  SELECT dest_airport_id, dest, dest_city_name FROM flight_segments
),
vertices AS (SELECT airport_id, min(code) AS code, min(name) AS name FROM ends GROUP BY airport_id),
indeg AS (SELECT dst AS airport_id, count(*) AS in_degree FROM edges GROUP BY dst),
outdeg AS (SELECT src AS airport_id, count(*) AS out_degree FROM edges GROUP BY src)
"""


def _pagerank_ctes(iterations: int = 10) -> str:
    steps = ["r0 AS (SELECT airport_id, 1.0::DOUBLE AS r FROM vertices)"]
    for i in range(1, iterations + 1):
        steps.append(
            f"r{i} AS (SELECT v.airport_id, 0.15 + 0.85 * coalesce(s.x, 0) AS r FROM vertices v LEFT JOIN ("
            f"SELECT e.dst, sum(p.r / o.out_degree) AS x FROM edges e JOIN r{i - 1} p ON p.airport_id = e.src "
            f"JOIN outdeg o ON o.airport_id = e.src GROUP BY e.dst) s ON s.dst = v.airport_id)"
        )
    steps.append(
        f"pr AS (SELECT airport_id, r * (SELECT count(*) FROM r{iterations}) / (SELECT sum(r) FROM r{iterations}) "
        f"AS pagerank FROM r{iterations})"
    )
    return ",\n".join(steps)


_GRAPH = "WITH RECURSIVE " + _EDGES + ",\n" + _pagerank_ctes() + """,
simple AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
reach(a, b) AS (
  SELECT src, dst FROM simple
  UNION
  SELECT r.a, s.dst FROM reach r JOIN simple s ON r.b = s.src
),
scc AS (
  SELECT v.airport_id, least(v.airport_id, coalesce(min(r.b), v.airport_id)) AS component
  FROM vertices v LEFT JOIN reach r ON r.a = v.airport_id
    AND EXISTS (SELECT 1 FROM reach q WHERE q.a = r.b AND q.b = v.airport_id)
  GROUP BY v.airport_id
),
und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
tri AS (
  SELECT x.a AS p, x.b AS q, y.b AS r FROM und x JOIN und y ON x.a = y.a AND x.b < y.b
  JOIN und z ON z.a = x.b AND z.b = y.b
),
tri_v AS (
  SELECT v, count(*) AS n FROM (SELECT p AS v FROM tri UNION ALL SELECT q FROM tri UNION ALL SELECT r FROM tri)
  GROUP BY v
),
triangles AS (
  SELECT v.airport_id, coalesce(t.n, 0)::BIGINT AS triangles FROM vertices v LEFT JOIN tri_v t ON t.v = v.airport_id
)
"""

AIRPORT_VERTICES_SQL = "WITH " + _EDGES + "SELECT airport_id, code, name FROM vertices"

AIRPORT_IN_DEGREE_SQL = "WITH " + _EDGES + "SELECT airport_id, in_degree FROM indeg"

AIRPORT_OUT_DEGREE_SQL = "WITH " + _EDGES + "SELECT airport_id, out_degree FROM outdeg"


def _top(metric_sql: str, value: str) -> str:
    return (
        f"SELECT CAST(rank AS INTEGER) AS rank, airport_id, name, {value} FROM ("
        f"SELECT m.airport_id, v.name, m.{value}, row_number() OVER (ORDER BY m.{value} DESC, m.airport_id) AS rank "
        f"FROM {metric_sql} m LEFT JOIN vertices v USING (airport_id)) WHERE rank <= 5"
    )


TOP_OUT_DEGREE_SQL = "WITH " + _EDGES + _top("outdeg", "out_degree")

TOP_IN_DEGREE_SQL = "WITH " + _EDGES + _top("indeg", "in_degree")

AIRPORT_PAGERANK_SQL = _GRAPH + "SELECT airport_id, pagerank FROM pr"

TOP_PAGERANK_SQL = _GRAPH + _top("pr", "pagerank")

AIRPORT_SCC_SQL = _GRAPH + "SELECT airport_id, component FROM scc"

LARGEST_COMPONENTS_SQL = _GRAPH + """
SELECT CAST(rank AS INTEGER) AS rank, component, size FROM (
  SELECT component, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, component) AS rank
  FROM scc GROUP BY component) WHERE rank <= 5
"""

AIRPORT_TRIANGLES_SQL = _GRAPH + "SELECT airport_id, triangles FROM triangles"

TOP_TRIANGLES_SQL = _GRAPH + _top("triangles", "triangles")

ROUTE_COUNTS_SQL = """
SELECT origin_airport_id, dest_airport_id, count(*) AS segments, sum(passengers) AS passengers
FROM flight_segments GROUP BY ALL
"""

TOP_DESTINATIONS_PER_ORIGIN_SQL = """
SELECT origin_airport_id, CAST(rank AS INTEGER) AS rank, dest_airport_id, segments FROM (
  SELECT origin_airport_id, dest_airport_id, count(*) AS segments,
         row_number() OVER (PARTITION BY origin_airport_id ORDER BY count(*) DESC, dest_airport_id) AS rank
  FROM flight_segments GROUP BY origin_airport_id, dest_airport_id) WHERE rank <= 3
"""

AIRPORT_GRAPH_METRICS_SQL = _GRAPH + """
SELECT v.airport_id, v.name, coalesce(i.in_degree, 0) AS in_degree, coalesce(o.out_degree, 0) AS out_degree,
       p.pagerank, s.component, t.triangles
FROM vertices v LEFT JOIN indeg i USING (airport_id) LEFT JOIN outdeg o USING (airport_id)
JOIN pr p USING (airport_id) JOIN scc s USING (airport_id) JOIN triangles t USING (airport_id)
"""
