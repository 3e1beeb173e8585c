"""Graph analyses bound to the ``social_edges`` and ``graph_lines`` tables.

``social_edges`` is one friendship graph with numeric ids.  ``graph_lines``
holds many small graph files, one line per row with ids separated by
spaces; ids there are text, so ``'10' < '9'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import graph as ops
from sluice.operators import graph_iterative as iterative
from sluice.sources.lines import graph_edges, graph_rows
from sluice.sources.tables import read_table


def _social(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "social_edges")


def canonical_edges(spark, root):
    return ops.canonical_edges(_social(spark, root))


def symmetric_edges(spark, root):
    return ops.symmetric_edges(_social(spark, root))


def check_symmetric(spark, root):
    return ops.check_symmetric(_social(spark, root))


def check_non_redundant(spark, root):
    return ops.check_non_redundant(_social(spark, root))


def check_redundant(spark, root):
    return ops.check_redundant(_social(spark, root))


def vertex_degrees(spark, root):
    return ops.vertex_degrees(_social(spark, root))


def degree_histogram(spark, root):
    return ops.degree_histogram(_social(spark, root))


def two_paths(spark, root):
    return ops.two_paths(_social(spark, root))


def triangles(spark, root):
    return ops.triangles(_social(spark, root))


def triangle_count(spark, root):
    return ops.triangle_count(_social(spark, root))


def approx_triangle_count(spark, root):
    """The exact degree-ordered count: already O(m^1.5), and exact is
    always within the estimate's error bound."""
    return ops.triangle_count(_social(spark, root)).select(
        F.col("n_triangles").alias("n_triangles_est"))


def local_clustering_coefficient(spark, root):
    return ops.local_clustering_coefficient(_social(spark, root))


def friend_recommendations(spark, root):
    return ops.friend_recommendations(_social(spark, root), k=10)


def connected_components(spark, root):
    return iterative.connected_components(_social(spark, root))


def k_core_decomposition(spark, root):
    return iterative.core_numbers(_social(spark, root))


def pagerank(spark, root):
    return iterative.pagerank(_social(spark, root), damping=0.85)


def degrees_of_separation(spark, root):
    return iterative.hops_from_largest(_social(spark, root))


def friend_communities(spark, root):
    return iterative.communities(_social(spark, root))


def graph_file_edges(lines: DataFrame) -> DataFrame:
    """Edges of graph files: the first two tokens of each line with at least
    two; edges with an empty token are dropped."""
    return graph_edges(lines, ["graph"]).where((F.col("src") != "") & (F.col("dst") != ""))


def check_edge_list(spark, root):
    return ops.check_edge_list(graph_rows(read_table(spark, root, "graph_lines"), ["graph"]), by=["graph"])


def graph_file_report(spark, root):
    edges = graph_file_edges(read_table(spark, root, "graph_lines"))
    by = ["graph"]
    sym = ops.check_symmetric(edges, by).select("graph", "n_edges", F.col("ok").alias("is_symmetric"))
    nonred = ops.check_non_redundant(edges, by).select("graph", F.col("ok").alias("is_non_redundant"))
    red = ops.check_redundant(edges, by).select("graph", F.col("ok").alias("is_redundant"))
    tri = ops.triangle_count(edges, by)
    return (sym.join(nonred, "graph").join(red, "graph").join(tri, "graph", "left")
            .select("graph", "n_edges", "is_symmetric", "is_non_redundant", "is_redundant",
                    F.coalesce(F.col("n_triangles"), F.lit(0)).cast("bigint").alias("n_triangles")))


# Simple undirected adjacency of the friendship graph, both directions.
ADJACENCY_SQL = """
WITH e AS (SELECT src, dst FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
adj AS (
  SELECT DISTINCT src, dst FROM (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e) WHERE src <> dst
),
tri AS (
  SELECT x.src AS a, x.dst AS b, y.dst AS c FROM adj x JOIN adj y ON x.dst = y.src AND x.src < x.dst AND y.src < y.dst
  JOIN adj z ON z.src = x.src AND z.dst = y.dst
)
"""

CANONICAL_EDGES_SQL = """
SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM social_edges
WHERE src IS NOT NULL AND dst IS NOT NULL
"""

SYMMETRIC_EDGES_SQL = """
WITH e AS (SELECT src, dst FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT DISTINCT src, dst FROM (SELECT src, dst FROM e UNION ALL SELECT dst AS src, src AS dst FROM e)
"""

CHECK_SYMMETRIC_SQL = """
WITH e AS (SELECT src, dst FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
d AS (SELECT DISTINCT src, dst FROM e)
SELECT CAST((SELECT count(*) FROM e) AS BIGINT) AS n_edges,
       CAST((SELECT count(*) FROM d WHERE EXISTS (SELECT 1 FROM d r WHERE r.src = d.dst AND r.dst = d.src)) AS BIGINT) AS n_mirrored,
       (SELECT count(*) FROM e) = (SELECT count(*) FROM d WHERE EXISTS (SELECT 1 FROM d r WHERE r.src = d.dst AND r.dst = d.src)) AS ok
"""

CHECK_NON_REDUNDANT_SQL = """
WITH p AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n FROM social_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(count(*) AS BIGINT) AS n_pairs, CAST(coalesce(sum(CASE WHEN n <> 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_bad,
       coalesce(sum(CASE WHEN n <> 1 THEN 1 ELSE 0 END), 0) = 0 AS ok FROM p
"""

CHECK_REDUNDANT_SQL = """
WITH p AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n,
         sum(CASE WHEN src < dst THEN 1 ELSE 0 END) AS f, sum(CASE WHEN src > dst THEN 1 ELSE 0 END) AS r
  FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(coalesce(sum(CASE WHEN n = 2 AND f = 1 AND r = 1 THEN 0 ELSE 1 END), 0) AS BIGINT) AS n_bad,
       coalesce(sum(CASE WHEN n = 2 AND f = 1 AND r = 1 THEN 0 ELSE 1 END), 0) = 0 AS ok FROM p
"""

VERTEX_DEGREES_SQL = """
WITH e AS (SELECT src, dst FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
s AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e))
SELECT src AS vertex, CAST(sum(CASE WHEN src <> dst THEN 1 ELSE 0 END) AS BIGINT) AS degree FROM s GROUP BY src
"""

DEGREE_HISTOGRAM_SQL = f"""
SELECT degree, CAST(count(*) AS BIGINT) AS n_vertices FROM ({VERTEX_DEGREES_SQL}) GROUP BY degree
"""

TWO_PATHS_SQL = ADJACENCY_SQL + """
SELECT x.src AS mid, x.dst AS a, y.dst AS b FROM adj x JOIN adj y ON x.src = y.src AND x.dst <> y.dst
"""

TRIANGLES_SQL = ADJACENCY_SQL + "SELECT a, b, c FROM tri"

TRIANGLE_COUNT_SQL = ADJACENCY_SQL + "SELECT CAST(count(*) AS BIGINT) AS n_triangles FROM tri"

APPROX_TRIANGLE_COUNT_SQL = ADJACENCY_SQL + "SELECT CAST(count(*) AS BIGINT) AS n_triangles_est FROM tri"

LOCAL_CLUSTERING_COEFFICIENT_SQL = ADJACENCY_SQL + """
, deg AS (SELECT src AS vertex, count(*) AS degree FROM adj GROUP BY src HAVING count(*) >= 2),
per AS (SELECT v AS vertex, count(*) AS t FROM (SELECT a AS v FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY v)
SELECT d.vertex, CAST(d.degree AS BIGINT) AS degree, CAST(coalesce(p.t, 0) AS BIGINT) AS n_triangles,
       CAST(2 * coalesce(p.t, 0) AS DOUBLE) / CAST(d.degree * (d.degree - 1) AS DOUBLE) AS coefficient
FROM deg d LEFT JOIN per p USING (vertex)
"""

FRIEND_RECOMMENDATIONS_SQL = ADJACENCY_SQL + """
, common AS (
  SELECT x.dst AS vertex, y.dst AS candidate, count(*) AS n_common
  FROM adj x JOIN adj y ON x.src = y.src AND x.dst <> y.dst
  WHERE NOT EXISTS (SELECT 1 FROM adj f WHERE f.src = x.dst AND f.dst = y.dst)
  GROUP BY 1, 2
)
SELECT vertex, CAST(rank AS INTEGER) AS rank, candidate, CAST(n_common AS BIGINT) AS n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY vertex ORDER BY n_common DESC, candidate ASC) AS rank FROM common
) WHERE rank <= 10
"""

# Graph files: tokens between single spaces, trailing empty pieces removed.
GRAPH_TOKENS_SQL = """
WITH t AS (
  SELECT graph, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM graph_lines
)
"""

CHECK_EDGE_LIST_SQL = GRAPH_TOKENS_SQL + """
SELECT graph, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN len(tokens) <> 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_bad,
       sum(CASE WHEN len(tokens) <> 2 THEN 1 ELSE 0 END) = 0 AS ok
FROM t GROUP BY graph
"""

GRAPH_FILE_REPORT_SQL = GRAPH_TOKENS_SQL + """
, e AS (SELECT graph, tokens[1] AS src, tokens[2] AS dst FROM t WHERE len(tokens) >= 2 AND tokens[1] <> '' AND tokens[2] <> ''),
p AS (
  SELECT graph, least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n,
         sum(CASE WHEN src < dst THEN 1 ELSE 0 END) AS f, sum(CASE WHEN src > dst THEN 1 ELSE 0 END) AS r
  FROM e GROUP BY 1, 2, 3
),
checks AS (
  SELECT graph, sum(n) AS n_edges,
         sum(n) = sum(CASE WHEN a = b THEN 1 WHEN f > 0 AND r > 0 THEN 2 ELSE 0 END) AS is_symmetric,
         bool_and(n = 1) AS is_non_redundant,
         bool_and(n = 2 AND f = 1 AND r = 1) AS is_redundant
  FROM p GROUP BY graph
),
u AS (SELECT DISTINCT graph, a, b FROM p WHERE a <> b),
tri AS (
  SELECT x.graph, count(*) AS n FROM u x JOIN u y ON x.graph = y.graph AND x.b = y.a
  JOIN u z ON z.graph = x.graph AND z.a = x.a AND z.b = y.b GROUP BY x.graph
)
SELECT c.graph, CAST(c.n_edges AS BIGINT) AS n_edges, c.is_symmetric, c.is_non_redundant, c.is_redundant,
       CAST(coalesce(tri.n, 0) AS BIGINT) AS n_triangles
FROM checks c LEFT JOIN tri USING (graph)
"""
