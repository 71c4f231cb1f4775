"""Graph jobs over ``edge_lines``: a table (line_id, line) or a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph
from kestrel.session import materialize, shuffles_for, work_dir
from kestrel.sources.sinks import save_table, write_delimited
from kestrel.sources.text import read_edge_list, read_line_table


def _parsed(spark, data_dir):
    return graph.parse_edge_lines(read_line_table(spark, data_dir, "edge_lines"))


def _saved_edges(spark, data_dir):
    # For jobs that read the edges several times: the lines are parsed once.
    return materialize(graph.valid_edges(_parsed(spark, data_dir)), "edges")[0]


def _components(spark, data_dir):
    return graph.connected_components(graph.valid_edges(_parsed(spark, data_dir)))


def edge_list_components(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every vertex with its component; write 'vertex component' lines."""
    parsed = _parsed(spark, data_dir)
    out = out_dir or work_dir(spark, "edge_list_components")
    graph.invalid_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    labels = graph.connected_components(graph.valid_edges(parsed))
    saved = save_table(labels, f"{out}/table")
    write_delimited(saved, f"{out}/lines", sep=" ")
    return saved


def canonical_component_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical names for the labelling 'smallest line_id where a vertex appears'."""
    edges = graph.valid_edges(_parsed(spark, data_dir))
    built = (edges.select("line_id", F.explode(F.array("src", "dst")).alias("vertex"))
             .groupBy("vertex").agg(F.min("line_id").alias("label")))
    return graph.canonical_labels(built, label="label")


def component_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between components of all edges and of edges whose line_id % 10 != 0."""
    edges = _saved_edges(spark, data_dir)
    a = graph.connected_components(edges)
    b = graph.connected_components(edges.where(F.col("line_id") % 10 != 0))
    return materialize(graph.compare_labelings(a, b), "label-check", a.count() + b.count())[0]


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and distinct edges per component."""
    edges = _saved_edges(spark, data_dir)
    sizes = graph.component_sizes(edges, graph.connected_components(edges))
    return materialize(sizes, "component-sizes", 2 * edges.count())[0]


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of components of each size."""
    labels = _components(spark, data_dir)
    return materialize(graph.size_histogram(labels), "size-histogram", labels.count())[0]


def largest_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` components with the most vertices."""
    labels = _components(spark, data_dir)
    return materialize(graph.largest(labels, k), "largest-components", labels.count())[0]


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and self-loop flag of every vertex."""
    return graph.vertex_degrees(graph.valid_edges(_parsed(spark, data_dir)))


def invalid_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of lines that are neither edges nor blank."""
    return graph.invalid_lines(_parsed(spark, data_dir))


_EDGES_SQL = """
b AS (SELECT line_id, line, regexp_replace(regexp_replace(line, '\\r$', ''), '^[ \\t]+|[ \\t]+$', '', 'g') AS body
      FROM edge_lines),
p AS (SELECT line_id, line, body,
             try_cast(regexp_extract(body, '^([0-9]+)[ \\t]+([0-9]+)$', 1) AS BIGINT) AS s,
             try_cast(regexp_extract(body, '^([0-9]+)[ \\t]+([0-9]+)$', 2) AS BIGINT) AS d,
             regexp_matches(body, '^([0-9]+)[ \\t]+([0-9]+)$') AS m FROM b),
e AS (SELECT line_id, s AS src, d AS dst FROM p WHERE m AND s IS NOT NULL AND d IS NOT NULL)
"""


def _cc_sql(edge_filter: str = "TRUE", name: str = "cc") -> str:
    return f"""
{name}_e AS (SELECT src, dst FROM e WHERE {edge_filter} UNION SELECT dst, src FROM e WHERE {edge_filter}),
{name}_v AS (SELECT DISTINCT src AS v FROM {name}_e),
{name}_r AS (SELECT v, min(c) AS component FROM (
    WITH RECURSIVE walk(v, c) AS (
      SELECT v, v FROM {name}_v
      UNION
      SELECT x.dst, w.c FROM walk w JOIN {name}_e x ON x.src = w.v)
    SELECT * FROM walk) GROUP BY v)
"""


EDGE_LIST_COMPONENTS_SQL = "WITH " + _EDGES_SQL + "," + _cc_sql() + """
SELECT v AS vertex, component FROM cc_r
"""

INVALID_EDGE_LINES_SQL = "WITH " + _EDGES_SQL + """
SELECT line_id, line FROM p WHERE body <> '' AND NOT (m AND s IS NOT NULL AND d IS NOT NULL)
"""

VERTEX_DEGREES_SQL = "WITH " + _EDGES_SQL + """,
pr AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM e),
ends AS (SELECT u AS x, u = v AS s FROM pr UNION ALL SELECT v, FALSE FROM pr WHERE u <> v)
SELECT x AS vertex, CAST(count(*) FILTER (WHERE NOT s) AS BIGINT) AS degree, bool_or(s) AS self_loop
FROM ends GROUP BY x
"""

CANONICAL_COMPONENT_LABELS_SQL = "WITH " + _EDGES_SQL + """,
lab AS (SELECT vertex, min(line_id) AS label FROM (
          SELECT line_id, src AS vertex FROM e UNION ALL SELECT line_id, dst FROM e) GROUP BY vertex),
nm AS (SELECT label, min(vertex) AS component FROM lab GROUP BY label)
SELECT lab.vertex, nm.component FROM lab JOIN nm USING (label)
"""

COMPONENT_SIZES_SQL = "WITH " + _EDGES_SQL + "," + _cc_sql() + """,
pr AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM e),
nv AS (SELECT component, count(*) AS n FROM cc_r GROUP BY component),
ne AS (SELECT c.component, count(*) AS n FROM pr JOIN cc_r c ON c.v = pr.u GROUP BY c.component)
SELECT nv.component, CAST(nv.n AS BIGINT) AS n_vertices, CAST(coalesce(ne.n, 0) AS BIGINT) AS n_edges
FROM nv LEFT JOIN ne USING (component)
"""

COMPONENT_SIZE_HISTOGRAM_SQL = "WITH " + _EDGES_SQL + "," + _cc_sql() + """,
nv AS (SELECT component, count(*) AS n FROM cc_r GROUP BY component)
SELECT CAST(n AS BIGINT) AS n_vertices, CAST(count(*) AS BIGINT) AS n_components FROM nv GROUP BY n
"""

LARGEST_COMPONENTS_SQL = "WITH " + _EDGES_SQL + "," + _cc_sql() + """,
nv AS (SELECT component, count(*) AS n FROM cc_r GROUP BY component)
SELECT CAST(row_number() OVER (ORDER BY n DESC, component) AS INTEGER) AS rank, component,
       CAST(n AS BIGINT) AS n_vertices
FROM nv ORDER BY n DESC, component LIMIT 10
"""

COMPONENT_LABEL_CHECK_SQL = "WITH " + _EDGES_SQL + "," + _cc_sql() + "," + _cc_sql(
    "line_id % 10 <> 0", "cb") + """
SELECT coalesce(a.v, b.v) AS vertex, a.component AS component_a, b.component AS component_b
FROM cc_r a FULL OUTER JOIN cb_r b ON a.v = b.v
WHERE a.component IS DISTINCT FROM b.component
"""


def split_graph_by_component(spark: SparkSession, folder: str, out_dir: str | None = None,
                             file_edges: int = 1_000_000) -> DataFrame:
    """The distinct edges of a folder of edge-list text files, written with each component's edges together."""
    out = out_dir or work_dir(spark, "split_graph_by_component")
    parsed = read_edge_list(spark, folder)
    save_table(graph.invalid_lines(parsed), f"{out}/quarantine")
    valid, _ = materialize(graph.valid_edges(parsed), "edges")
    with shuffles_for(spark, 2 * valid.count()):
        edges = save_table(graph.edges_by_component(valid), f"{out}/labelled")
        return graph.write_by_component(edges, f"{out}/edges", file_edges)
