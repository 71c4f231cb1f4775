"""Graph operators: edge-list parsing, connected components and labellings.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is a few aggregations and joins over the current edge set, which
never grows beyond the input edges plus one edge per vertex, and converges
in O(log^2 n) rounds, so a long path does not need as many rounds as its
length. Minimums are partial aggregates and the joins are keyed by vertex,
so a hub vertex is spread by adaptive skew handling instead of gathering
its neighbour list in one task. Each round's edges are written under the
session's shared checkpoint folder and read back, which cuts the lineage
with a single computation per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel import session
from kestrel.session import materialize, remove_own_folder, shuffles_for

# Two runs of ASCII digits separated by spaces or tabs.
EDGE_PATTERN = r"\A([0-9]+)[ \t]+([0-9]+)\z"


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify edge-list lines: ``line_id, line, status, src, dst``.

    One trailing carriage return and surrounding spaces and tabs are removed.
    ``status`` is 'edge' for two digit runs whose values fit in 63 bits,
    'blank' for empty or white-space lines, 'invalid' otherwise.
    """
    body = F.regexp_replace(F.regexp_replace(F.col(line_col), r"\r\z", ""),
                            r"\A[ \t]+|[ \t]+\z", "")
    src = F.regexp_extract(body, EDGE_PATTERN, 1).try_cast("bigint")
    dst = F.regexp_extract(body, EDGE_PATTERN, 2).try_cast("bigint")
    is_edge = body.rlike(EDGE_PATTERN) & src.isNotNull() & dst.isNotNull()
    status = (F.when(is_edge, "edge").when(F.col(line_col).rlike(r"\A\s*\z"), "blank").otherwise("invalid"))
    return lines.select("line_id", F.col(line_col).alias("line"), status.alias("status"),
                        F.when(is_edge, src).alias("src"), F.when(is_edge, dst).alias("dst"))


def valid_edges(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "edge").select("line_id", "src", "dst")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "invalid").select("line_id", "line")


def _join_by_key(rows: DataFrame, values: DataFrame, key: str, n_rows: int) -> DataFrame:
    """``rows`` left-joined with ``values``, which has one row for each ``key``.

    A hub, or the name of a very large component, is the key of more rows than one task should
    hold. There are few such keys, so their values go to all tasks instead. ``n_rows`` is
    about how many rows there are.
    """
    with shuffles_for(rows.sparkSession, n_rows):
        hubs = [r[0] for r in rows.groupBy(key).count().where(F.col("count") > session.TASK_ROWS).select(key).collect()]
    if not hubs:
        return rows.join(values, key, "left")
    at_hub = F.col(key).isin(hubs)
    return rows.where(~at_hub).join(values, key, "left").unionByName(
        rows.where(at_hub).join(F.broadcast(values.where(at_hub)), key, "left"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every endpoint with the smallest vertex of its component.

    ``edges`` has ``src, dst``; repeated, reversed and self-loop edges are
    allowed. Returns ``vertex, component``. Rounds go on until no edge changes.
    """
    spark = edges.sparkSession
    # The input is read once: distinct unordered pairs, self-loops included.
    given, given_path = materialize(edges.select("src", "dst"), "cc-given")
    rows = 2 * given.count()  # a round moves each edge and each end of it
    pairs, path = materialize(distinct_pairs(given), "cc-input", rows)
    remove_own_folder(spark, given_path)
    written = [path]
    # Directed from the larger to the smaller endpoint; self-loops only make a vertex.
    cur = pairs.where(F.col("u") != F.col("v")).select(F.col("v").alias("a"), F.col("u").alias("b"))
    while True:
        # Large star: every edge (a, b) is re-pointed from b to the smallest
        # neighbour of b (or b itself).
        low = cur.groupBy("a").agg(F.min("b").alias("m"))
        large = _join_by_key(cur, low.withColumnRenamed("a", "b"), "b", rows).select("a", F.coalesce("m", "b").alias("b"))
        # Small star: a vertex and its smaller neighbours all point to the
        # smallest of them.
        low2 = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = (_join_by_key(large, low2, "a", rows).where(F.col("b") != F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        small = moved.unionByName(low2.select("a", F.col("m").alias("b"))).distinct()
        cur, path = materialize(small, "cc-edges", rows)
        if len(written) > 1:
            remove_own_folder(spark, written.pop(1))
        written.append(path)
        # Converged when the edges form stars: every vertex has at most one
        # outgoing edge, and no vertex has both outgoing and incoming edges.
        ends = cur.select(F.col("a").alias("x"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
            cur.select(F.col("b").alias("x"), F.lit(0).alias("o"), F.lit(1).alias("i")))
        bad = (ends.groupBy("x").agg(F.sum("o").alias("o"), F.max("i").alias("i"))
               .where((F.col("o") > 1) | ((F.col("o") >= 1) & (F.col("i") >= 1))))
        with shuffles_for(spark, rows):
            if bad.isEmpty():
                break
    verts = pairs.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    labels = verts.join(cur, verts.vertex == cur.a, "left").select(
        "vertex", F.coalesce("b", "vertex").alias("component"))
    return materialize(labels, "cc-labels", rows)[0]


def canonical_labels(labels: DataFrame, vertex: str = "vertex", label: str = "component") -> DataFrame:
    """Rename each group of a labelling to its smallest member: ``vertex, component``."""
    names = labels.groupBy(label).agg(F.min(vertex).alias("_name"))
    return _join_by_key(labels.select(vertex, label).where(F.col(label).isNotNull()), names, label,
                        labels.count()).select(
        F.col(vertex).alias("vertex"), F.col("_name").alias("component"))


def compare_labelings(a: DataFrame, b: DataFrame) -> DataFrame:
    """Vertices where two labellings disagree, ignoring label names.

    ``vertex, component_a, component_b``; a vertex on one side only is a
    difference. Empty means the two groupings are equal.
    """
    ca = canonical_labels(a).withColumnRenamed("component", "component_a")
    cb = canonical_labels(b).withColumnRenamed("component", "component_b")
    return (ca.join(cb, "vertex", "full")
            .where(~F.col("component_a").eqNullSafe(F.col("component_b")))
            .select("vertex", "component_a", "component_b"))


compare_partitions = compare_labelings


def distinct_pairs(edges: DataFrame) -> DataFrame:
    """Unordered vertex pairs ``u <= v`` of the edges, once each."""
    return edges.select(F.least("src", "dst").alias("u"),
                        F.greatest("src", "dst").alias("v")).distinct()


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``vertex, degree, self_loop``: distinct other neighbours and a self-loop flag."""
    pairs = distinct_pairs(edges)
    def end(col, loop):
        return F.struct(F.col(col).alias("x"), F.lit(loop).alias("s"))

    both = F.when(F.col("u") == F.col("v"), F.array(end("u", True))).otherwise(
        F.array(end("u", False), end("v", False)))
    ends = pairs.select(F.explode(both).alias("e"))
    return ends.groupBy(F.col("e.x").alias("vertex")).agg(
        F.count(F.when(~F.col("e.s"), 1)).alias("degree"),
        F.max(F.col("e.s")).alias("self_loop"))


def component_sizes(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per component: ``component, n_vertices, n_edges`` (distinct pairs)."""
    nv = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = (distinct_pairs(edges).join(labels, F.col("u") == F.col("vertex"))
          .groupBy("component").agg(F.count(F.lit(1)).alias("n_edges")))
    return (nv.join(ne, "component", "left")
            .select("component", "n_vertices", F.coalesce("n_edges", F.lit(0)).alias("n_edges")))


def size_histogram(labels: DataFrame) -> DataFrame:
    """How many components have each size: ``n_vertices, n_components``."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    return sizes.groupBy("n_vertices").agg(F.count(F.lit(1)).alias("n_components"))


def largest(labels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest components: ``rank, component, n_vertices``."""
    from pyspark.sql import Window
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    order = [F.col("n_vertices").desc(), F.col("component").asc()]
    top = sizes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "component", "n_vertices")


def edges_by_component(edges: DataFrame) -> DataFrame:
    """Each distinct edge once with its component: ``src, dst, component``, src being the smaller end."""
    pairs = distinct_pairs(edges)
    labels = connected_components(edges)
    return pairs.join(labels, pairs.u == labels.vertex).select(
        F.col("u").alias("src"), F.col("v").alias("dst"), "component")


def write_by_component(edges: DataFrame, path: str, file_edges: int = 1_000_000) -> DataFrame:
    """Write ``src, dst, component`` so that a component stands in one file, and return the written copy.

    Only a component of more than ``file_edges`` edges is spread over several files.
    """
    sizes = edges.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / file_edges).alias("parts"))
    total = sizes.agg(F.sum("parts")).head()[0] or 1
    placed = edges.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("src", "dst"), "parts"))
    n_files = min(total, -(-edges.count() // file_edges) + sizes.where("parts > 1").count() + 1)
    (placed.repartitionByRange(int(n_files), "component", "part").sortWithinPartitions("component", "src", "dst")
     .select("src", "dst", "component").write.mode("overwrite").parquet(path))
    return edges.sparkSession.read.parquet(path)
