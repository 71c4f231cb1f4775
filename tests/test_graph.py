import random

from kestrel.operators import graph
from tests.conftest import lines_df


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in pairs:
        parent.setdefault(u, u)
        parent.setdefault(v, v)
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def labels(df):
    return {r.vertex: r.component for r in df.collect()}


def test_fixture_graph(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (3, 1), (2, 1), (7, 5), (9, 9)])
    got = labels(graph.connected_components(e))
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 7: 5, 9: 9}
    other = spark.createDataFrame([(1, 3), (2, 3), (3, 3), (5, 7), (7, 7), (9, 0)],
                                  "vertex bigint, component bigint")
    assert graph.compare_labelings(graph.connected_components(e), other).count() == 0
    assert graph.compare_labelings(graph.connected_components(e), other.where("vertex != 9")).count() == 1


def test_empty_graph(spark):
    assert graph.connected_components(edges_df(spark, [])).count() == 0


def test_long_path_and_star(spark):
    path = [(i, i + 1) for i in range(2000)]
    random.Random(1).shuffle(path)
    got = labels(graph.connected_components(edges_df(spark, path)))
    assert set(got.values()) == {0} and len(got) == 2001
    star = [(0, i) for i in range(1, 500)] + [(1000 + i, 1001 + i) for i in range(50)]
    got = labels(graph.connected_components(edges_df(spark, star)))
    assert got == union_find(star)


def test_random_graphs_match_union_find(spark):
    rnd = random.Random(3)
    for n, m in [(30, 20), (200, 150), (300, 400)]:
        pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
        assert labels(graph.connected_components(edges_df(spark, pairs))) == union_find(pairs)


def test_parse_edge_lines(spark):
    lines = ["1 2", "3\t4\r", "  5   6  ", "", "   \t", "n/a", "-17 4", "12", "5 6 7", "1O 20",
             "# edges", "99999999999999999999 1", "7 7"]
    parsed = graph.parse_edge_lines(lines_df(spark, lines))
    valid = sorted((r.src, r.dst) for r in graph.valid_edges(parsed).collect())
    assert valid == [(1, 2), (3, 4), (5, 6), (7, 7)]
    bad = sorted(r.line for r in graph.invalid_lines(parsed).collect())
    assert bad == sorted(["n/a", "-17 4", "12", "5 6 7", "1O 20", "# edges", "99999999999999999999 1"])


def test_degrees_sizes_histogram(spark):
    e = edges_df(spark, [(1, 2), (2, 1), (2, 3), (3, 3), (9, 9), (5, 6)])
    deg = {r.vertex: (r.degree, r.self_loop) for r in graph.vertex_degrees(e).collect()}
    assert deg == {1: (1, False), 2: (2, False), 3: (1, True), 9: (0, True), 5: (1, False), 6: (1, False)}
    lab = graph.connected_components(e)
    sizes = {r.component: (r.n_vertices, r.n_edges) for r in graph.component_sizes(e, lab).collect()}
    assert sizes == {1: (3, 3), 9: (1, 1), 5: (2, 1)}
    hist = {r.n_vertices: r.n_components for r in graph.size_histogram(lab).collect()}
    assert hist == {3: 1, 1: 1, 2: 1}
    top = [tuple(r) for r in graph.largest(lab, 2).collect()]
    assert top == [(1, 1, 3), (2, 5, 2)]


def test_canonical_labels(spark):
    df = spark.createDataFrame([(5, "x"), (3, "x"), (9, "y")], "vertex bigint, label string")
    got = {r.vertex: r.component for r in graph.canonical_labels(df, label="label").collect()}
    assert got == {5: 3, 3: 3, 9: 9}
