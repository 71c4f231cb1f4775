"""Jobs on folders of plain text, on made-up lines."""

import os
import random
from collections import Counter

from kestrel.operators import graph, ratings
from kestrel.plans import graph_jobs, ratings_jobs
from kestrel.sources.text import read_ordered_lines


def write_files(folder, *texts):
    os.makedirs(folder, exist_ok=True)
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", newline="") as file:
            file.write(text)
    return str(folder)


def test_lines_keep_their_order_over_files_and_parts(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    folder = write_files(tmp_path, "\n".join(lines[:2000]) + "\n", "", "\r\n".join(lines[2000:2010]) + "\r\n",
                         "\n".join(lines[2010:]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")  # many parts in each file
    try:
        found = read_ordered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in sorted(found)] == lines and sorted(r.seq for r in found) == [*range(1, 3001)]


def test_graph_is_split_by_component(spark, tmp_path):
    rnd = random.Random(1)
    edges = [(rnd.randint(100, 160), rnd.randint(100, 160)) for _ in range(300)]
    edges += [(i * 10 + a, i * 10 + b) for i in range(9) for a, b in ((1, 2), (2, 3), (3, 3))]
    folder = write_files(tmp_path / "edges", "".join(f"{a} {b}\n{b}\t{a}\r\n" for a, b in edges) + "1 x\n\n")
    result = graph_jobs.split_graph_by_component(spark, folder, f"{tmp_path}/out", file_edges=40)
    expected = graph.edges_by_component(spark.createDataFrame(edges, "src long, dst long"))
    assert sorted(result.collect()) == sorted(expected.collect())
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1
    files = Counter((r.component, r.file) for r in result.selectExpr("component", "_metadata.file_name file").collect())
    places = Counter(component for component, _ in files)
    giant = {c for c, in expected.groupBy("component").count().where("count > 40").select("component").collect()}
    assert giant and all((places[c] > 1) == (c in giant) for c in places)


def test_rating_reports_of_a_folder(spark, tmp_path):
    folder = write_files(tmp_path / "ratings", "T,5, 7,x\nU,,\n", "T,7\n\n")
    result = ratings_jobs.rating_folder_reports(spark, folder, f"{tmp_path}/out")
    lines = {name: sorted(r.line for r in result.where(f"report = '{name}'").collect())
             for name in ("top_raters", "rating_count", "ratings_per_user", "token_counts")}
    assert lines == {"top_raters": ["T,1,2"], "rating_count": ["4"], "ratings_per_user": ["1,2", "2,1", "3,1"],
                     "token_counts": [" 7,1", ",1", "5,1", "7,1", "T,2", "U,1", "x,1"]}
    assert [r.cell for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == ["x"]


def test_heavy_tokens_keep_their_bounds(spark):
    rnd = random.Random(2)
    tokens = [f"t{int(rnd.paretovariate(0.7))}" for _ in range(60_000)] + [f"once{i}" for i in range(60_000)]
    rnd.shuffle(tokens)
    lines = spark.createDataFrame([(",".join(tokens[i:i + 40]),) for i in range(0, len(tokens), 40)], "line string")
    found = dict(ratings.heavy_tokens(lines.repartition(6), tracked=1 << 12).collect())
    counts, n = Counter(tokens), len(tokens)
    assert {t for t, c in counts.items() if c >= 0.002 * n} <= set(found)
    assert all(counts[t] >= 0.001 * n and counts[t] <= e <= counts[t] + 0.001 * n for t, e in found.items())
