"""Operators on embeddings against plain linear algebra, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives, whitening


def whitened(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, whitened string").repartition(3)
    return whitening.whiten(table, **options).collect()


@pytest.mark.parametrize("size, components", [(6, 4), (40, 5), (3, 32)])
def test_whitening_matches_an_eigendecomposition(spark, size, components):
    rng = np.random.default_rng(size)
    x = np.floor(rng.standard_normal((200, size)) * np.geomspace(400, 20, size)).astype(int) + 1_000_000
    x[5] = x[6]
    found = whitened(spark, [(i, row.tolist(), "x") for i, row in enumerate(x)], components=components)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(size, components)
    assert len(found) == 200 * kept
    expected = (x - x.mean(0)) @ vectors / np.sqrt(values)
    results = np.zeros((200, kept))
    for r in found:
        results[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 200 and r.identity_error < 1e-9
        assert r.deviation == sum((200 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(0)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    signs = np.sign((results * expected[:, :kept]).sum(0))
    assert np.allclose(results * signs, expected[:, :kept], atol=1e-7)


def test_whitening_of_odd_rows(spark):
    rows = [(1, [5, 0, 0]), (1, [5, 0, 0]), (2, [7, 0, 1]), (3, None), (4, [1, None, 2]), (5, [1, 2]), (None, [9, 0, 5])]
    found = whitened(spark, [(*row, None) for row in rows])
    # The second entry never differs, so two components are left.
    assert sorted((r.vec_id or 0, r.component) for r in found) == [
        (0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.n for r in found} == {4} and found[0].identity_error < 1e-9
    assert whitened(spark, [(1, [3, 4], ""), (2, [3, 4], "")]) == []
    assert whitened(spark, [(1, None, "")]) == []


def test_equal_deviations_in_several_directions(spark):
    corners = [[a, b, c] for a in (-8, 8) for b in (-8, 8) for c in (-8, 8)]
    found = whitened(spark, [(i, corner, "") for i, corner in enumerate(corners)])
    assert len(found) == 24 and all(r.explained == pytest.approx(1 / 3) for r in found)


def test_fixed_point(spark):
    rows = [(1, [0.5, -0.26]), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf")]), (5, None), (6, [])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    found = dict(table.select("id", whitening.fixed_point("v", 4, 100)).collect())
    assert found == {1: [102, 98], 2: None, 3: None, 4: None, 5: None, 6: []}


def plain_negatives(rows, positives, negatives):
    """All inner products, sorted."""
    rows = [(k, l, np.array(v)) for k, l, v in rows if None not in (k, l, v) and None not in v and len(v) == 5]
    out = []
    for anchor in sorted({k for k, *_ in rows if k % 10 == 0}):
        label, vector = min((l, v.tolist()) for k, l, v in rows if k == anchor)
        scored = sorted((-int(v @ vector), k, l) for k, l, v in rows if k != anchor)
        for score, positive in sorted({(s, k) for s, k, l in [x for x in scored if x[2] == label][:positives]}):
            inside = [x for x in scored if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score]
            out += [(anchor, positive, i + 1, k, -score, -s) for i, (s, k, _) in enumerate(inside[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0, 3, 40])
def test_hard_negatives_match_all_products(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (6, 5))
    vectors = centres[rng.integers(0, 6, 300)] + rng.integers(-spread, spread + 1, (300, 5))
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, 1, [0] * 5), (301, None, [1] * 5), (302, 1, None), (303, 1, [1, None, 1, 1, 1]), (304, 2, [1, 2]),
             (None, 1, [9] * 5), rows[20], rows[21], rows[21]]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(3)
    table = table.withColumns({"rank": F.lit("a"), "number": F.lit(None)})
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, negatives=4, tree_rows=64,
                                               most_groups=3, block_queries=20)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 5, 4)


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []


def test_passes_do_not_follow_the_number_of_files(spark):
    table = spark.range(400).select(F.array("id", F.col("id") * 7 % 11).alias("vector")).repartition(200)
    matrix = whitening.Rows(table, whitening.find_mean(table))
    assert matrix.packed.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert matrix.total(lambda x: np.array([len(x)])) == [400]


def test_a_pass_has_one_stage_and_few_files(spark):
    table = spark.range(400).select(F.array("id", F.col("id") * 7 % 11).alias("vector")).repartition(200)
    matrix = whitening.Rows(table, whitening.find_mean(table))
    assert matrix.packed.count() <= spark.sparkContext.defaultParallelism
    matrix.packed = spark.sparkContext.parallelize(matrix.packed.collect() * 16, 16)
    spark.sparkContext.setJobGroup("pass", "")
    try:
        assert matrix.total(lambda x: np.array([len(x)])) == [6400]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("pass")] == [1]
