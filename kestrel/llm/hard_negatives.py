"""Hard negatives by a search in cover trees.

For an anchor row, the positives are the rows of its label with the largest inner
products. A hard negative of such a pair is a row of another label whose inner
product with the anchor lies in a window below the positive's: near enough to be hard, far
enough to be no unlabelled positive.

An inner product is no distance. One more coordinate gives all rows of a tree the
same length; scaled to that length, a query is the nearer to a row the larger their
product is. In a cover tree, a node holds all rows within a radius of its centre,
and its children do so with half the radius. Centre and radius bound the products of all rows of
a node. A search goes to the nodes with the largest bound first, skips those outside
the window or below the results it has, and computes the rest exactly.

Each partition makes trees of its own rows, so nothing is moved and copies of one row
are spread as they lie. The anchors are then looked up in groups of trees, in blocks.

Defined results for odd rows: rows with a null key, label, vector or entry take no
part, nor do vectors of another length than most. Repeated rows are candidates one by one,
but never for an anchor with their own key; of several rows with the key of an anchor, the
smallest by label and vector is the anchor. Only keys are returned, so that other columns
can't clash with the results.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from kestrel.llm.whitening import of_usual_length
from kestrel.session import materialize

LEAF_ROWS = 8
WAVE = 32  # nodes that a search opens at a time
SLACK = 1e-7  # of the rows' length: more than the rounding of a distance


class CoverTree:
    """Rows with whole-number entries, searched by inner product."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray, labels: np.ndarray):
        points = vectors.astype(float)
        squares = (points * points).sum(1)
        self.length = np.sqrt(squares.max())
        raised = np.sqrt(squares.max() - squares)
        products = points @ points.T + np.outer(raised, raised)
        apart = np.sqrt(np.maximum(2 * squares.max() - 2 * products, 0))
        members, centres, radii, children, open_at = [np.arange(len(points))], [0], [apart[0].max()], [], 0
        # Nodes in order of their level, so that the children of a node stand together.
        while open_at < len(members):
            rest, centre, first = members[open_at], centres[open_at], len(members)
            if len(rest) > LEAF_ROWS and radii[open_at] > SLACK * self.length:
                reach = radii[open_at] / 2
                while len(rest):
                    distances = apart[centre, rest]
                    near = distances <= reach
                    near |= rest == centre
                    members.append(rest[near])
                    centres.append(centre)
                    radii.append(distances[near].max())
                    rest = rest[~near]
                    centre = rest[0] if len(rest) else None
            children.append((first, len(members)))
            open_at += 1
        self.vectors, self.keys, self.labels, self.centres = vectors, keys, labels, np.array(centres)
        self.children = np.array(children)
        self.members = [m if first == last else None for m, (first, last) in zip(members, children)]
        self.radii = np.array([0 if len(m) == 1 else r + SLACK * self.length for m, r in zip(members, radii)])

    def __getstate__(self) -> dict:
        kind = np.result_type(np.min_scalar_type(self.vectors.min()), np.min_scalar_type(self.vectors.max()), np.int8)
        return self.__dict__ | {"vectors": self.vectors.astype(kind)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state
        self.vectors = self.vectors.astype(float)
        self.centre_vectors = self.vectors[self.centres]

    def bounds(self, nodes: slice, query: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest product that the query can have with a row of each node."""
        products, radii = self.centre_vectors[nodes] @ query, self.radii[nodes]
        if not length * self.length:
            return products, products
        away = np.sqrt(np.maximum(2 * self.length * (self.length - products / length), 0))
        product_at = lambda distance: length * (self.length - distance * distance / (2 * self.length))
        alone = radii == 0
        return (np.where(alone, products, product_at(np.minimum(away + radii, 2 * self.length))),
                np.where(alone, products, product_at(np.maximum(away - radii, 0))))

    def search(self, query: np.ndarray, low: float, high: float, most: int, fits, best: tuple) -> tuple:
        """``best`` (products and keys, in order) with better rows of this tree, up to ``most``.

        ``fits`` says which of the given rows may be a result.
        """
        length = np.sqrt(query @ query)
        if length * self.length >= 1 << 53:
            raise ValueError("these vectors are too long for exact inner products")
        nodes, tops = np.zeros(1, int), np.array([np.inf])
        while len(nodes):
            order = np.argsort(-tops, kind="stable")
            nodes, tops = nodes[order], tops[order]
            wave, nodes, tops = nodes[:WAVE], nodes[WAVE:], tops[WAVE:]
            opened, rows = [], []
            for node in wave.tolist():
                first, last = self.children[node]
                if first == last:
                    rows.append(self.members[node])
                    continue
                least, largest = self.bounds(slice(first, last), query, length)
                inside = (largest >= low) & (least <= high)
                opened.append((np.flatnonzero(inside) + first, np.minimum(largest[inside], high)))
            if rows:
                rows = np.concatenate(rows)
                rows = rows[fits(self, rows)]
                products = self.vectors[rows] @ query
                inside = (products >= low) & (products <= high)
                products = np.concatenate([best[0], products[inside]])
                keys = np.concatenate([best[1], self.keys[rows[inside]]])
                order = np.lexsort((keys, -products))[:most]
                best = products[order], keys[order]
                if len(order) == most:
                    low = max(low, best[0][-1])
            nodes = np.concatenate([nodes, *(n for n, _ in opened)])
            tops = np.concatenate([tops, *(t for _, t in opened)])
            nodes, tops = nodes[tops >= low], tops[tops >= low]
        return best


def grow_trees(rows: DataFrame, tree_rows: int) -> DataFrame:
    """``number, tree`` for every ``tree_rows`` rows of a partition."""
    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting = TaskContext.get().partitionId(), pd.DataFrame()
        for batch in batches:
            waiting = pd.concat([waiting, batch])
            while len(waiting) >= tree_rows:
                yield planted(number, waiting[:tree_rows])
                number, waiting = number + 1, waiting[tree_rows:]
        if len(waiting):
            yield planted(number, waiting)

    def planted(number: int, part: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree(np.stack(part["vector"].to_numpy()), part["key"].to_numpy(), part["label"].to_numpy())
        return pd.DataFrame({"number": [number], "tree": [pickle.dumps(tree)]})

    return rows.select("key", "label", "vector").mapInPandas(grow, "number int, tree binary")


def nearest(trees: DataFrame, queries: DataFrame, most: int, same_label: bool, groups: int,
            block_queries: int) -> DataFrame:
    """The ``most`` rows with the largest products for each query: its columns, ``found`` and ``product``.

    A query has ``anchor, label, vector, low, high`` and ``number``, which tells queries apart.
    """
    key_type = queries.schema["anchor"].dataType.simpleString()
    blocks = queries.count() // block_queries + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = trees.select(F.pmod("number", F.lit(groups)).alias("group"), "tree", each(blocks).alias("block"))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int")).withColumn(
        "group", each(groups))

    def search(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        forest = [pickle.loads(tree) for tree in part["tree"]]
        numbers, products, keys = [], [], []
        for q in asked.itertuples():
            fits = lambda tree, rows: ((tree.labels[rows] == q.label) == same_label) & (tree.keys[rows] != q.anchor)
            best = np.zeros(0), np.zeros(0, asked["anchor"].dtype)
            for tree in forest:
                best = tree.search(q.vector.astype(float), q.low, q.high, most, fits, best)
            numbers.append(np.full(len(best[0]), q.number))
            products.append(best[0])
            keys.append(best[1])
        gathered = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return pd.DataFrame({"number": gathered(numbers, np.int64), "found": gathered(keys, asked["anchor"].dtype),
                             "product": gathered(products, np.int64)})

    found = (placed.groupBy("group", "block").cogroup(asked.groupBy("group", "block"))
             .applyInPandas(search, f"number long, found {key_type}, product long"))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("product"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label",
                        vector: str = "vector", positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), tree_rows: int = 2048, most_groups: int = 256,
                        block_queries: int = 20_000) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vector`` holds whole numbers; scores are inner products with the anchor.
    The rows where ``anchors`` holds are looked up against all rows. A negative's score lies between
    the percentages ``window`` of the positive's. Ties go to the smaller key.
    """
    usable = F.col(key).isNotNull() & F.col(label).isNotNull()
    rows = of_usual_length(rows.where(usable).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor")))
    trees, _ = materialize(grow_trees(rows, tree_rows), "cover-trees")
    groups = min(most_groups, max(1, trees.count()))
    chosen = (rows.where("is_anchor").groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row"))
              .select(F.col("key").alias("anchor"), "row.*", F.xxhash64("key").alias("number")))
    widest = 1 << 62
    asked = chosen.withColumns({"low": F.lit(-widest), "high": F.lit(widest)})
    near, _ = materialize(nearest(trees, asked, positives, True, groups, block_queries), "positives")
    pairs = (near.where("product >= 0").select("number", F.col("found").alias("positive"), F.col("product").alias("of"))
             .distinct().join(chosen, "number")
             .withColumns({"number": F.xxhash64("anchor", "positive", "of"),
                           "low": F.expr(f"({window[0]} * of + 99) div 100"), "high": F.expr(f"({window[1]} * of) div 100")}))
    pairs, _ = materialize(pairs, "anchor-pairs")
    found = nearest(trees, pairs.drop("positive", "of"), negatives, False, groups, block_queries)
    return found.join(pairs, "number").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), F.col("of").alias("positive_score"), F.col("product").alias("negative_score"))
