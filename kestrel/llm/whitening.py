"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The rows are centred and projected on their leading principal components, each scaled
to a deviation of one. The components are the right singular vectors of the
centred rows X. Every step multiplies X by a short vector and the transpose of X by
the result, in one pass over the rows, and makes both products orthogonal to all
earlier ones. That turns X into a small bidiagonal matrix, whose singular value
decomposition gives the components and their deviations.

A left vector has an entry for every row, but is always X times a short vector.
Only that short vector is kept, so a lost executor costs no more than its own rows.

Rows are fixed-point numbers, so that sums and distances from the mean are exact.
They are stored once as small differences from the mean, and each pass reads those.

Defined results for odd rows: a null vector, one with a null entry and one of another
length than most take no part. Repeated rows count as often as they stand. Directions
in which the rows don't differ give no component, so equal rows give no results. Only
the key of the input is returned, so that other columns can't clash with the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.session import materialize

RELATIVE_ZERO = 1e-10  # of the largest deviation; below it, rows count as not differing
CONVERGED = 1e-14
TASK_ENTRIES = 1 << 24  # of vectors, that a task multiplies in one pass


def fixed_point(vector: str, scale: int, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` of every entry; null if an entry is null or not finite."""
    entry = lambda x: x.cast("double")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(entry(x)) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * entry(x)) + F.lit(offset)))


@dataclass(frozen=True)
class Mean:
    """The mean of ``n`` rows: its whole part, and the rest as so many n-ths."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def differences(self, vectors: pd.Series) -> np.ndarray:
        return np.stack(vectors.to_numpy()).astype(np.int64) - self.whole

    def centred(self, differences: np.ndarray) -> np.ndarray:
        return differences - self.rest / self.n


def of_usual_length(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vector has no null entry and is as long as most are; the longer, if as many."""
    rows = rows.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()) & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return rows.where(F.size(vector) == (usual[0].size if usual else 0))


def find_mean(rows: DataFrame) -> Mean | None:
    """The mean of the column ``vector``, from one exact sum for each dimension."""
    sums = (rows.select(F.posexplode("vector").alias("i", "x")).groupBy("i")
            .agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("total"), F.count("x").alias("n")).orderBy("i").collect())
    if not sums:
        return None
    n = sums[0].n
    parts = [divmod(int(row.total), n) for row in sums]
    return Mean(n, *(np.array(part, np.int64) for part in zip(*parts)))


class Rows:
    """The centred rows, spread over the cluster, as a matrix that can be multiplied."""

    def __init__(self, rows: DataFrame, mean: Mean):
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found = mean.differences(batch["vector"])
                    kind = np.result_type(np.min_scalar_type(found.min()), np.min_scalar_type(found.max()), np.int8)
                    yield pd.DataFrame({"data": [found.astype(kind).tobytes()], "kind": [kind.str]})

        self.mean = mean
        # There are dozens of passes, so their tasks and files follow the size of the rows, not the files given.
        tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-mean.n * len(mean.whole) // TASK_ENTRIES))
        packed = rows.select("vector").coalesce(tasks).mapInPandas(pack, "data binary, kind string")
        self.packed = materialize(packed, "centred-rows")[0].rdd.coalesce(tasks)

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of what ``of`` gives for each group of centred rows."""
        mean = self.mean

        def part(row) -> np.ndarray:
            found = np.frombuffer(row.data, row.kind).reshape(-1, len(mean.whole))
            return of(mean.centred(found))

        # One small array for each task is added up at once, without a shuffle in every pass.
        return self.packed.map(part).reduce(np.add)


def both_products(w: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """For a group of rows X: the squared length of u = Xw, then Xᵀu."""
    def of(x: np.ndarray) -> np.ndarray:
        u = x @ w
        return np.concatenate([[u @ u], u @ x])
    return of


def orthogonal(vector: np.ndarray, to: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - to @ (to.T @ vector)
    return vector


def principal_components(rows: Rows, most: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Components as columns, and the length of the rows' projection on each, from the largest on."""
    size = len(rows.mean.whole)
    chance = np.random.default_rng(seed)
    # Columns: right vectors; short forms w of the left vectors u = Xw; the products Xᵀu.
    right, short, products = (np.zeros((size, 0)) for _ in range(3))
    alphas, betas, largest = [], [], 0.0
    v = chance.standard_normal(size)
    v /= np.linalg.norm(v)
    while True:
        right = np.column_stack([right, v])
        w = v - short @ (products.T @ v)
        squared, *back = rows.total(both_products(w))
        # Rounding leaves a little of the earlier left vectors, which the products show.
        left_in = short.T @ back
        w, back = w - short @ left_in, back - products @ left_in
        alpha = np.sqrt(max(squared - left_in @ left_in, 0.0))
        largest = max(largest, alpha)
        if alpha <= RELATIVE_ZERO * largest:  # no new left vector
            alpha, w, back = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, back = w / alpha, back / alpha
        short, products = np.column_stack([short, w]), np.column_stack([products, back])
        alphas.append(alpha)
        left, lengths, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        v = orthogonal(back, right)
        beta = np.linalg.norm(v)
        done = len(alphas) > most and (beta * np.abs(left[-1, :most]) <= CONVERGED * lengths[0]).all()
        if len(alphas) == size or done and beta > RELATIVE_ZERO * largest:
            break
        if beta <= RELATIVE_ZERO * largest:  # these directions are complete: go on with another
            beta, v = 0.0, orthogonal(chance.standard_normal(size), right)
        betas.append(beta)
        v = v / np.linalg.norm(v)
    kept = lengths[:most] > RELATIVE_ZERO * lengths[0]
    return (right @ turned.T)[:, :most][:, kept], lengths[:most][kept]


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` for each row and component.

    ``vector`` holds whole numbers, such as those of ``fixed_point``. ``deviation`` is
    the squared distance of ``n`` times the row from the sum of all ``n`` rows.
    ``explained`` is the component's share of the total variance, and ``identity_error``
    the largest difference between the covariance of the results and the identity.
    """
    spark = vectors.sparkSession
    rows = of_usual_length(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")))
    mean = find_mean(rows)
    schema = "key {}, n long, squares long, cross long, whitened array<double>".format(
        rows.schema["key"].dataType.simpleString())
    if mean:
        matrix = Rows(rows, mean)
        axes, lengths = principal_components(matrix, components)
        scaled = axes / (lengths / np.sqrt(mean.n))
        product = lambda x: (x @ scaled).T @ (x @ scaled)
        error = float(np.abs(matrix.total(product) / mean.n - np.eye(len(lengths))).max(initial=0))
        explained = lengths ** 2 / matrix.total(lambda x: np.array([(x * x).sum()]))

        def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found = mean.differences(batch["vector"])
                    yield pd.DataFrame({"key": batch["key"], "n": mean.n, "squares": (found * found).sum(1),
                                        "cross": found @ mean.rest, "whitened": list(mean.centred(found) @ scaled)})

        projected = rows.mapInPandas(project, schema)
        rest = sum(int(r) ** 2 for r in mean.rest)
    else:
        projected, rest, explained, error = spark.createDataFrame([], schema), 0, [], 0.0
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    deviation = whole("n") * whole("n") * whole("squares") - 2 * whole("n") * whole("cross") + F.lit(rest).cast("decimal(38,0)")
    shares = F.array(*map(F.lit, map(float, explained))).cast("array<double>")
    return (projected.select("key", "n", deviation.cast("decimal(38,0)").alias("deviation"),
                             F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
