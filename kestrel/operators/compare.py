"""Order-insensitive comparison of two results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_results(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset difference of two results with the same columns.

    One row per distinct row whose count differs: the row's columns, ``side``
    ('left' when ``a`` holds it more often, else 'right') and ``n``, the
    surplus. Both sides are counted with partial aggregation and then
    joined, so a row repeated many times is one row in the join.
    """
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = reduce(lambda x, y: x & y, [ca[c].eqNullSafe(cb[c]) for c in cols])
    joined = ca.join(cb, cond, "full")
    d = F.coalesce(F.col("_na"), F.lit(0)) - F.coalesce(F.col("_nb"), F.lit(0))
    out = joined.select(
        F.when(d > 0, "left").otherwise("right").alias("side"),
        *[F.coalesce(ca[c], cb[c]).alias(c) for c in cols],
        F.abs(d).cast("bigint").alias("n"))
    return out.where(F.col("n") != 0)
