"""Running aggregates per key that stay parallel when one key is hot.

A plain window ``partitionBy(key).orderBy(...)`` sorts every row of a key in
one task, so a key holding a third of the rows holds a third of the work.
``keyed_prefix`` cuts each key's rows into buckets of consecutive order
values. It runs the window per (key, bucket), which is bounded by the bucket
size, aggregates each bucket to one row, runs a second small window over the
bucket totals of a key to get what earlier buckets carry, and joins that
carry back on (key, bucket). Both windows and the join are keyed by
(key, bucket), so a hot key spreads over many tasks.

Supported aggregates are associative: ``sum``, ``max`` and ``min``. ``max``
of a struct whose first fields are the order gives the latest value (a
``last``/``lag``), and with ``include_current=False`` the value of the rows
strictly before the current one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FUNCS = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``how`` of ``value`` over the key's earlier rows."""
    out: str
    how: str
    value: Column
    include_current: bool = True


def _combine(how: str, carry: Column, inner: Column) -> Column:
    if how == "sum":
        return F.when(carry.isNull() & inner.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0)))
    if how == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)


def keyed_prefix(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                 aggs: list[Prefix], dedupe: bool = False) -> DataFrame:
    """Adds one column per ``Prefix``: the running aggregate within its key.

    ``order`` must be a total order of the rows of a key, and ``bucket`` a
    number that never decreases along that order (``seq_bucket`` with the
    width that ``order_width`` finds). With ``keys=[]`` the scan runs over the whole
    table, still in parallel by bucket. ``dedupe`` drops rows that are equal
    in every column, inside the same shuffle that the scan needs.
    """
    for a in aggs:
        if a.how not in _FUNCS:
            raise ValueError(f"unsupported running aggregate: {a.how}")
    # One shuffle by (key, bucket) serves the de-duplication, the in-bucket
    # window and the bucket totals.
    base = df.withColumn("_bkt", bucket).repartition(*keys, "_bkt")
    if dedupe:
        base = base.distinct()
    for i, a in enumerate(aggs):
        base = base.withColumn(f"_v{i}", a.value)
    inner = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    incl = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = inner.rowsBetween(Window.unboundedPreceding, -1)
    win = base
    for i, a in enumerate(aggs):
        fn = _FUNCS[a.how]
        win = win.withColumn(f"_in{i}", fn(f"_v{i}").over(incl if a.include_current else excl))
    totals = win.groupBy(*keys, "_bkt").agg(
        *[_FUNCS[a.how](f"_v{i}").alias(f"_t{i}") for i, a in enumerate(aggs)])
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_bkt", *[
        _FUNCS[a.how](f"_t{i}").over(before).alias(f"_c{i}") for i, a in enumerate(aggs)])
    # Null-safe keys: every (key, bucket) of ``win`` has a carry row, and no
    # null filter is added to one side only, so both sides share one shuffle.
    cond = [win[k].eqNullSafe(carry[k]) for k in [*keys, "_bkt"]]
    joined = win.join(carry, cond, "left").drop(*[carry[k] for k in [*keys, "_bkt"]])
    out = joined
    for i, a in enumerate(aggs):
        out = out.withColumn(a.out, _combine(a.how, F.col(f"_c{i}"), F.col(f"_in{i}")))
    drop = ["_bkt"] + [f"_{p}{i}" for i in range(len(aggs)) for p in ("v", "in", "c")]
    return out.drop(*drop)


def order_width(df: DataFrame, column: str, rows: int = 1 << 16) -> int:
    """Width of the buckets of ``column`` that gives each about ``rows`` rows.

    Sequence numbers may be dense or far apart, so the width follows from the
    table: its number of rows and the range of its values.
    """
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).head()
    return int((high - low) // -(-n // rows)) + 1 if n else 1


def seq_bucket(seq: Column | str, width: int = 1 << 16) -> Column:
    """Bucket of a sequence number: ``floor(seq / width)``."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(c / F.lit(width)).cast("bigint")


def time_bucket(ts: Column | str, seconds: int = 60) -> Column:
    """Bucket of a timestamp: whole ``seconds``-long slices of time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")
