"""Keyed change logs: compaction, upserts, bulk backfill and reconciliation.

Writes order by ``(epoch, seq)``: ``seq`` restarts in each epoch, which
rises at every failover. Among changes with equal ``(epoch, seq)`` the later
``received_at`` wins, then the larger value. A stored snapshot row carries
no arrival time, so a change equal to it in ``(epoch, seq)`` wins, and a row
without ``epoch`` or ``seq`` (bulk-loaded) is older than any change.

All of this is one total order, ``struct(write, received_at, value)`` with
nulls lowest, where ``write`` is ``(epoch, seq)`` or null if either is missing.
The latest row of a key is a plain ``max`` of that
struct: an aggregate with map-side partial aggregation, which stays
parallel for a hot key and does not depend on arrival order or on repeated
deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import Prefix, keyed_prefix, order_width, seq_bucket, time_bucket

VERSION = ["epoch", "seq", "received_at", "value"]


def write_number() -> Column:
    """``(epoch, seq)`` of a row; null, which is older than any, if one of them is missing."""
    return F.when(F.col("epoch").isNotNull() & F.col("seq").isNotNull(), F.struct("epoch", "seq"))


def _latest(rows: DataFrame, keep_arrival: bool = False) -> DataFrame:
    best = F.max(F.struct(write_number().alias("write"), "received_at", "value", "epoch", "seq")).alias("w")
    extra = [F.col("w.received_at").alias("received_at")] if keep_arrival else []
    return rows.groupBy("key").agg(best).select(
        "key", F.col("w.value").alias("value"), F.col("w.epoch").alias("epoch"),
        F.col("w.seq").alias("seq"), *extra)


def latest_by_key(changes: DataFrame) -> DataFrame:
    """Compact a write log to its latest write per key: ``key, value, epoch, seq``."""
    return _latest(changes.select("key", *VERSION))


def _snapshot_rows(snapshot: DataFrame) -> DataFrame:
    arrival = (F.col("received_at") if "received_at" in snapshot.columns
               else F.lit(None).cast("timestamp").alias("received_at"))
    return snapshot.select("key", "epoch", "seq", arrival, "value")


def apply_changes(snapshot: DataFrame, changes: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Upsert changes into a snapshot; changes older than the stored row are ignored.

    One aggregation over the union of both inputs; no join. With
    ``keep_arrival`` the result keeps the winning change's ``received_at``
    (null for stored rows), so that it can be merged again later with the
    same outcome as merging everything at once.
    """
    rows = _snapshot_rows(snapshot).unionByName(changes.select("key", *VERSION))
    return _latest(rows, keep_arrival)


def lookup_keys(keys: DataFrame, snapshot: DataFrame, default: str = "") -> DataFrame:
    """Bulk get: ``key, value`` for each distinct key, ``default`` when absent."""
    wanted = keys.select("key").distinct()
    return (wanted.join(snapshot.select("key", "value"), "key", "left")
            .select("key", F.coalesce("value", F.lit(default)).alias("value")))


def backfill_missing(current: DataFrame, bulk: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Load a bulk transfer without overwriting stored keys.

    Among repeated bulk keys the smallest position wins; backfilled rows have
    null ``epoch`` and ``seq``.
    """
    first = bulk.groupBy("key").agg(F.min_by("value", pos_col).alias("value"))
    new = first.join(current.select("key"), "key", "left_anti").select(
        "key", "value", F.lit(None).cast("int").alias("epoch"),
        F.lit(None).cast("bigint").alias("seq"))
    return current.select("key", "value", "epoch", "seq").unionByName(new)


def dedupe_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """These columns of each change; rows with equal ``change_id`` are copies of one change."""
    return changes.select("change_id", *columns).distinct()


def ignored_changes(snapshot: DataFrame, changes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Changes rejected on arrival: ``change_id, key, epoch, seq``.

    A change is rejected when the key's snapshot row, or a change of the key
    received strictly earlier, has a strictly greater ``(epoch, seq)``. The
    running maximum over earlier arrivals is a bucketed prefix scan, so a hot
    key is scanned in parallel slices of arrival time.
    """
    ch = dedupe_changes(changes, "key", "epoch", "seq", "received_at")
    # Changes received at the same instant do not see each other, so each
    # instant is folded to one row before the strictly-earlier scan.
    per_instant = ch.groupBy("key", "received_at").agg(
        F.max(F.struct("epoch", "seq")).alias("v"))
    scanned = keyed_prefix(
        per_instant, ["key"], [F.col("received_at")], time_bucket("received_at", bucket_seconds),
        [Prefix("earlier", "max", F.col("v"), include_current=False)])
    marked = ch.join(scanned.select("key", "received_at", "earlier"), ["key", "received_at"])
    stored = snapshot.select("key", write_number().alias("stored"))
    return marked.join(stored, "key", "left").where(_beaten()).select("change_id", "key", "epoch", "seq")


def _beaten() -> Column:
    """Whether the ``stored`` row or an ``earlier`` arrival is a newer write than this one."""
    mine = F.struct("epoch", "seq")
    return F.coalesce(F.col("earlier") > mine, F.lit(False)) | F.coalesce(F.col("stored") > mine, F.lit(False))


def version_history(snapshot: DataFrame, changes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Every value that a key ever held: ``key, value, epoch, seq, valid_from, valid_to``.

    The snapshot is what was stored before any change came in, so its rows have no
    ``valid_from``. A change is stored unless a newer write already is; of the
    changes of one instant, only the newest can be. The value stored last has no
    ``valid_to``. Both the newest write before a change and the next change stored
    after it are bucketed scans by arrival time, so a hot key is no single task.
    """
    newest = changes.groupBy("key", "received_at").agg(F.max(F.struct("epoch", "seq", "value")).alias("w"))
    scanned = keyed_prefix(
        newest.select("key", "received_at", "w.*"), ["key"], [F.col("received_at")],
        time_bucket("received_at", bucket_seconds),
        [Prefix("earlier", "max", F.struct("epoch", "seq"), include_current=False)])
    before = snapshot.select("key", write_number().alias("stored"))
    kept = scanned.join(before, "key", "left").where(~_beaten()).select("key", "value", "epoch", "seq", "received_at")
    held = keyed_prefix(kept, ["key"], [F.col("received_at").desc()], -time_bucket("received_at", bucket_seconds),
                        [Prefix("valid_to", "min", F.col("received_at"), include_current=False)])
    first = kept.groupBy("key").agg(F.min("received_at").alias("valid_to"))
    at_first = snapshot.select("key", "value", "epoch", "seq").join(first, "key", "left")
    return at_first.select("key", "value", "epoch", "seq", F.lit(None).cast("timestamp").alias("valid_from"),
                           "valid_to").unionByName(held.withColumnRenamed("received_at", "valid_from"))


def delivery_report(changes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Replication delivery quality per epoch.

    ``epoch, n_deliveries, n_changes, n_keys, n_out_of_order, first_received,
    last_received``: rows received (copies included), distinct changes,
    distinct keys, and changes whose ``seq`` is below the highest ``seq`` of
    the epoch received strictly earlier. An epoch holds a large share of all
    rows, so the running maximum is a bucketed scan by arrival time.
    """
    ch = dedupe_changes(changes, "key", "epoch", "seq", "received_at")
    per_instant = ch.groupBy("epoch", "received_at").agg(F.max("seq").alias("top"))
    scanned = keyed_prefix(
        per_instant, ["epoch"], [F.col("received_at")], time_bucket("received_at", bucket_seconds),
        [Prefix("earlier", "max", F.col("top"), include_current=False)])
    late = (ch.join(scanned.select("epoch", "received_at", "earlier"), ["epoch", "received_at"])
            .where(F.col("seq") < F.col("earlier"))
            .groupBy("epoch").agg(F.count(F.lit(1)).alias("n_out_of_order")))
    base = ch.groupBy("epoch").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_distinct("key").alias("n_keys"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    rows = changes.groupBy("epoch").agg(F.count(F.lit(1)).alias("n_deliveries"))
    return (base.join(rows, "epoch").join(late, "epoch", "left").select(
        "epoch", "n_deliveries", "n_changes", "n_keys",
        F.coalesce("n_out_of_order", F.lit(0)).alias("n_out_of_order"), "first_received", "last_received"))


def sequence_gaps(changes: DataFrame) -> DataFrame:
    """Writes that never arrived: ``epoch, first_seq, last_seq, n_missing``.

    Each epoch numbers its writes from 1 on; a row is a run of missing numbers
    below the highest one received. The number received before each is found by
    a bucketed scan, as an epoch holds a large share of all rows.
    """
    seen = changes.where((F.col("seq") > 0) & F.col("epoch").isNotNull()).select("epoch", "seq").distinct()
    scanned = keyed_prefix(seen, ["epoch"], [F.col("seq")], seq_bucket("seq", order_width(seen, "seq")),
                           [Prefix("before", "max", F.col("seq"), include_current=False)])
    first, last = F.coalesce("before", F.lit(0)) + 1, F.col("seq") - 1
    return scanned.where(last >= first).select(
        "epoch", first.alias("first_seq"), last.alias("last_seq"), (last - first + 1).alias("n_missing"))


def hot_keys(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most changes: ``rank, key, n_changes``."""
    from pyspark.sql import Window
    counts = dedupe_changes(changes, "key").groupBy("key").agg(F.count(F.lit(1)).alias("n_changes"))
    order = [F.col("n_changes").desc(), F.col("key").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "key", "n_changes")


def divergence(snapshot: DataFrame, compacted: DataFrame) -> DataFrame:
    """Keys whose values differ or exist on one side only."""
    a = snapshot.select("key", F.col("value").alias("snapshot_value"))
    b = compacted.select("key", F.col("value").alias("log_value"))
    return (a.join(b, "key", "full")
            .where(~F.col("snapshot_value").eqNullSafe(F.col("log_value")))
            .select("key", "snapshot_value", "log_value"))
