"""Over-capacity alerts from two topics that arrive independently of each other.

Both topics are merged by ``seq`` (a sequence number or a record's time). Rows wait
until both topics have passed them, then are applied in order on top of what is known
of the students and rooms. A topic from which nothing has come for a while no longer
holds the other back, and when the input ends, all that waits is applied. A row that
comes after its turn takes effect on arrival, so none is lost.

Everything a batch writes lies in folders named by its number and is written anew if
the batch is repeated, so a restart neither loses nor repeats an alert. Students and
rooms are tables of changes: a batch writes those it changed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.functions.text import parse_int
from kestrel.operators import rooms
from kestrel.operators.scan import order_width
from kestrel.streaming.versions import (committed_versions, current_rows, read_version, run_stream, write_changes,
                                        write_version)

FIRST = -(1 << 63)  # before any seq
TIES = ("side", "offset")  # at equal seq: students before capacities, then by offset
MOVES, CAPACITIES = 0, 1
ALERTS = "key string, value string, seq long, offset long, phase int"


@dataclass(frozen=True)
class Merging:
    """How rows of the two topics are put in order.

    ``lateness`` is how far a row may lie behind others of its topic, in units of
    ``seq``. A topic that has been quiet for ``idle_seconds`` is not waited for.
    With ``once``, a row at or below the last seq applied to its key is a repeated delivery.
    """

    lateness: int = 0
    idle_seconds: float = 60.0
    once: bool = False


def topic_rows(moves: DataFrame, capacities: DataFrame) -> DataFrame:
    """Both topics (``key, value, seq, offset``) as one; records without a key are dropped."""
    side = lambda rows, number: rows.select(F.lit(number).alias("side"), "key", "value", "seq", "offset")
    return side(moves, MOVES).unionByName(side(capacities, CAPACITIES)).where("key is not null")


def passed_by_both(spark: SparkSession, out_dir: str, batch: DataFrame, version: int, rule: Merging) -> int | None:
    """The seq up to which no topic holds rows back; None if neither does."""
    now = time.time()
    before = read_version(spark, f"{out_dir}/state/topics", before=version)
    known = {r.side: (r.seq, r.seen_at) for r in before.collect()} if before else {}
    for side in (MOVES, CAPACITIES):
        known.setdefault(side, (FIRST, now))
    for r in batch.groupBy("side").agg(F.max("seq").alias("seq")).collect():
        known[r.side] = (max(r.seq, known[r.side][0]), now)
    write_version(spark.createDataFrame([(k, *v) for k, v in known.items()], "side int, seq long, seen_at double"),
                  f"{out_dir}/state/topics", version)
    awaited = [seq for seq, seen_at in known.values() if now - seen_at < rule.idle_seconds]
    return max(min(awaited) - rule.lateness, FIRST) if awaited else None


def apply_rows(spark: SparkSession, out_dir: str, ripe: DataFrame, version: int, rule: Merging,
               skip_unchanged: bool, bucket_width: int | None) -> None:
    """Apply rows in order; write their alerts and the students and rooms that they change."""
    bucket_width = bucket_width or order_width(ripe, "seq")  # before the leading rows, which stand far apart
    students = current_rows(spark, f"{out_dir}/state/students", ["key"], before=version)
    known = current_rows(spark, f"{out_dir}/state/rooms", ["room"], before=version)
    moves = ripe.where(F.col("side") == MOVES).drop("side").distinct()
    caps = ripe.where(F.col("side") == CAPACITIES).drop("side").distinct()
    seeds = None
    if students is not None:
        seeds = students.join(moves.select("key").distinct(), "key", "left_semi")
        if rule.once:
            moves = moves.join(seeds.select("key", F.col("seq").alias("last")), "key", "left").where(
                "last is null or seq > last").drop("last")
        moves = moves.unionByName(seeds.select("key", "value", F.lit(FIRST).alias("seq"), F.lit(0).alias("offset")))
    if rule.once and known is not None:
        caps = caps.join(known.select(F.col("room").alias("key"), F.col("cap_seq").alias("last")), "key", "left").where(
            "last is null or seq > last").drop("last")
    parsed = caps.select(F.col("key").alias("room"), F.col("value").alias("capacity"), "seq", "offset").withColumn(
        "cap", parse_int("capacity", "bigint"))
    valid = F.col("capacity").isNull() | F.col("cap").isNotNull()
    write_version(parsed.where(~valid).select("seq", "offset", "room", "capacity"), f"{out_dir}/quarantine", version)
    moves = moves.select(F.lit(MOVES).alias("side"), F.col("key").alias("student"), F.col("value").alias("room"),
                         "seq", "offset")
    deltas = rooms.regroup_deltas(moves, skip_unchanged, bucket_width, TIES).where(F.col("seq") > FIRST)
    columns = ["room", "seq", *TIES, "phase", "delta", "is_cap", "cap"]
    updates = deltas.withColumns({"is_cap": F.lit(False), "cap": F.lit(None).cast("bigint")}).select(columns).unionByName(
        parsed.where(valid).withColumns({"side": F.lit(CAPACITIES), "phase": F.lit(rooms.PHASE_CAPACITY),
                                         "delta": F.lit(None).cast("int"), "is_cap": F.lit(True)}).select(columns))
    updates = updates.persist()
    if known is not None:
        # What is known of a room enters as one leading update.
        seeds = known.join(updates.select("room").distinct(), "room", "left_semi").select(
            "room", F.lit(FIRST).alias("seq"), F.lit(0).alias("side"), F.lit(0).cast("long").alias("offset"),
            F.lit(0).alias("phase"), F.col("occupancy").cast("int").alias("delta"), F.lit(True).alias("is_cap"),
            F.col("capacity").alias("cap"))
        states = updates.unionByName(seeds)
    else:
        states = updates
    states = rooms.room_states(states, bucket_width, TIES).persist()
    alerts = rooms.threshold_alerts(states.where(F.col("seq") > FIRST), TIES)
    write_version(alerts.select(F.col("room").alias("key"), F.col("alert").alias("value"), "seq", "offset", "phase"),
                  f"{out_dir}/alerts", version)
    last = states.groupBy("room").agg(
        F.max(F.struct("seq", *TIES, "phase", "occupancy", "capacity")).alias("l"),
        F.max(F.when(F.col("phase") == rooms.PHASE_CAPACITY, F.col("seq"))).alias("cap_seq"))
    if known is not None:
        last = last.join(known.select("room", F.col("cap_seq").alias("older")), "room", "left").withColumn(
            "cap_seq", F.greatest("cap_seq", "older"))
    write_changes(last.select("room", "l.occupancy", "l.capacity", "cap_seq"), f"{out_dir}/state/rooms", version, ["room"])
    latest = moves.where(F.col("seq") > FIRST).groupBy(F.col("student").alias("key")).agg(
        F.max(F.struct("seq", "offset", "room")).alias("l"))
    write_changes(latest.select("key", F.col("l.room").alias("value"), "l.seq"), f"{out_dir}/state/students", version, ["key"])
    states.unpersist()
    updates.unpersist()


def publish_alerts(rows: DataFrame, out_dir: str, rule: Merging, trigger: dict | None = None,
                   skip_unchanged: bool = False, bucket_width: int | None = None) -> DataFrame:
    """Append the alerts of a stream of ``topic_rows`` to the sink ``<out_dir>/alerts`` and return what it holds.

    Each alert is a record with the room as ``key`` and the alert as ``value``, and the
    ``seq``, ``offset`` and ``phase`` of the update that raised it. Run it again with the same
    ``out_dir`` to go on where it stopped.
    """
    spark = rows.sparkSession

    def settle(batch: DataFrame | None, version: int) -> None:
        """``batch`` is None once the input has ended."""
        waiting = read_version(spark, f"{out_dir}/state/waiting", before=version)
        passed = None
        if batch is not None:
            passed = passed_by_both(spark, out_dir, batch, version, rule)
            waiting = batch if waiting is None else waiting.unionByName(batch)
        if waiting is None or batch is None and waiting.isEmpty():
            return
        ripe = F.lit(True) if passed is None else F.col("seq") <= passed
        apply_rows(spark, out_dir, waiting.where(ripe), version, rule, skip_unchanged, bucket_width)
        write_version(waiting.where(~ripe), f"{out_dir}/state/waiting", version)

    # A stream's batches have even numbers, so that what is left at its end fits in between.
    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        settle(batch, 2 * batch_id)
        batch.unpersist()

    run_stream(rows.writeStream.foreachBatch(step), f"{out_dir}/checkpoint", trigger)
    versions = committed_versions(spark, f"{out_dir}/state/waiting")
    if trigger is None and versions:
        settle(None, versions[-1] // 2 * 2 + 1)
    if not committed_versions(spark, f"{out_dir}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").drop("v")


def alert_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current alert of each room, kept from the records that ``publish_alerts`` has published.

    A stream of its own reads the sink, so the table can be kept anywhere. Records that a
    restart writes again change nothing, as a later update always wins.
    """
    records = spark.readStream.schema(ALERTS).parquet(f"{out_dir}/alerts").drop("v")

    def step(batch: DataFrame, batch_id: int) -> None:
        known = current_rows(spark, f"{out_dir}/table/rooms", ["key"], before=batch_id)
        if known is not None:
            batch = batch.unionByName(known.join(batch.select("key").distinct(), "key", "left_semi"))
        last = batch.groupBy("key").agg(F.max(F.struct("seq", "offset", "phase", "value")).alias("l"))
        write_changes(last.select("key", "l.*"), f"{out_dir}/table/rooms", batch_id, ["key"])

    run_stream(records.writeStream.foreachBatch(step), f"{out_dir}/table/checkpoint")
    table = current_rows(spark, f"{out_dir}/table/rooms", ["key"])
    return table if table is not None else spark.createDataFrame([], ALERTS)
