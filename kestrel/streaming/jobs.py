"""Streaming jobs. Each runs until the available input is processed (or with
the trigger given) and returns the current result table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from kestrel.functions.text import split_tokens
from kestrel.operators import changelog, graph, history, ratings
from kestrel.session import materialize, remove_own_folder, shuffles_for
from kestrel.sources.streams import changelog_records
from kestrel.streaming import alerts
from kestrel.streaming.versions import (committed_versions, current_rows, latest_rows, read_version, run_stream,
                                        write_changes, write_log, write_version)


def _log_or_empty(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    if not committed_versions(spark, root):
        return spark.createDataFrame([], schema)
    return latest_rows(spark, root, keys)


# ---------------------------------------------------------------- ratings

TOKEN_SCHEMA = T.StructType([T.StructField("token", T.StringType()), T.StructField("n", T.LongType())])


def token_counts_stream(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running token counts of a stream of lines (``line`` column).

    The counts live in Spark's checkpointed state store; each batch writes the
    tokens it changed, with their new totals, to the result log.
    """
    spark = lines.sparkSession
    counts = (lines.select(F.explode(split_tokens("line")).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_log(batch, f"{out_dir}/result", batch_id)

    run_stream(counts.writeStream.outputMode("update").foreachBatch(publish),
         f"{out_dir}/checkpoint", trigger)
    return _log_or_empty(spark, f"{out_dir}/result", ["token"], TOKEN_SCHEMA)


TOP_SCHEMA = T.StructType([T.StructField("title", T.StringType()),
                           T.StructField("max_rating", T.IntegerType()),
                           T.StructField("users", T.ArrayType(T.IntegerType()))])
TOP_STATE = T.StructType([T.StructField("max_rating", T.IntegerType()),
                          T.StructField("users", T.ArrayType(T.IntegerType()))])


def _merge_top(key, frames, state):
    best, users = (None, [])
    if state.exists:
        best, users = state.get
        users = list(users)
    for pdf in frames:
        for m, us in zip(pdf["max_rating"], pdf["users"]):
            m = int(m)
            if best is None or m > best:
                best, users = m, [int(u) for u in us]
            elif m == best:
                users.extend(int(u) for u in us)
    users.sort()
    state.update((best, users))
    yield pd.DataFrame({"title": [key[0]], "max_rating": [best], "users": [users]})


def top_raters_stream(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Top raters per title kept current over a stream of rating lines.

    Each line is reduced to its own maximum and users first; the keyed state
    per title holds only the current maximum and the users at it.
    """
    spark = lines.sparkSession
    per_line = ratings.top_raters_per_row(ratings.parse_rating_lines(lines))
    merged = per_line.select("title", "max_rating", "users").groupBy("title").applyInPandasWithState(
        _merge_top, TOP_SCHEMA, TOP_STATE, "update", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_log(batch, f"{out_dir}/result", batch_id)

    run_stream(merged.writeStream.outputMode("update").foreachBatch(publish),
         f"{out_dir}/checkpoint", trigger)
    return _log_or_empty(spark, f"{out_dir}/result", ["title"], TOP_SCHEMA)


# ---------------------------------------------------------------- graph

LABEL_SCHEMA = T.StructType([T.StructField("vertex", T.LongType()),
                             T.StructField("component", T.LongType())])


def edge_components_stream(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Connected components kept current over a stream of edge-list lines.

    A vertex is labelled once, when it first comes. Later, components only
    merge, and a batch logs which ones did: it writes its new vertices and the
    components it merged, but no label of the vertices in them. A vertex's component is its first
    label, or what that was merged into. Invalid lines go to a quarantine folder per batch.
    """
    spark = lines.sparkSession
    labels_dir, merges_dir = f"{out_dir}/labels", f"{out_dir}/merges"

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = graph.parse_edge_lines(batch).persist()
        graph.invalid_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/v={batch_id}")
        edges = graph.distinct_pairs(graph.valid_edges(parsed))
        labels = current_rows(spark, labels_dir, ["vertex"], before=batch_id)
        merges = current_rows(spark, merges_dir, ["merged"], before=batch_id)
        ends = edges.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
        if labels is None:
            known = ends.withColumns({"is_new": F.lit(True), "at": F.col("vertex")})
        else:
            known = _labelled(ends.join(labels, "vertex", "left"), merges).select(
                "vertex", F.col("component").isNull().alias("is_new"), F.coalesce("component", "vertex").alias("at"))
        known = known.persist()
        end = lambda name: known.select(F.col("vertex").alias(name), F.col("at").alias(f"{name}_at"))
        between = edges.join(end("u"), "u").join(end("v"), "v").select(
            F.col("u_at").alias("src"), F.col("v_at").alias("dst")).distinct()
        joined = graph.connected_components(between).persist()
        new = known.where("is_new").join(joined, "vertex").select("vertex", "component")
        write_changes(new, labels_dir, batch_id, ["vertex"])
        moved = (joined.where(F.col("vertex") != F.col("component"))
                 .join(known.where("is_new").select("vertex"), "vertex", "left_anti")
                 .select(F.col("vertex").alias("merged"), F.col("component").alias("into")))
        if merges is not None:  # what was merged into one of these before goes along
            before = merges.select(F.col("merged").alias("first"), F.col("into").alias("merged"))
            moved = moved.unionByName(before.join(moved, "merged").select(F.col("first").alias("merged"), "into"))
        write_changes(moved, merges_dir, batch_id, ["merged"])
        for table in (parsed, known, joined):
            table.unpersist()

    def sized(batch: DataFrame, batch_id: int) -> None:
        with shuffles_for(batch.sparkSession, 2 * batch.count()):  # both ends of each edge
            step(batch, batch_id)

    run_stream(lines.writeStream.foreachBatch(sized), f"{out_dir}/checkpoint", trigger)
    labels = current_rows(spark, labels_dir, ["vertex"])
    if labels is None:
        return spark.createDataFrame([], LABEL_SCHEMA)
    return _labelled(labels, current_rows(spark, merges_dir, ["merged"]))


def _labelled(labels: DataFrame, merges: DataFrame | None) -> DataFrame:
    if merges is None:
        return labels
    return labels.join(merges, F.col("component") == F.col("merged"), "left").select(
        "vertex", F.coalesce("into", "component").alias("component"))


# ---------------------------------------------------------------- key-value

def kv_changes_stream(snapshot: DataFrame, changes: DataFrame, out_dir: str,
                      trigger: dict | None = None) -> DataFrame:
    """Upsert a stream of replicated changes into a snapshot, one version per batch.

    Versions keep the winning change's arrival time, so merging batch by
    batch gives the same table as merging all changes at once, and a
    replayed batch rewrites its own version identically.
    """
    spark = changes.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        prev = read_version(spark, f"{out_dir}/snapshots", before=batch_id)
        base = snapshot if prev is None else prev
        merged = changelog.apply_changes(base, batch, keep_arrival=True)
        write_version(merged, f"{out_dir}/snapshots", batch_id)

    run_stream(changes.writeStream.foreachBatch(step), f"{out_dir}/checkpoint", trigger)
    latest = read_version(spark, f"{out_dir}/snapshots")
    if latest is None:
        return snapshot.select("key", "value", "epoch", "seq")
    return latest.select("key", "value", "epoch", "seq")


# ---------------------------------------------------------------- rooms

OCC_SCHEMA = T.StructType([T.StructField("room", T.StringType()),
                           T.StructField("occupancy", T.LongType())])


CURRENT_SCHEMA = T.StructType([T.StructField("student", T.StringType()), T.StructField("room", T.StringType()),
                               T.StructField("seq", T.LongType())])


def current_rooms_stream(moves: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Each student's current room, kept current over a stream of moves in any order.

    The latest move of each student lives in Spark's checkpointed state store,
    deletes too, so that an older move that arrives after a delete changes
    nothing. Each batch writes the students it changed to the result log.
    """
    latest = (moves.where(F.col("student").isNotNull()).groupBy("student")
              .agg(F.max(F.struct("seq", "room")).alias("last")).select("student", "last.room", "last.seq"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_log(batch, f"{out_dir}/result", batch_id)

    run_stream(latest.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/checkpoint", trigger)
    rows = _log_or_empty(moves.sparkSession, f"{out_dir}/result", ["student"], CURRENT_SCHEMA)
    return rows.where(F.col("room").isNotNull()).select("student", "room", "seq")


def room_occupancy_stream(moves: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Room occupancy kept current, with retractions, over a stream of student moves.

    The latest move of each student is kept in a table that grows by the changes of each
    batch. A batch takes the students it moves out of their old rooms and into their new
    ones. Moves may arrive in any order across batches: a late one counts its room as
    entered. A student's moves are reduced before they are shuffled, so one who moves
    all the time is no more work than others.
    """
    spark = moves.sparkSession
    students = f"{out_dir}/students"

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("student").isNotNull()).select("student", "seq", "room")
        latest = (batch.groupBy("student").agg(F.max(F.struct("seq", "room")).alias("last"))
                  .select("student", "last.seq", "last.room"))
        known = current_rows(spark, students, ["student"], before=batch_id)
        if known is None:
            moved = latest.withColumn("old_room", F.lit(None).cast("string"))
        else:
            known = known.select("student", F.col("seq").alias("old_seq"), F.col("room").alias("old_room"))
            moved = latest.join(known, "student", "left").where(
                F.col("old_seq").isNull() | (F.col("seq") > F.col("old_seq")))
        moved = moved.persist()
        write_changes(moved.select("student", "seq", "room"), students, batch_id, ["student"])
        change = lambda rows, room, by: rows.select(F.col(room).alias("room"), F.lit(by).cast("long").alias("occupancy"))
        rows = (change(moved, "room", 1).unionByName(change(moved, "old_room", -1))
                .unionByName(change(batch, "room", 0)).where(F.col("room").isNotNull()))
        prev = read_version(spark, f"{out_dir}/occupancy", before=batch_id)
        rows = rows if prev is None else rows.unionByName(prev)
        write_version(rows.groupBy("room").agg(F.sum("occupancy").alias("occupancy")),
                      f"{out_dir}/occupancy", batch_id)
        moved.unpersist()

    run_stream(moves.writeStream.foreachBatch(step), f"{out_dir}/checkpoint", trigger)
    return read_version(spark, f"{out_dir}/occupancy") or spark.createDataFrame([], OCC_SCHEMA)


def room_alerts_stream(moves: DataFrame, capacities: DataFrame, out_dir: str,
                       trigger: dict | None = None, skip_unchanged: bool = False,
                       bucket_width: int | None = None, idle_seconds: float = 60.0) -> DataFrame:
    """Over-capacity alerts from two topics that share one ``seq`` scale: ``room, seq, phase, alert``.

    Each topic must arrive in seq order; rows at or below the last applied
    seq of their key are repeats and are dropped. One topic may run ahead of the other.
    """
    as_records = lambda rows, key, value: rows.select(
        F.col(key).alias("key"), F.col(value).alias("value"), "seq", F.lit(0).cast("long").alias("offset"))
    rows = alerts.topic_rows(as_records(moves, "student", "room"), as_records(capacities, "room", "capacity"))
    published = alerts.publish_alerts(rows, out_dir, alerts.Merging(idle_seconds=idle_seconds, once=True), trigger,
                                      skip_unchanged, bucket_width)
    return published.select(F.col("key").alias("room"), "seq", "phase", F.col("value").alias("alert"))


def capacity_monitor(moves: DataFrame, capacities: DataFrame, out_dir: str, trigger: dict | None = None,
                     skip_unchanged: bool = False, lateness_seconds: int = 120,
                     idle_seconds: float = 60.0) -> DataFrame:
    """Over-capacity alerts from two topics of Kafka records: ``room, timestamp, offset, phase, alert``.

    A move has the student as its key and the room as its value; a capacity
    record has the room and its capacity. A null value is a delete. Records are applied by
    their timestamp, which may lie up to ``lateness_seconds`` behind others of the topic.
    """
    rule = alerts.Merging(lateness=lateness_seconds * 1_000_000, idle_seconds=idle_seconds)
    rows = alerts.topic_rows(changelog_records(moves), changelog_records(capacities))
    published = alerts.publish_alerts(rows, out_dir, rule, trigger, skip_unchanged)
    return published.select(F.col("key").alias("room"), F.timestamp_micros("seq").alias("timestamp"), "offset",
                            "phase", F.col("value").alias("alert"))


ENTRY_SCHEMA = T.StructType([T.StructField("room", T.StringType()),
                             T.StructField("window_start", T.TimestampType()),
                             T.StructField("window_end", T.TimestampType()),
                             T.StructField("n_entries", T.LongType())])


def hourly_entries_stream(moves: DataFrame, out_dir: str, lateness: str = "2 hours",
                          trigger: dict | None = None) -> DataFrame:
    """Entries per room per hour of producer time, with a lateness bound.

    A watermark of ``lateness`` on ``sent_at`` bounds the state: a move sent
    earlier than the watermark when it arrives is dropped, and windows older
    than it are finalised. Repeated deliveries are dropped within the
    watermark.
    """
    spark = moves.sparkSession
    m = (moves.where(F.col("student").isNotNull() & F.col("room").isNotNull())
         .withWatermark("sent_at", lateness).dropDuplicatesWithinWatermark(["seq"]))
    counts = (m.groupBy("room", F.window("sent_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_entries"))
              .select("room", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "n_entries"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_log(batch, f"{out_dir}/result", batch_id)

    run_stream(counts.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/checkpoint", trigger)
    return _log_or_empty(spark, f"{out_dir}/result", ["room", "window_start"], ENTRY_SCHEMA)


# ---------------------------------------------------------------- history

AUDIT_SCHEMA = ("window_start timestamp, key string, n_ops long, n_unmatched_reads long, n_violations long")
EVENT_COLUMNS = ["event_id", "client", "thread_id", "ts", "kind", "op", "key", "value"]


def history_audit_stream(events: DataFrame, out_dir: str, trigger: dict | None = None, length_minutes: int = 10,
                         every_minutes: int = 5, lateness_seconds: int = 60) -> DataFrame:
    """Linearizability audit of a client log that goes on for ever, as ``history.audit_windows``.

    A window is audited once it closes: when the log is ``lateness_seconds`` past its end. By then
    late lines have come and its operations were answered or count as unanswered. Only lines that
    windows still open may need are kept, so a batch costs as much as its own lines and
    the open windows, however long the log is. Lines that come later than that are written to ``late``.

    When the input ends, open windows are audited with what is there. If the job is resumed,
    they are audited again as they close, and the newest audit of a window counts.
    """
    spark = events.sparkSession
    every, length = every_minutes * 60, length_minutes * 60
    seconds = lambda column: F.unix_micros(column) / F.lit(1_000_000)

    def audit(log: DataFrame, version: int, first: int | None, last: int | None) -> None:
        """Audit the windows that start from ``first`` to ``last``, in seconds; None: no bound."""
        ops = history.pair_operations(log)[0]
        if last is not None:
            ops = ops.where(seconds("invoked_at") < last + length)
        # The audit reads the operations many times, so they are paired once and written.
        lines = log.count()
        ops, path = materialize(ops, "window-ops", lines)
        found = history.audit_windows(ops, f"{length_minutes} minutes", f"{every_minutes} minutes")
        start = seconds("window_start")
        if first is not None:
            found = found.where(start >= first)
        with shuffles_for(found.sparkSession, lines * -(-length // every)):  # so many windows hold an operation
            write_version(found if last is None else found.where(start <= last), f"{out_dir}/audit", version)
        remove_own_folder(spark, path)

    def step(batch: DataFrame, batch_id: int) -> None:
        version = 2 * batch_id  # odd numbers are for what is left when the input ends
        state = read_version(spark, f"{out_dir}/state/next", before=version)
        kept = read_version(spark, f"{out_dir}/state/open", before=version)
        first = state.head().first if state else None
        batch = batch.select(EVENT_COLUMNS)
        if first is not None:
            batch = batch.persist()
            batch.where(seconds("ts") < first).write.mode("overwrite").parquet(f"{out_dir}/late/v={version}")
            batch = batch.where(seconds("ts") >= first)
        log = (batch if kept is None else kept.unionByName(batch)).persist()
        reached = log.agg(F.max(seconds("ts"))).head()[0]
        following = first
        if reached is not None:
            last = int(reached - lateness_seconds - length) // every * every  # start of the last window that closes
            if first is None or last >= first:
                audit(log, version, first, last)
                following = last + every
        write_version(log if following is None else log.where(seconds("ts") >= following), f"{out_dir}/state/open", version)
        write_version(spark.createDataFrame([(following,)], "first long"), f"{out_dir}/state/next", version)
        log.unpersist()

    run_stream(events.writeStream.foreachBatch(step), f"{out_dir}/checkpoint", trigger)
    done = committed_versions(spark, f"{out_dir}/state/next")
    if not done:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    if trigger is None:
        first = read_version(spark, f"{out_dir}/state/next").head().first
        audit(read_version(spark, f"{out_dir}/state/open"), done[-1] + 1, first, None)
    audits = spark.read.parquet(f"{out_dir}/audit")
    newest = audits.groupBy("window_start").agg(F.max("v").alias("v"))
    return audits.join(newest, ["window_start", "v"]).drop("v")
