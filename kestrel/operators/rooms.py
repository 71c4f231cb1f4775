"""Changelog tables and over-capacity alerts for rooms.

Two keyed changelogs share one ``seq`` scale: student moves (student ->
room, a null room deletes the student) and room capacities (room ->
capacity text, null deletes the capacity). Applied together in ``seq``
order, a move is two room updates: phase 0 takes the student out of its
previous room (-1) and phase 1 puts it into the new one (+1), even when the
two rooms are equal. A capacity record is a phase 2 update. Per room, the
updates are totally ordered by ``(seq, phase)``.

Occupancy after each update is a running sum of deltas; capacity is the
latest capacity record; the previous state is the same aggregates over the
strictly earlier updates. All four come from one bucketed prefix scan
(``kestrel.operators.scan``), so a hot room is scanned in parallel slices of
``seq`` instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import parse_int
from kestrel.operators.scan import Prefix, keyed_prefix, order_width, seq_bucket

PHASE_LEAVE, PHASE_ENTER, PHASE_CAPACITY = 0, 1, 2


def clean_moves(moves: DataFrame) -> DataFrame:
    """Moves once each (rows equal in ``seq`` are identical copies), null students dropped."""
    return (moves.select("seq", "student", "room").where(F.col("student").isNotNull())
            .distinct())


def parse_capacities(capacities: DataFrame) -> DataFrame:
    """Capacity records once each, with ``cap`` (bigint) and ``valid``.

    A null capacity is a valid delete. Text is valid when, trimmed, it is an
    optional sign and digits that fit in 64 bits. An invalid record must be
    skipped, never read as a delete.
    """
    caps = capacities.select("seq", "room", "capacity").distinct()
    cap = parse_int("capacity", "bigint")
    return caps.select("seq", "room", "capacity", cap.alias("cap"),
                       (F.col("capacity").isNull() | cap.isNotNull()).alias("valid"))


def invalid_capacities(capacities: DataFrame) -> DataFrame:
    """Quarantine: ``seq, room, capacity`` of records whose text is not an integer."""
    return parse_capacities(capacities).where(~F.col("valid")).select("seq", "room", "capacity")


def changelog_table(log: DataFrame, key: str = "key", value: str = "value",
                    seq: str = "seq") -> DataFrame:
    """Current value per key of a keyed upsert log; a null value deletes the key.

    The latest record per key is a ``max`` over ``struct(seq, value)``, which
    is pre-aggregated map-side; deleted keys give no row.
    """
    latest = log.groupBy(key).agg(F.max(F.struct(seq, value)).alias("_m"))
    return (latest.where(F.col(f"_m.{value}").isNotNull())
            .select(key, F.col(f"_m.{value}").alias(value), F.col(f"_m.{seq}").alias(seq)))


def current_rooms(moves: DataFrame) -> DataFrame:
    """Changelog table of students: ``student, room, seq`` of the latest move, deletes honoured."""
    latest = clean_moves(moves).groupBy("student").agg(F.max(F.struct("seq", "room")).alias("m"))
    return (latest.where(F.col("m.room").isNotNull())
            .select("student", F.col("m.room").alias("room"), F.col("m.seq").alias("seq")))


def current_capacities(capacities: DataFrame) -> DataFrame:
    """Changelog table of rooms: ``room, capacity, seq`` of the latest valid record."""
    valid = parse_capacities(capacities).where("valid")
    latest = valid.groupBy("room").agg(F.max(F.struct("seq", "cap")).alias("m"))
    return (latest.where(F.col("m.cap").isNotNull())
            .select("room", F.col("m.cap").alias("capacity"), F.col("m.seq").alias("seq")))


def _with_previous_room(moves: DataFrame, bucket_width: int | None, ties: tuple[str, ...] = ()) -> DataFrame:
    # Repeated deliveries are identical rows; the scan drops them in its own shuffle.
    bucket_width = bucket_width or order_width(moves, "seq")
    order = ["seq", *ties]
    m = moves.select(*order, "student", "room").where(F.col("student").isNotNull())
    scanned = keyed_prefix(
        m, ["student"], [F.col(c) for c in order], seq_bucket("seq", bucket_width),
        [Prefix("_prev", "max", F.struct(*order, "room"), include_current=False)], dedupe=True)
    return scanned.withColumn("prev_room", F.col("_prev.room")).drop("_prev")


def regroup_deltas(moves: DataFrame, skip_unchanged: bool = False,
                   bucket_width: int | None = None, ties: tuple[str, ...] = ()) -> DataFrame:
    """Re-key moves by room: ``room, seq, phase, delta``.

    ``ties`` are more columns to order by where ``seq`` is equal, and are kept.
    Each move gives a leave (-1) of the student's previous room, if any, and
    an entry (+1) into its new room, if not null. ``skip_unchanged`` drops
    both for a move into the room the student is already in.
    """
    m = _with_previous_room(moves, bucket_width, ties)
    if skip_unchanged:
        m = m.where(~F.coalesce(F.col("room") == F.col("prev_room"), F.lit(False)))
    both = F.array(
        F.struct(F.col("prev_room").alias("room"), F.lit(PHASE_LEAVE).alias("phase"),
                 F.lit(-1).alias("delta")),
        F.struct(F.col("room").alias("room"), F.lit(PHASE_ENTER).alias("phase"),
                 F.lit(1).alias("delta")))
    kept = F.filter(both, lambda u: u["room"].isNotNull())
    return (m.select("seq", *ties, F.explode(kept).alias("u"))
            .select(F.col("u.room").alias("room"), "seq", *ties, F.col("u.phase").alias("phase"),
                    F.col("u.delta").alias("delta")))


def group_occupancy(moves: DataFrame) -> DataFrame:
    """Students currently in each room ever entered: ``room, occupancy``."""
    m = clean_moves(moves)
    latest = m.groupBy("student").agg(F.max(F.struct("seq", "room")).alias("m"))
    counts = (latest.where(F.col("m.room").isNotNull())
              .groupBy(F.col("m.room").alias("room")).agg(F.count(F.lit(1)).alias("n")))
    rooms = m.where(F.col("room").isNotNull()).select("room").distinct()
    return (rooms.join(counts, "room", "left")
            .select("room", F.coalesce("n", F.lit(0)).cast("bigint").alias("occupancy")))


def room_updates(moves: DataFrame, capacities: DataFrame, skip_unchanged: bool = False,
                 bucket_width: int | None = None) -> DataFrame:
    """Every room update in order: ``room, seq, phase, delta, is_cap, cap``."""
    deltas = regroup_deltas(moves, skip_unchanged, bucket_width).select(
        "room", "seq", "phase", "delta", F.lit(False).alias("is_cap"),
        F.lit(None).cast("bigint").alias("cap"))
    caps = parse_capacities(capacities).where("valid").select(
        "room", "seq", F.lit(PHASE_CAPACITY).alias("phase"), F.lit(None).cast("int").alias("delta"),
        F.lit(True).alias("is_cap"), "cap")
    return deltas.unionByName(caps)


def join_latest(moves: DataFrame, capacities: DataFrame, skip_unchanged: bool = False,
                bucket_width: int | None = None) -> DataFrame:
    """Room state after every update, and just before it.

    Columns ``room, seq, phase, occupancy, capacity, overloaded,
    was_overloaded``. Occupancy is null until the room is first entered, and
    capacity null until set or after a delete.
    """
    bucket_width = bucket_width or order_width(moves, "seq")
    updates = room_updates(moves, capacities, skip_unchanged, bucket_width)
    return room_states(updates, bucket_width)


def room_states(updates: DataFrame, bucket_width: int | None = None, ties: tuple[str, ...] = ()) -> DataFrame:
    """Replay room updates (``room, seq, phase, delta, is_cap, cap``) per room.

    They are ordered by ``seq``, ``ties`` and ``phase``. One bucketed prefix scan gives the occupancy and capacity after each
    update and just before it.
    """
    bucket_width = bucket_width or order_width(updates, "seq")
    order = ["seq", *ties, "phase"]
    cap_rec = F.when(F.col("is_cap"), F.struct(*order, "cap"))
    state = keyed_prefix(
        updates, ["room"], [F.col(c) for c in order], seq_bucket("seq", bucket_width),
        [Prefix("occupancy", "sum", F.col("delta").cast("bigint")),
         Prefix("_cap", "max", cap_rec),
         Prefix("_prev_occ", "sum", F.col("delta").cast("bigint"), include_current=False),
         Prefix("_prev_cap", "max", cap_rec, include_current=False)])

    def over(occ, cap):
        return F.coalesce(occ.isNotNull() & cap.isNotNull() & (occ > cap), F.lit(False))

    extra = [c for c in updates.columns if c not in ("room", "seq", "phase", "delta", "is_cap", "cap")]
    return state.select(
        "room", "seq", "phase", "occupancy", F.col("_cap.cap").alias("capacity"),
        over(F.col("occupancy"), F.col("_cap.cap")).alias("overloaded"),
        over(F.col("_prev_occ"), F.col("_prev_cap.cap")).alias("was_overloaded"), *extra)


def threshold_alerts(states: DataFrame, ties: tuple[str, ...] = ()) -> DataFrame:
    """Alerts from room states: ``room, seq, phase, alert``.

    The occupancy as text after every update that leaves the room
    overloaded, and 'OK' after the first update that ends an overload.
    """
    alert = (F.when(F.col("overloaded"), F.col("occupancy").cast("string"))
             .when(F.col("was_overloaded"), F.lit("OK")))
    return (states.select("room", "seq", *ties, "phase", alert.alias("alert"))
            .where(F.col("alert").isNotNull()))


def capacity_alerts(moves: DataFrame, capacities: DataFrame, skip_unchanged: bool = False,
                    bucket_width: int | None = None) -> DataFrame:
    """The whole alert pipeline in batch."""
    return threshold_alerts(join_latest(moves, capacities, skip_unchanged, bucket_width))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Per room: ``n_overloaded`` alerts and ``n_ok`` recoveries."""
    ok = F.col("alert") == "OK"
    return alerts.groupBy("room").agg(
        F.count(F.when(~ok, 1)).alias("n_overloaded"), F.count(F.when(ok, 1)).alias("n_ok"))


def overload_episodes(states: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Maximal runs of overloaded updates per room.

    ``room, start_seq, start_phase, end_seq, peak_occupancy``: the run's
    first update, the first later update that ends it (null if none) and
    the highest occupancy within it. Runs are numbered by a running count of
    starts, then each run is one aggregate group.
    """
    bucket_width = bucket_width or order_width(states, "seq")
    start = F.col("overloaded") & ~F.col("was_overloaded")
    end = ~F.col("overloaded") & F.col("was_overloaded")
    numbered = keyed_prefix(
        states.withColumn("is_start", start).withColumn("is_end", end),
        ["room"], [F.col("seq"), F.col("phase")], seq_bucket("seq", bucket_width),
        [Prefix("episode", "sum", F.col("is_start").cast("bigint"))])
    runs = numbered.where(F.col("episode") > 0).groupBy("room", "episode").agg(
        F.min(F.when(F.col("is_start"), F.struct("seq", "phase"))).alias("s"),
        F.min(F.when(F.col("is_end"), F.col("seq"))).alias("end_seq"),
        F.max(F.when(F.col("overloaded"), F.col("occupancy"))).alias("peak_occupancy"))
    return runs.select("room", F.col("s.seq").alias("start_seq"),
                       F.col("s.phase").cast("int").alias("start_phase"), "end_seq",
                       "peak_occupancy")


def peak_occupancy(moves: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Highest occupancy of each room after any move, and the first seq reaching it."""
    bucket_width = bucket_width or order_width(moves, "seq")
    per_move = (regroup_deltas(moves, bucket_width=bucket_width)
                .groupBy("room", "seq").agg(F.sum("delta").cast("bigint").alias("d")))
    running = keyed_prefix(per_move, ["room"], [F.col("seq")], seq_bucket("seq", bucket_width),
                           [Prefix("occ", "sum", F.col("d"))])
    best = running.groupBy("room").agg(F.max(F.struct("occ", (-F.col("seq")).alias("ns"))).alias("b"))
    return best.select("room", F.col("b.occ").alias("peak_occupancy"),
                       (-F.col("b.ns")).alias("peak_seq"))


def stays(moves: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Each student's stays: ``student, room, enter_seq, leave_seq``.

    A stay starts at a move into a room other than the current one and ends
    at the next move to a different room or to null. The end is the next
    change of the student, found by a scan in descending ``seq``.
    """
    bucket_width = bucket_width or order_width(moves, "seq")
    m = _with_previous_room(moves, bucket_width)
    changes = m.where(~F.col("room").eqNullSafe(F.col("prev_room")))
    nxt = keyed_prefix(changes, ["student"], [F.col("seq").desc()],
                       -seq_bucket("seq", bucket_width),
                       [Prefix("leave_seq", "min", F.col("seq"), include_current=False)])
    return nxt.where(F.col("room").isNotNull()).select(
        "student", "room", F.col("seq").alias("enter_seq"), "leave_seq")


def late_moves(moves: DataFrame, max_lag_seconds: int = 60,
               bucket_width: int | None = None) -> DataFrame:
    """Moves sent more than ``max_lag_seconds`` before an earlier-arrived move.

    ``seq, student, sent_at, lag_seconds``, lag measured against the latest
    ``sent_at`` among moves with a smaller ``seq``: a prefix maximum over
    the whole topic, scanned in parallel by ``seq`` bucket.
    """
    bucket_width = bucket_width or order_width(moves, "seq")
    m = moves.select("seq", "student", "sent_at").distinct()
    scanned = keyed_prefix(m, [], [F.col("seq")], seq_bucket("seq", bucket_width),
                           [Prefix("m", "max", F.col("sent_at"), include_current=False)])
    lag = (F.unix_micros("m") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return (scanned.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > max_lag_seconds)
            .select("seq", "student", "sent_at", "lag_seconds"))


def hourly_entries(moves: DataFrame, hours: int = 1) -> DataFrame:
    """Entries per room per window of producer time: ``room, window_start, window_end, n_entries``."""
    m = clean_moves_with_time(moves).where(F.col("room").isNotNull())
    w = F.window("sent_at", f"{hours} hour")
    return (m.groupBy("room", w.alias("w")).agg(F.count(F.lit(1)).alias("n_entries"))
            .select("room", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n_entries"))


def clean_moves_with_time(moves: DataFrame) -> DataFrame:
    return (moves.select("seq", "student", "room", "sent_at").where(F.col("student").isNotNull())
            .distinct())


def hourly_use(moves: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Time spent in each room in each hour (UTC): ``room, hour, student_seconds, n_students``.

    ``moves`` has ``student, room, seq, offset``, with ``seq`` in microseconds. A student stays in a room
    until the student's next move, or until the last move of all. Stays are cut at full hours first
    and added up by student and hour, so a crowded room is spread over many tasks.
    """
    hour = 3_600_000_000
    moves = moves.where(F.col("student").isNotNull()).select("student", "room", "seq", "offset")
    last = moves.agg(F.max("seq").alias("last"))  # one row
    following = keyed_prefix(moves, ["student"], [F.col("seq").desc(), F.col("offset").desc()],
                             -seq_bucket("seq", bucket_seconds * 1_000_000),
                             [Prefix("next", "min", F.col("seq"), include_current=False)])
    stays = (following.where(F.col("room").isNotNull()).crossJoin(F.broadcast(last))
             .withColumn("until", F.coalesce("next", "last")).where(F.col("until") > F.col("seq")))
    hour_of = lambda micros: F.floor(micros / F.lit(hour)).cast("bigint")
    pieces = stays.select("student", "room", "seq", "until",
                          F.explode(F.sequence(hour_of(F.col("seq")), hour_of(F.col("until") - 1))).alias("h"))
    spent = F.least("until", (F.col("h") + 1) * hour) - F.greatest("seq", F.col("h") * hour)
    return (pieces.groupBy("room", "h", "student").agg(F.sum(spent).alias("micros"))
            .groupBy("room", "h").agg(F.sum("micros").alias("micros"), F.count(F.lit(1)).alias("n_students"))
            .select("room", F.timestamp_micros(F.col("h") * hour).alias("hour"),
                    (F.col("micros") / F.lit(1_000_000.0)).alias("student_seconds"), "n_students"))
