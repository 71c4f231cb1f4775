"""Operation histories of a key-value client: pairing, statistics and audits.

The client logs one line per invocation and one per response. Each client
thread has one outstanding operation, so an invocation is answered by the
next event of its thread when that event is a response with the same
operation and key. Finding the next event is a bucketed scan in descending
time (``kestrel.operators.scan``), so a busy thread is scanned in parallel
slices of time.

The audit follows Gibbons and Korach, "Testing Shared Memories" (SIAM J.
Computing, 1997) and Golab, Li and Shah, "Analyzing Consistency Properties
for Fun and Profit" (PODC 2011): a read of a value nobody wrote is junk;
each write forms a group with the reads of its value, and two groups on a
key conflict when each one's earliest response precedes the other's latest
invocation. Conflicts are counted by running sums over time, so no key ever
enumerates its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import Prefix, keyed_prefix, seq_bucket, time_bucket

OP_COLUMNS = ["op_id", "client", "thread_id", "op", "key", "value", "invoked_at", "responded_at"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """Log lines once each: rows equal in ``event_id`` are identical copies."""
    return events.distinct()


def _with_next_event(events: DataFrame, bucket_seconds: int) -> DataFrame:
    # Copies are identical rows, so they are dropped inside the scan's shuffle.
    e = events.select("event_id", "client", "thread_id", "ts", "kind", "op", "key", "value")
    nxt = F.struct("ts", "event_id", "kind", "op", "key", "value")
    return keyed_prefix(
        e, ["client", "thread_id"], [F.col("ts").desc(), F.col("event_id").desc()],
        -time_bucket("ts", bucket_seconds),
        [Prefix("next", "min", nxt, include_current=False)], dedupe=True)


def pair_operations(events: DataFrame, bucket_seconds: int = 60) -> tuple[DataFrame, DataFrame]:
    """Pair invocations with responses.

    Returns ``(operations, orphans)``: one operation per invocation with
    ``OP_COLUMNS`` (``responded_at`` null when unanswered; ``value`` the
    written value of a put, the returned value of an answered get), and the
    response lines that answer no invocation, for quarantine.
    """
    full = _paired(events, bucket_seconds)
    return full.select(*OP_COLUMNS), orphan_responses(events, full)


def _paired(events: DataFrame, bucket_seconds: int) -> DataFrame:
    scanned = _with_next_event(events, bucket_seconds)
    inv = scanned.where(F.col("kind") == "invoke")
    answered = ((F.col("next.kind") == "respond") & (F.col("next.op") == F.col("op"))
                & (F.col("next.key") == F.col("key")))
    answered = F.coalesce(answered, F.lit(False))
    ops = inv.select(
        F.col("event_id").alias("op_id"), "client", "thread_id", "op", "key",
        F.when(F.col("op") == "put", F.col("value"))
        .when(answered, F.col("next.value")).alias("value"),
        F.col("ts").alias("invoked_at"),
        F.when(answered, F.col("next.ts")).alias("responded_at"),
        F.when(answered, F.col("next.event_id")).alias("response_id"))
    return ops


def orphan_responses(events: DataFrame, ops: DataFrame) -> DataFrame:
    """Response lines that answer no invocation (``ops`` must keep ``response_id``)."""
    matched = ops.where(F.col("response_id").isNotNull()).select(F.col("response_id").alias("event_id"))
    return (dedupe_events(events.where(F.col("kind") == "respond")
                          .select("event_id", "client", "thread_id", "ts", "kind", "op", "key", "value"))
            .join(matched, "event_id", "left_anti"))


def pair_operations_with_responses(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The operations of ``pair_operations`` plus ``response_id``, the answer's event id."""
    return _paired(events, bucket_seconds).select(*OP_COLUMNS, "response_id")


def latency_us(ops: DataFrame) -> "F.Column":
    return (F.unix_micros("responded_at") - F.unix_micros("invoked_at")).cast("bigint")


def operation_stats(ops: DataFrame) -> DataFrame:
    """One row: ``n_ops, ops_per_s, avg_latency_ms`` over answered operations."""
    done = ops.where(F.col("responded_at").isNotNull())
    agg = done.agg(F.count(F.lit(1)).alias("n_ops"),
                   F.min("invoked_at").alias("t0"), F.max("responded_at").alias("t1"),
                   F.avg(latency_us(done) / F.lit(1000.0)).alias("lat"))
    span = (F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(1_000_000.0)
    return agg.select(
        "n_ops",
        F.when(span > 0, F.floor(F.col("n_ops") / span)).cast("bigint").alias("ops_per_s"),
        F.round("lat", 2).alias("avg_latency_ms"))


def unanswered(ops: DataFrame) -> DataFrame:
    return (ops.where(F.col("responded_at").isNull())
            .select("op_id", "client", "thread_id", "op", "key", "invoked_at"))


def latency_percentiles(ops: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per operation type: ``op, n_ops, p50_us, p95_us, p99_us`` (rank error 1/accuracy)."""
    done = ops.where(F.col("responded_at").isNotNull()).withColumn("lat", latency_us(ops))
    q = F.percentile_approx("lat", [0.5, 0.95, 0.99], accuracy)
    return done.groupBy("op").agg(F.count(F.lit(1)).alias("n_ops"), q.alias("q")).select(
        "op", "n_ops", *[F.col("q")[i].cast("double").alias(n)
                         for i, n in enumerate(["p50_us", "p95_us", "p99_us"])])


def throughput_per_second(ops: DataFrame) -> DataFrame:
    """Answered operations per second of response time and op: ``second, op, n_ops, mean_latency_us``."""
    done = ops.where(F.col("responded_at").isNotNull())
    return (done.groupBy(F.date_trunc("second", "responded_at").alias("second"), "op")
            .agg(F.count(F.lit(1)).alias("n_ops"),
                 F.avg(latency_us(done).cast("double")).alias("mean_latency_us")))


def per_thread_stats(ops: DataFrame) -> DataFrame:
    done = F.col("responded_at").isNotNull()
    return ops.groupBy("client", "thread_id").agg(
        F.count(F.when(done, 1)).alias("n_answered"),
        F.count(F.when(~done, 1)).alias("n_unanswered"),
        F.avg(F.when(done, latency_us(ops) / F.lit(1000.0))).alias("avg_latency_ms"))


def key_concurrency(ops: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per key: ``key, n_ops, max_in_flight, first_peak_at``.

    ``max_in_flight`` is the largest number of operations on the key that
    were invoked and not yet answered at one instant (an unanswered
    operation stays in flight to the end), and ``first_peak_at`` the first
    invocation that reached it. A sweep over +1 at each invocation and -1 at
    each response, as a bucketed prefix sum, so a hot key is swept by many
    tasks. At equal times responses count before invocations.
    """
    starts = ops.select("key", F.col("invoked_at").alias("t"), F.lit(1).alias("kind"),
                        F.col("op_id").alias("id"), F.lit(1).alias("d"))
    ends = ops.where(F.col("responded_at").isNotNull()).select(
        "key", F.col("responded_at").alias("t"), F.lit(0).alias("kind"), F.col("op_id").alias("id"),
        F.lit(-1).alias("d"))
    swept = keyed_prefix(starts.unionByName(ends), ["key"],
                         [F.col("t"), F.col("kind"), F.col("id")], time_bucket("t", bucket_seconds),
                         [Prefix("in_flight", "sum", F.col("d").cast("bigint"))])
    best = swept.where(F.col("kind") == 1).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_ops"),
        F.max(F.struct(F.col("in_flight"), (-F.unix_micros("t")).alias("nt"))).alias("b"))
    return best.select("key", "n_ops", F.col("b.in_flight").alias("max_in_flight"),
                       F.timestamp_micros(-F.col("b.nt")).alias("first_peak_at"))


def _puts(ops: DataFrame) -> DataFrame:
    return ops.where(F.col("op") == "put")


def _answered_gets(ops: DataFrame) -> DataFrame:
    return ops.where((F.col("op") == "get") & F.col("responded_at").isNotNull())


def junk_reads(ops: DataFrame) -> DataFrame:
    """Answered gets returning a value never written to their key: ``op_id, key, value``."""
    written = _puts(ops).select("key", "value").distinct()
    gets = _answered_gets(ops).where(~F.col("value").eqNullSafe(""))  # null was never written
    return gets.join(written, ["key", "value"], "left_anti").select("op_id", "key", "value")


def stale_reads(ops: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Gets returning a value overwritten by a write completed before they began.

    For each write w, the earliest response among writes invoked after w
    responded is a suffix minimum over the key's writes in descending time.
    """
    puts = _puts(ops)
    # Probe rows at w's response time; data rows at each write's invocation.
    probes = puts.where(F.col("responded_at").isNotNull()).select(
        "key", "op_id", F.col("responded_at").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("timestamp").alias("r"))
    data = puts.where(F.col("responded_at").isNotNull()).select(
        "key", "op_id", F.col("invoked_at").alias("t"), F.lit(1).alias("kind"),
        F.col("responded_at").alias("r"))
    scanned = keyed_prefix(
        probes.unionByName(data), ["key"],
        [F.col("t").desc(), F.col("kind").asc(), F.col("op_id").asc()],
        -time_bucket("t", bucket_seconds),
        [Prefix("first_later", "min", F.col("r"), include_current=False)])
    overwritten = (scanned.where(F.col("kind") == 0)
                   .select(F.col("op_id").alias("w_id"), "first_later"))
    w = puts.select("key", "value", F.col("op_id").alias("w_id")).join(overwritten, "w_id")
    gets = _answered_gets(ops)
    by_value = (gets.where(F.col("value") != "").join(w, ["key", "value"])
                .where(F.col("first_later") < F.col("invoked_at"))
                .select("op_id", "key"))
    first_done = (puts.where(F.col("responded_at").isNotNull())
                  .groupBy("key").agg(F.min("responded_at").alias("first_done")))
    initial = (gets.where(F.col("value") == "").join(first_done, "key")
               .where(F.col("first_done") < F.col("invoked_at")).select("op_id", "key"))
    return by_value.unionByName(initial).distinct()


def audit_history(ops: DataFrame, bucket_seconds: int = 60, short_ms: int = 50) -> DataFrame:
    """Per key: ``key, n_ops, n_junk_reads, n_violations``.

    Unanswered gets are dropped; an unanswered put responds at +infinity;
    every key starts with '' written at -infinity. Each put forms a group with
    the reads of its value. A violation is a read that responds before its
    write is invoked, or an unordered pair of groups with ``a.f < b.s`` and
    ``b.f < a.s``. ``bucket_seconds`` and ``short_ms`` only affect speed.
    """
    n_ops = ops.groupBy("key").agg(F.count(F.lit(1)).alias("n_ops"))
    puts = _puts(ops).select("key", "value", "op_id", F.unix_micros("invoked_at").alias("inv"),
                             F.unix_micros("responded_at").alias("resp"))
    gets = _answered_gets(ops).select("key", "value", F.unix_micros("invoked_at").alias("inv"),
                                      F.unix_micros("responded_at").alias("resp"))
    written = puts.select("key", "value").distinct()
    junk = (gets.where(~F.col("value").eqNullSafe(""))
            .join(written, ["key", "value"], "left_anti")
            .groupBy("key").agg(F.count(F.lit(1)).alias("n_junk_reads")))
    reads = gets.groupBy("key", "value").agg(F.min("resp").alias("first_resp"), F.max("inv").alias("last_inv"))
    groups = puts.join(reads, ["key", "value"], "left").select(
        "key", "value", "op_id", "inv", "first_resp",
        F.least("resp", "first_resp").alias("f"),  # null only when unanswered with no reads
        F.greatest("inv", "last_inv").alias("s"))
    # Few puts have any read that ends before they begin, and only those meet the reads again.
    early = (groups.where(F.col("first_resp") < F.col("inv")).select("key", "value", F.col("inv").alias("put_inv"))
             .join(gets, ["key", "value"]).where(F.col("resp") < F.col("put_inv"))
             .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    # The initial '' group has f = -infinity, so it conflicts with every group whose f is below its s.
    init = gets.where(F.col("value") == "").groupBy("key").agg(F.max("inv").alias("s0"))
    with_init = (groups.join(init, "key").where(F.col("f") < F.col("s0"))
                 .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    found = early.unionByName(with_init).unionByName(
        conflicts(groups.where(F.col("f").isNotNull()), bucket_seconds, short_ms))
    violations = found.groupBy("key").agg(F.sum("n").alias("n_violations"))
    out = n_ops.join(junk, "key", "left").join(violations, "key", "left")
    return out.select("key", "n_ops", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ("n_junk_reads", "n_violations")))


def audit_windows(ops: DataFrame, length: str = "10 minutes", every: str = "5 minutes") -> DataFrame:
    """The audit of each time window by itself, so that a long audit can forget old operations.

    ``window_start, key, n_ops, n_unmatched_reads, n_violations``. A window holds
    the operations invoked in it. An unmatched read returns a value that no put
    of the window wrote: it is junk, or was written earlier.
    """
    placed = ops.withColumn("window", F.window("invoked_at", length, every)).withColumn(
        "key", F.struct(F.col("window.start").alias("window_start"), "key")).drop("window")
    return audit_history(placed).select("key.window_start", "key.key", "n_ops",
                                        F.col("n_junk_reads").alias("n_unmatched_reads"), "n_violations")


def conflicts(groups: DataFrame, bucket_seconds: int, short_ms: int) -> DataFrame:
    """``key, n``: parts whose sum is the number of pairs with ``a.f < b.s`` and ``b.f < a.s``.

    A group with ``f < s`` is long: it was still read after its first response.
    Two long groups conflict if their times overlap; a long and a short one if
    the long one encloses the short one, and two short ones never do. One scan in
    order of time counts, at each group, the long ones that began or ended before
    it. That subtracts the long groups that lie within a short one as if they had
    ended before it, so these are counted again, by a join over slices of time
    about as wide as a short group.
    """
    is_long = F.col("f") < F.col("s")
    asks_began, ended, began, asks_ended = range(4)  # the order at equal times
    mark = lambda t, kind: F.struct(F.col(t).alias("t"), F.lit(kind).alias("kind"))
    marks = groups.select("key", "op_id", F.explode(
        F.when(is_long, F.array(mark("f", began), mark("s", ended)))
        .otherwise(F.array(mark("s", asks_began), mark("f", asks_ended)))).alias("m")).select("key", "op_id", "m.*")
    count = lambda kind: (F.col("kind") == kind).cast("bigint")
    scanned = keyed_prefix(
        marks, ["key"], [F.col("t"), F.col("kind"), F.col("op_id")], seq_bucket("t", bucket_seconds * 1_000_000),
        [Prefix("n_began", "sum", count(began), include_current=False),
         Prefix("n_ended", "sum", count(ended), include_current=False)])
    n_began, n_ended = F.coalesce("n_began", F.lit(0)), F.coalesce("n_ended", F.lit(0))
    counted = scanned.groupBy("key").agg(F.sum(
        F.when(F.col("kind") == began, n_began - n_ended).when(F.col("kind") == asks_began, n_began)
        .when(F.col("kind") == asks_ended, -n_ended).otherwise(0)).alias("n"))
    piece = lambda t: seq_bucket(t, short_ms * 1000)
    within = (groups.where(~is_long).select("key", F.col("s").alias("low"), F.col("f").alias("high"),
                                            F.explode(F.sequence(piece("s"), piece("f"))).alias("piece"))
              .join(groups.where(is_long).select("key", "f", "s", piece("f").alias("piece")), ["key", "piece"])
              .where((F.col("low") <= F.col("f")) & (F.col("s") <= F.col("high")))
              .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    return counted.unionByName(within)
