import datetime as dt

from kestrel.operators import history

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ts(x):
    return None if x is None else T0 + dt.timedelta(seconds=x)


def ops(spark, rows):
    return spark.createDataFrame(
        [(i, "c", 1, op, "k", v, ts(a), ts(b)) for i, (op, v, a, b) in enumerate(rows)],
        "op_id bigint, client string, thread_id bigint, op string, key string, value string, "
        "invoked_at timestamp, responded_at timestamp")


CASES = [
    ([("put", "x", 1, 2), ("get", "x", 3, 4)], 0, 0),
    ([("put", "x", 1, 5), ("get", "", 2, 3)], 0, 0),
    ([("put", "x", 1, 2), ("get", "q", 3, 4)], 1, 0),
    ([("put", "x", 1, 2), ("put", "y", 3, 4), ("get", "x", 5, 6)], 0, 1),
    ([("get", "x", 1, 2), ("put", "x", 3, 4)], 0, 1),
]


def test_audit_cases(spark):
    for rows, junk, viol in CASES:
        got = history.audit_history(ops(spark, rows)).collect()
        assert [(r.n_junk_reads, r.n_violations) for r in got] == [(junk, viol)], rows


def test_junk_and_stale(spark):
    o = ops(spark, [("put", "x", 1, 2), ("put", "y", 3, 4), ("get", "x", 5, 6), ("get", "q", 7, 8),
                    ("get", "", 9, 10), ("get", "y", 11, None)])
    assert [r.value for r in history.junk_reads(o).collect()] == ["q"]
    assert sorted(r.op_id for r in history.stale_reads(o, bucket_seconds=1).collect()) == [2, 4]


def test_pairing(spark):
    rows = [(1, 1, 0, "invoke", "put", "k", "v1"), (2, 1, 1, "respond", "put", "k", None),
            (3, 1, 2, "invoke", "get", "k", None), (4, 1, 3, "invoke", "get", "k", None),
            (5, 1, 4, "respond", "get", "k", "v1"), (6, 1, 5, "respond", "get", "k", "zz"),
            (2, 1, 1, "respond", "put", "k", None), (7, 2, 1, "respond", "put", "k", None)]
    ev = spark.createDataFrame(
        [(e, "c", t, ts(s), k, o, key, v) for e, t, s, k, o, key, v in rows],
        "event_id bigint, client string, thread_id bigint, ts timestamp, kind string, op string, "
        "key string, value string")
    o, orphans = history.pair_operations(ev, bucket_seconds=2)
    got = sorted((r.op_id, r.value, r.responded_at is not None) for r in o.collect())
    assert got == [(1, "v1", True), (3, None, False), (4, "v1", True)]
    assert sorted(r.event_id for r in orphans.collect()) == [6, 7]
    stats = history.operation_stats(o).collect()[0]
    assert stats.n_ops == 2 and stats.ops_per_s == 0 and stats.avg_latency_ms == 1000.0


def test_latency_percentiles_rank_error(spark):
    import random
    rnd = random.Random(2)
    lat = [rnd.randint(1, 10_000) for _ in range(3000)]
    o = ops(spark, [("get" if i % 3 else "put", "x", 0, x / 1_000_000) for i, x in enumerate(lat)])
    got = {r.op: r for r in history.latency_percentiles(o).collect()}
    for op, pick in (("get", lambda i: i % 3 != 0), ("put", lambda i: i % 3 == 0)):
        xs = sorted(round(x) for i, x in enumerate(lat) if pick(i))
        n = len(xs)
        assert got[op].n_ops == n
        for q, v in ((0.5, got[op].p50_us), (0.95, got[op].p95_us), (0.99, got[op].p99_us)):
            target = q * n
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def brute_audit(rows):
    """The audit's definition, evaluated directly on one key's operations."""
    inf = float("inf")
    puts = [(v, a, inf if b is None else b) for op, v, a, b in rows if op == "put"]
    gets = [(v, a, b) for op, v, a, b in rows if op == "get" and b is not None]
    written = {v for v, _, _ in puts}
    junk = sum(1 for v, _, _ in gets if v != "" and v not in written)
    groups, early = [], 0
    for v, a, b in puts:
        reads = [(ga, gb) for gv, ga, gb in gets if gv == v]
        early += sum(1 for ga, gb in reads if gb < a)
        groups.append((min([b] + [gb for _, gb in reads]), max([a] + [ga for ga, _ in reads])))
    init = [(ga, gb) for gv, ga, gb in gets if gv == ""]
    if init:
        groups.append((-inf, max(ga for ga, _ in init)))
    pairs = sum(1 for i in range(len(groups)) for j in range(i + 1, len(groups))
                if groups[i][0] < groups[j][1] and groups[j][0] < groups[i][1])
    return junk, early + pairs


def test_audit_matches_definition_on_random_histories(spark):
    import random
    rnd = random.Random(9)
    for trial in range(16):
        rows, t = [], 0.0
        for i in range(rnd.randint(1, 12)):
            t += rnd.choice([0.5, 1, 2, 7])
            dur = rnd.choice([0.5, 1, 3, 9])
            if rnd.random() < 0.5:
                rows.append(("put", f"v{rnd.choice([i, 0])}", t, None if rnd.random() < 0.1 else t + dur))
            else:
                val = rnd.choice([""] + [r[1] for r in rows if r[0] == "put"] + ["junk"])
                rows.append(("get", val, t, None if rnd.random() < 0.1 else t + dur))
        got = history.audit_history(ops(spark, rows), bucket_seconds=rnd.choice([1, 5, 60]),
                                    short_ms=rnd.choice([50, 4000])).collect()
        assert [(r.n_junk_reads, r.n_violations) for r in got] == [brute_audit(rows)], rows


def test_windows_are_audited_alone(spark):
    minutes = [("put", "x", 60, 61), ("put", "y", 120, 121), ("get", "x", 400, 401), ("get", None, 620, 621)]
    got = {(r.window_start.minute, r.n_ops, r.n_unmatched_reads, r.n_violations)
           for r in history.audit_windows(ops(spark, minutes)).collect()}
    # The window from 5 minutes on no longer knows the puts.
    assert got == {(55, 2, 0, 0), (0, 3, 0, 1), (5, 2, 2, 0), (10, 1, 1, 0)}


def test_key_concurrency(spark):
    o = ops(spark, [("put", "a", 1, 5), ("get", "a", 2, 3), ("get", "a", 3, 4), ("put", "b", 4, None),
                    ("get", "x", 6, 7)])
    got = history.key_concurrency(o, bucket_seconds=2).collect()
    r = got[0]
    assert (r.n_ops, r.max_in_flight) == (5, 2)
    assert r.first_peak_at.replace(tzinfo=None) == (T0 + dt.timedelta(seconds=2)).replace(tzinfo=None)
