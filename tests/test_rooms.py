import datetime as dt

from kestrel.operators import rooms

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def moves(spark, rows):
    return spark.createDataFrame([(s, st, r, T0 + dt.timedelta(seconds=s)) for s, st, r in rows],
                                 "seq bigint, student string, room string, sent_at timestamp")


def caps(spark, rows):
    return spark.createDataFrame([(s, r, c, T0 + dt.timedelta(seconds=s)) for s, r, c in rows],
                                 "seq bigint, room string, capacity string, sent_at timestamp")


TRACE_MOVES = [(2, "s1", "A"), (3, "s2", "A"), (4, "s3", "A"), (6, "s3", "A"), (7, "s3", "B"),
               (10, "s2", None), (11, "s4", "B")]
TRACE_CAPS = [(1, "A", "1"), (5, "A", "2"), (8, "B", "0"), (9, "A", "1"), (12, "B", None)]
TRACE_ALERTS = [("A", 3, 1, "2"), ("A", 4, 1, "3"), ("A", 5, 2, "3"), ("A", 6, 0, "OK"), ("A", 6, 1, "3"),
                ("A", 7, 0, "OK"), ("B", 8, 2, "1"), ("A", 9, 2, "2"), ("A", 10, 0, "OK"),
                ("B", 11, 1, "2"), ("B", 12, 2, "OK")]


def test_alert_trace(spark):
    for width in (1, 4, 1 << 16):
        got = rooms.capacity_alerts(moves(spark, TRACE_MOVES), caps(spark, TRACE_CAPS), bucket_width=width)
        assert sorted(tuple(r) for r in got.collect()) == sorted(TRACE_ALERTS)


def test_skip_unchanged(spark):
    got = rooms.capacity_alerts(moves(spark, TRACE_MOVES), caps(spark, TRACE_CAPS), skip_unchanged=True)
    rows = sorted(tuple(r) for r in got.collect())
    assert ("A", 6, 0, "OK") not in rows and ("A", 6, 1, "3") not in rows


def test_changelog_tables(spark):
    m = moves(spark, TRACE_MOVES + [(13, None, "A"), (11, "s4", "B")])
    cur = {r.student: (r.room, r.seq) for r in rooms.current_rooms(m).collect()}
    assert cur == {"s1": ("A", 2), "s3": ("B", 7), "s4": ("B", 11)}
    occ = {r.room: r.occupancy for r in rooms.group_occupancy(m).collect()}
    assert occ == {"A": 1, "B": 2}
    c = caps(spark, TRACE_CAPS + [(13, "A", "abc"), (14, "C", " 12 "), (15, "C", "1e3"), (16, "D", "-5"),
                                  (17, "E", "99999999999999999999")])
    cc = {r.room: r.capacity for r in rooms.current_capacities(c).collect()}
    assert cc == {"A": 1, "C": 12, "D": -5}
    bad = sorted(r.capacity for r in rooms.invalid_capacities(c).collect())
    assert bad == ["1e3", "99999999999999999999", "abc"]


def test_state_episodes_peaks_stays(spark):
    m, c = moves(spark, TRACE_MOVES), caps(spark, TRACE_CAPS)
    states = rooms.join_latest(m, c)
    a = [(r.seq, r.phase, r.occupancy, r.capacity) for r in states.where("room = 'A'").orderBy("seq", "phase").collect()]
    assert a[0] == (1, 2, None, 1) and a[-1] == (10, 0, 1, 1)
    eps = sorted(tuple(r) for r in rooms.overload_episodes(states).collect())
    assert eps == [("A", 3, 1, 6, 3), ("A", 6, 1, 7, 3), ("A", 9, 2, 10, 2), ("B", 8, 2, 12, 2)]
    peaks = {r.room: (r.peak_occupancy, r.peak_seq) for r in rooms.peak_occupancy(m).collect()}
    assert peaks == {"A": (3, 4), "B": (2, 11)}
    st = sorted(tuple(r) for r in rooms.stays(m).collect())
    assert st == [("s1", "A", 2, None), ("s2", "A", 3, 10), ("s3", "A", 4, 7), ("s3", "B", 7, None),
                  ("s4", "B", 11, None)]


def test_deltas_and_late(spark):
    m = moves(spark, [(1, "s", "A"), (2, "s", "A"), (3, "s", None), (4, "s", "B")])
    d = sorted(tuple(r) for r in rooms.regroup_deltas(m).collect())
    assert d == [("A", 1, 1, 1), ("A", 2, 0, -1), ("A", 2, 1, 1), ("A", 3, 0, -1), ("B", 4, 1, 1)]
    late = spark.createDataFrame(
        [(1, "a", None, T0), (2, "b", None, T0 + dt.timedelta(seconds=100)),
         (3, "c", None, T0 + dt.timedelta(seconds=30)), (4, "d", None, T0 + dt.timedelta(seconds=40))],
        "seq bigint, student string, room string, sent_at timestamp")
    got = sorted((r.seq, r.lag_seconds) for r in rooms.late_moves(late, bucket_width=2).collect())
    assert got == [(3, 70.0)]


def test_generic_changelog_table(spark):
    log = spark.createDataFrame([("a", "1", 1), ("a", None, 2), ("b", "x", 1), ("b", "y", 3), ("c", None, 1)],
                                "key string, value string, seq bigint")
    got = sorted(tuple(r) for r in rooms.changelog_table(log).collect())
    assert got == [("b", "y", 3)]


def test_hourly_entries(spark):
    m = spark.createDataFrame(
        [(1, "s1", "A", T0), (2, "s2", "A", T0 + dt.timedelta(minutes=59)), (3, "s1", "B", T0 + dt.timedelta(minutes=61)),
         (3, "s1", "B", T0 + dt.timedelta(minutes=61)), (4, "s3", None, T0), (5, None, "A", T0)],
        "seq bigint, student string, room string, sent_at timestamp")
    got = sorted((r.room, r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start, r.n_entries)
                 for r in rooms.hourly_entries(m).collect())
    assert [(g[0], g[2]) for g in got] == [("A", 2), ("B", 1)]
