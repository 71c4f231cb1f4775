"""Streams equal their batch form across micro-batch splits and restarts."""

import datetime as dt
import os
import random
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import types as T

from kestrel.operators import changelog, graph, history, ratings, rooms
from kestrel.sources.streams import folder_stream
from kestrel.streaming import jobs, versions


def split_to_folder(table, order_col, parts, folder, start=0):
    """Write ``table`` sorted by ``order_col`` as ``parts`` files in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    t = table.sort_by(order_col)
    n = t.num_rows
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_alert_stream_matches_batch_with_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    moves_t = pq.read_table(os.path.join(src, "room_moves.parquet"))
    caps_t = pq.read_table(os.path.join(src, "room_capacities.parquet"))
    tmp = tempfile.mkdtemp(prefix="kestrel-stream-")
    cut = int(moves_t.column("seq").to_pylist()[len(moves_t) * 2 // 3])
    m_old = moves_t.filter(pc.less(moves_t.column("seq"), cut))
    m_new = moves_t.filter(pc.greater_equal(moves_t.column("seq"), cut))
    c_old = caps_t.filter(pc.less(caps_t.column("seq"), cut))
    c_new = caps_t.filter(pc.greater_equal(caps_t.column("seq"), cut))
    split_to_folder(m_old, "seq", 3, f"{tmp}/moves")
    split_to_folder(c_old, "seq", 3, f"{tmp}/caps")
    ms, cs = spark.read.parquet(os.path.join(src, "room_moves.parquet")).schema, \
        spark.read.parquet(os.path.join(src, "room_capacities.parquet")).schema
    out = f"{tmp}/out"

    def run():
        return jobs.room_alerts_stream(folder_stream(spark, f"{tmp}/moves", ms, 1),
                                       folder_stream(spark, f"{tmp}/caps", cs, 1), out, bucket_width=64)

    first = run()
    expect_old = rooms.capacity_alerts(spark.createDataFrame(m_old.to_pandas(), ms),
                                       spark.createDataFrame(c_old.to_pandas(), cs))
    assert rows(first) == rows(expect_old)
    split_to_folder(m_new, "seq", 2, f"{tmp}/moves", start=10)
    split_to_folder(c_new, "seq", 2, f"{tmp}/caps", start=10)
    second = run()
    expect = rooms.capacity_alerts(spark.read.parquet(os.path.join(src, "room_moves.parquet")),
                                   spark.read.parquet(os.path.join(src, "room_capacities.parquet")))
    assert rows(second) == rows(expect)


def test_token_and_top_rater_streams(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    t = pq.read_table(os.path.join(src, "rating_lines.parquet"))
    tmp = tempfile.mkdtemp(prefix="kestrel-stream-")
    split_to_folder(t, "line_id", 4, f"{tmp}/lines")
    schema = spark.read.parquet(os.path.join(src, "rating_lines.parquet")).schema
    batch = spark.read.parquet(os.path.join(src, "rating_lines.parquet"))
    got = jobs.token_counts_stream(folder_stream(spark, f"{tmp}/lines", schema, 1), f"{tmp}/tok")
    assert rows(got) == rows(ratings.token_counts(batch))
    # Restarting with no new input changes nothing.
    again = jobs.token_counts_stream(folder_stream(spark, f"{tmp}/lines", schema, 1), f"{tmp}/tok")
    assert rows(again) == rows(got)
    top = jobs.top_raters_stream(folder_stream(spark, f"{tmp}/lines", schema, 1), f"{tmp}/top")
    expect = ratings.top_raters(ratings.parse_rating_lines(batch)).select("title", "max_rating", "users")
    assert rows(top) == rows(expect)


def test_kv_and_edge_streams(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tmp = tempfile.mkdtemp(prefix="kestrel-stream-")
    ch = pq.read_table(os.path.join(src, "kv_changes.parquet"))
    # Arrival order differs from write order: split by change_id, not by seq.
    split_to_folder(ch, "change_id", 3, f"{tmp}/changes")
    snap = spark.read.parquet(os.path.join(src, "kv_snapshot.parquet")).select("key", "value", "epoch", "seq")
    cschema = spark.read.parquet(os.path.join(src, "kv_changes.parquet")).schema
    got = jobs.kv_changes_stream(snap, folder_stream(spark, f"{tmp}/changes", cschema, 1), f"{tmp}/kv")
    expect = changelog.apply_changes(snap, spark.read.parquet(os.path.join(src, "kv_changes.parquet")))
    assert rows(got) == rows(expect)
    el = pq.read_table(os.path.join(src, "edge_lines.parquet"))
    split_to_folder(el, "line_id", 3, f"{tmp}/edges")
    eschema = spark.read.parquet(os.path.join(src, "edge_lines.parquet")).schema
    labels = jobs.edge_components_stream(folder_stream(spark, f"{tmp}/edges", eschema, 1), f"{tmp}/cc")
    batch = graph.connected_components(graph.valid_edges(graph.parse_edge_lines(
        spark.read.parquet(os.path.join(src, "edge_lines.parquet")))))
    assert rows(labels) == rows(batch)


def test_occupancy_stream(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tmp = tempfile.mkdtemp(prefix="kestrel-stream-")
    split_to_folder(pq.read_table(os.path.join(src, "room_moves.parquet")), "seq", 3, f"{tmp}/moves")
    ms = spark.read.parquet(os.path.join(src, "room_moves.parquet")).schema
    got = jobs.room_occupancy_stream(folder_stream(spark, f"{tmp}/moves", ms, 1), f"{tmp}/occ")
    expect = rooms.group_occupancy(spark.read.parquet(os.path.join(src, "room_moves.parquet")))
    assert rows(got) == rows(expect)


def test_alert_stream_skip_unchanged(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tmp = tempfile.mkdtemp(prefix="kestrel-stream-")
    moves_t = pq.read_table(os.path.join(src, "room_moves.parquet"))
    caps_t = pq.read_table(os.path.join(src, "room_capacities.parquet"))
    cut = sorted(moves_t.column("seq").to_pylist())[len(moves_t) // 2]
    # Both topics split at the same seq, so the two micro-batches stay in seq order.
    for i, (pick_m, pick_c) in enumerate([(pc.less(moves_t.column("seq"), cut), pc.less(caps_t.column("seq"), cut)),
                                          (pc.greater_equal(moves_t.column("seq"), cut),
                                           pc.greater_equal(caps_t.column("seq"), cut))]):
        split_to_folder(moves_t.filter(pick_m), "seq", 1, f"{tmp}/moves", start=i)
        split_to_folder(caps_t.filter(pick_c), "seq", 1, f"{tmp}/caps", start=i)
    ms = spark.read.parquet(os.path.join(src, "room_moves.parquet")).schema
    cs = spark.read.parquet(os.path.join(src, "room_capacities.parquet")).schema
    got = jobs.room_alerts_stream(folder_stream(spark, f"{tmp}/moves", ms, 1),
                                  folder_stream(spark, f"{tmp}/caps", cs, 1), f"{tmp}/out",
                                  skip_unchanged=True)
    expect = rooms.capacity_alerts(spark.read.parquet(os.path.join(src, "room_moves.parquet")),
                                   spark.read.parquet(os.path.join(src, "room_capacities.parquet")),
                                   skip_unchanged=True)
    assert rows(got) == rows(expect)


def test_alert_stream_when_one_topic_lags(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tables = {name: pq.read_table(os.path.join(src, f"{name}.parquet")) for name in ("room_moves", "room_capacities")}
    whole = {name: spark.read.parquet(os.path.join(src, f"{name}.parquet")) for name in tables}
    expect = rows(rooms.capacity_alerts(*whole.values()))
    # One file of each topic is a batch, so the topic in more files is behind the other.
    for moves_in, caps_in in ((2, 4), (4, 1)):
        tmp = tempfile.mkdtemp(prefix="kestrel-stream-")
        for (name, table), parts in zip(tables.items(), (moves_in, caps_in)):
            split_to_folder(table, "seq", parts, f"{tmp}/{name}")
        run = lambda: rows(jobs.room_alerts_stream(
            *(folder_stream(spark, f"{tmp}/{name}", whole[name].schema, 1) for name in tables), f"{tmp}/out"))
        assert run() == expect
        assert run() == expect


def plain_alerts(moves, caps):
    """Record by record, as (room, second, offset, phase, alert); invalid capacities are left out by the caller."""
    rooms_now, capacity, where, out = {}, {}, {}, []
    over = lambda room: None not in (rooms_now.get(room), capacity.get(room)) and rooms_now[room] > capacity[room]
    for second, side, offset, key, value in sorted(
            [(t, 0, o, k, v) for t, o, k, v in moves] + [(t, 1, o, k, v) for t, o, k, v in caps], key=lambda r: r[:3]):
        updates = [(2, key, None)] if side else [(0, where.get(key), -1), (1, value, 1)]
        for phase, room, delta in updates:
            if room is None:
                continue
            was = over(room)
            if side:
                capacity[room] = value if value is None else int(value)
            else:
                rooms_now[room] = (rooms_now.get(room) or 0) + delta
            if over(room) or was:
                out.append((room, second, offset, phase, str(rooms_now[room]) if over(room) else "OK"))
        if not side:
            where[key] = value
    return sorted(out)


def test_alerts_from_topic_records(spark, tmp_path):
    """Made-up records, some late; one topic stops early, and the job is stopped and resumed."""
    rnd = random.Random(5)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    moves = [(i + rnd.choice([0, 0, 0, -8]), i, f"s{rnd.randint(0, 9)}", rnd.choice(["A", "B", "C", None])) for i in range(8, 120)]
    caps = [(i, i, rnd.choice("ABC"), rnd.choice(["1", "2", "3", None])) for i in range(10, 40, 3)]
    schema = "key binary, value binary, timestamp timestamp, offset bigint"
    binary = lambda text: text if text is None else text.encode()

    def arrive(name, records):
        rows_ = [(binary(k), binary(v), start + dt.timedelta(seconds=t), o) for t, o, k, v in records]
        spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def run():
        source = lambda name: folder_stream(spark, f"{tmp_path}/{name}", T._parse_datatype_string(schema), 1)
        jobs.capacity_monitor(source("moves"), source("capacities"), f"{tmp_path}/out", lateness_seconds=10)
        sink = spark.read.parquet(f"{tmp_path}/out/alerts")  # what others can read
        return sorted((r.key, r.seq // 1_000_000 - int(start.timestamp()), r.offset, r.phase, r.value) for r in sink.collect())

    arrive("moves", moves[:40])
    arrive("capacities", caps + [(41, 41, "A", "5O"), (42, 42, None, "1")])
    assert run() == plain_alerts(moves[:40], caps)
    later = [(t + 20, o, k, v) for t, o, k, v in moves[40:]]
    arrive("moves", later[:30])
    arrive("moves", later[30:])
    expected = plain_alerts(moves[:40] + later, caps)
    assert len(expected) > 20 and run() == expected
    assert run() == expected
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_tables_of_changes(spark, tmp_path):
    expected = {}
    for version in range(7):
        changed = {k: version for k in range(version, version + 3)}
        expected |= changed
        versions.write_changes(spark.createDataFrame([*changed.items()], "k int, x int"), f"{tmp_path}", version, ["k"], 3)
        assert dict(versions.current_rows(spark, f"{tmp_path}", ["k"]).collect()) == expected
    assert versions.committed_versions(spark, f"{tmp_path}/whole") == [2, 5]
    assert dict(versions.current_rows(spark, f"{tmp_path}", ["k"], before=1).collect()) == {0: 0, 1: 0, 2: 0}


def test_audit_stream_closes_windows(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "op_events.parquet")
    table, schema = pq.read_table(src).sort_by("event_id"), spark.read.parquet(src).schema
    expected = lambda log: rows(history.audit_windows(history.pair_operations(log)[0]))
    run = lambda: rows(jobs.history_audit_stream(folder_stream(spark, f"{tmp_path}/events", schema, 1), f"{tmp_path}/audit"))
    # By line number: late lines come in later batches than their neighbours in time.
    half = table.num_rows // 2
    split_to_folder(table.slice(0, half), "event_id", 2, f"{tmp_path}/events")
    assert run() == expected(spark.read.parquet(f"{tmp_path}/events"))
    split_to_folder(table.slice(half), "event_id", 2, f"{tmp_path}/events", start=10)
    assert run() == expected(spark.read.parquet(src))
    kept = versions.read_version(spark, f"{tmp_path}/audit/state/open").count()
    assert kept < table.num_rows / 3  # an hour of lines, of which the last open windows are left
    assert spark.read.parquet(f"{tmp_path}/audit/late").isEmpty()


def test_audit_stream_pairs_once(spark, tmp_path, monkeypatch):
    read, audit = [], history.audit_windows
    monkeypatch.setattr(history, "audit_windows", lambda ops, *a: read.append(ops.inputFiles()) or audit(ops, *a))
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)  # a made-up log of one operation
    log = [(1, "c", 1, start, "invoke", "put", "k", "v"), (2, "c", 1, start, "respond", "put", "k", None)]
    schema = ("event_id long, client string, thread_id long, ts timestamp, kind string, op string, key string, "
              "value string")
    spark.createDataFrame(log, schema).write.parquet(f"{tmp_path}/events")
    found = jobs.history_audit_stream(folder_stream(spark, f"{tmp_path}/events", T._parse_datatype_string(schema)),
                                      f"{tmp_path}/audit")
    assert found.count() == 2  # two windows hold the operation
    assert read and all("window-ops" in f for files in read for f in files)


def test_edge_stream_logs_merges(spark, tmp_path):
    schema = "line_id long, line string"
    parts = [["5 6", "8 9", "20 21", "x"], ["6 8", "30 30"], ["1 9", "21 30", "5 6"], ["2 20"], ["40 1", "7 2"]]
    for i, part in enumerate(parts):
        spark.createDataFrame([*enumerate(part)], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/edges")
        seen = [tuple(map(int, line.split())) for p in parts[:i + 1] for line in p if line != "x"]
        labels = jobs.edge_components_stream(folder_stream(spark, f"{tmp_path}/edges", T._parse_datatype_string(schema)),
                                             f"{tmp_path}/out")
        assert rows(labels) == rows(graph.connected_components(spark.createDataFrame(seen, "src long, dst long")))
    written = lambda kind: spark.read.parquet(f"{tmp_path}/out/{kind}/changes").groupBy("v").count()
    assert dict(written("labels").collect()) == {0: 6, 1: 1, 2: 1, 3: 1, 4: 2}
    assert dict(written("merges").collect()) == {1: 1, 2: 3, 3: 2}


def test_kv_stream_resumes_with_new_files(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tmp = tempfile.mkdtemp(prefix="kestrel-stream-")
    ch = pq.read_table(os.path.join(src, "kv_changes.parquet")).sort_by("change_id")
    half = ch.num_rows // 2
    split_to_folder(ch.slice(0, half), "change_id", 2, f"{tmp}/changes")
    snap = spark.read.parquet(os.path.join(src, "kv_snapshot.parquet")).select("key", "value", "epoch", "seq")
    cschema = spark.read.parquet(os.path.join(src, "kv_changes.parquet")).schema
    first = jobs.kv_changes_stream(snap, folder_stream(spark, f"{tmp}/changes", cschema, 1), f"{tmp}/kv")
    part = spark.createDataFrame(ch.slice(0, half).to_pandas(), cschema)
    assert rows(first) == rows(changelog.apply_changes(snap, part))
    split_to_folder(ch.slice(half), "change_id", 2, f"{tmp}/changes", start=10)
    second = jobs.kv_changes_stream(snap, folder_stream(spark, f"{tmp}/changes", cschema, 1), f"{tmp}/kv")
    whole = spark.read.parquet(os.path.join(src, "kv_changes.parquet"))
    assert rows(second) == rows(changelog.apply_changes(snap, whole))


def test_occupancy_stream_reduces_moves(spark, tmp_path):
    # Made-up moves: one student changes rooms all the time, another moves once.
    moves = [(i, "s1", f"r{i % 3}") for i in range(300)] + [(300, "s2", "r0"), (301, None, "r9")]
    schema = "seq long, student string, room string"
    spark.createDataFrame(moves, schema).write.parquet(f"{tmp_path}/moves")
    found = jobs.room_occupancy_stream(folder_stream(spark, f"{tmp_path}/moves", T._parse_datatype_string(schema)),
                                       f"{tmp_path}/out")
    assert rows(found) == ["('r0', 1)", "('r1', 0)", "('r2', 1)"]
    assert spark.read.parquet(f"{tmp_path}/out/students/changes").count() == 2
