"""Jobs deal their rows to as many tasks as the tables need, whatever the session's setting."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from kestrel import session
from kestrel.operators import graph
from kestrel.plans import graph_jobs, history_jobs, stream_jobs

JOBS = [
    history_jobs.history_audit,
    history_jobs.history_junk_reads,
    history_jobs.history_pair_operations,
    history_jobs.history_stale_reads,
    history_jobs.history_key_concurrency,
    history_jobs.history_latency_percentiles,
    history_jobs.history_per_thread_stats,
    history_jobs.history_stats,
    history_jobs.history_throughput_per_second,
    history_jobs.history_unanswered_ops,
    graph_jobs.component_label_check,
    graph_jobs.component_size_histogram,
    graph_jobs.component_sizes,
    graph_jobs.edge_list_components,
    stream_jobs.edge_stream_components,
    graph_jobs.largest_components,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A made-up client log and graph: a hub with the smallest id, one with the largest, and pairs."""
    out = str(tmp_path_factory.mktemp("tables"))
    start, events = datetime(2026, 1, 1, tzinfo=timezone.utc), []
    for i in range(600):
        at, thread, op, key = start + timedelta(seconds=i), i % 7, ("put", "get")[i % 2], f"k{i % 5}"
        events.append((2 * i, "c", thread, at, "invoke", op, key, f"v{i}" if op == "put" else None))
        if i % 50:  # some are never answered
            read = None if op == "put" else f"v{i - 5 if i % 3 else i - 15}"
            events.append((2 * i + 1, "c", thread, at + timedelta(milliseconds=500), "respond", op, key, read))
    spark.createDataFrame(events, "event_id long, client string, thread_id long, ts timestamp, kind string, "
                          "op string, key string, value string").write.parquet(f"{out}/op_events.parquet")
    lines = ([f"1 {v}" for v in range(1000, 1300)] + [f"{v} 9999" for v in range(2000, 2300)]
             + [f"{v} {v + 1}" for v in range(3000, 3100, 2)])
    spark.createDataFrame([*enumerate(lines)], "line_id long, line string").write.parquet(f"{out}/edge_lines.parquet")
    return out


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_tasks_follow_the_table(spark, tables, tmp_path, monkeypatch, job):
    expected = sorted(map(str, job(spark, tables).collect()))
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: str(tmp_path))
    assert sorted(map(str, job(spark, tables).collect())) == expected
    files = [len([f for f in names if f.startswith("part-")]) for _, _, names in os.walk(tmp_path)]
    assert max(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_tasks_stay_small_where_the_session_has_enough_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20")
    try:
        counts = spark.range(10_000).groupBy((F.col("id") * 7).alias("k")).count()
        written, _ = session.materialize(counts, "counts", 10_000)
    finally:
        spark.conf.set(setting, before)
    rows = written.groupBy(F.input_file_name()).agg(F.count("*").alias("n"))
    assert rows.agg(F.max("n")).head()[0] <= 1000


def test_files_are_read_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.range(0, 20_000, 1, 200).write.parquet(str(tmp_path / "in"))
    written, _ = session.materialize(spark.read.parquet(str(tmp_path / "in")), "copy", 20_000)
    rows = written.groupBy(F.input_file_name()).agg(F.count("*").alias("n"))
    assert rows.agg(F.max("n")).head()[0] <= 100
    assert spark.conf.get(setting, None) == before


def test_split_graph_tasks_follow_the_edges(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "edges.txt").write_text("".join(f"{v} {v + 1}\n" for v in range(0, 4000, 2)))
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"  # a small table would be joined without a shuffle
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        found = graph_jobs.split_graph_by_component(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    finally:
        spark.conf.set(broadcast, before)
    assert found.count() == 2000
    files = [f for f in os.listdir(tmp_path / "out" / "labelled") if f.startswith("part-")]
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_hubs_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    rows = spark.range(2000).toDF("b").repartition(2)
    spark.sparkContext.setJobGroup("hubs", "")
    try:
        graph._join_by_key(rows, rows, "b", 2000)  # finding the hubs is all that runs here
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("hubs") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) == 20


@pytest.mark.parametrize("job", [graph_jobs.component_size_histogram, graph_jobs.largest_components],
                         ids=lambda f: f.__name__)
def test_components_are_counted_before_the_result_is_read(spark, tables, job):
    assert "Exchange" not in job(spark, tables)._jdf.queryExecution().executedPlan().toString()
