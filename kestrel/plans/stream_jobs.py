"""Streaming jobs that read the input tables as streams.

Each runs with the ``availableNow`` trigger: it processes what is there,
in micro-batches of ``max_files_per_trigger`` files, stops, and returns the
result table. Run again with the same ``out_dir`` to resume from the
checkpoint with new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.session import work_dir
from kestrel.sources.streams import table_stream
from kestrel.sources.tables import read_table
from kestrel.streaming import alerts, jobs


def rating_token_count_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Token frequencies of the rating files, maintained as they stream in."""
    out = out_dir or work_dir(spark, "rating_token_count_stream")
    lines = table_stream(spark, data_dir, "rating_lines", max_files_per_trigger=max_files_per_trigger)
    return jobs.token_counts_stream(lines.select("line_id", "line"), out)


def top_raters_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Top raters per title, kept current as rating lines stream in."""
    out = out_dir or work_dir(spark, "top_raters_stream")
    lines = table_stream(spark, data_dir, "rating_lines", max_files_per_trigger=max_files_per_trigger)
    return jobs.top_raters_stream(lines.select("line_id", "line"), out)


def edge_stream_components(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Connected components kept current as edge-list lines stream in."""
    out = out_dir or work_dir(spark, "edge_stream_components")
    lines = table_stream(spark, data_dir, "edge_lines", max_files_per_trigger=max_files_per_trigger)
    return jobs.edge_components_stream(lines.select("line_id", "line"), out)


def kv_change_stream_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming upsert of the replicated changes into the snapshot."""
    out = out_dir or work_dir(spark, "kv_change_stream_apply")
    snapshot = read_table(spark, data_dir, "kv_snapshot", ["key", "value", "epoch", "seq"])
    changes = table_stream(spark, data_dir, "kv_changes", max_files_per_trigger=max_files_per_trigger)
    return jobs.kv_changes_stream(snapshot, changes, out)


def room_occupancy_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Room occupancy kept current as student moves stream in."""
    out = out_dir or work_dir(spark, "room_occupancy_stream")
    moves = table_stream(spark, data_dir, "room_moves", max_files_per_trigger=max_files_per_trigger)
    return jobs.room_occupancy_stream(moves, out)


def student_current_rooms_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each student's current room, kept current as moves stream in, deletes honoured."""
    out = out_dir or work_dir(spark, "student_current_rooms_stream")
    moves = table_stream(spark, data_dir, "room_moves", max_files_per_trigger=max_files_per_trigger)
    return jobs.current_rooms_stream(moves, out)


def room_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Over-capacity alerts from both topics as one restartable streaming query."""
    out = out_dir or work_dir(spark, "room_alerts_stream")
    moves = table_stream(spark, data_dir, "room_moves", max_files_per_trigger=max_files_per_trigger)
    caps = table_stream(spark, data_dir, "room_capacities", max_files_per_trigger=max_files_per_trigger)
    return jobs.room_alerts_stream(moves, caps, out)


def room_alerts_from_kafka(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Over-capacity alerts from both topics as they are kept in Kafka, by record time, as keyed records."""
    out = out_dir or work_dir(spark, "room_alerts_from_kafka")
    topics = (table_stream(spark, data_dir, name, max_files_per_trigger=max_files_per_trigger)
              for name in ("student_topic", "classroom_topic"))
    return jobs.capacity_monitor(*topics, out)


def room_alert_changelog(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Publishes the alerts as keyed records and keeps each room's current alert from those records."""
    out = out_dir or work_dir(spark, "room_alert_changelog")
    room_alerts_stream(spark, data_dir, out, max_files_per_trigger)
    return alerts.alert_table(spark, out).select(F.col("key").alias("room"), F.col("value").alias("alert"), "seq")


def windowed_room_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          lateness: str = "2 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Entries per room per hour of producer time, with a lateness bound."""
    out = out_dir or work_dir(spark, "windowed_room_entries")
    moves = table_stream(spark, data_dir, "room_moves", max_files_per_trigger=max_files_per_trigger)
    return jobs.hourly_entries_stream(moves, out, lateness)


def history_audit_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Linearizability audit of each ten-minute window of the client log, as it streams in."""
    out = out_dir or work_dir(spark, "history_audit_stream")
    events = table_stream(spark, data_dir, "op_events", max_files_per_trigger=max_files_per_trigger)
    return jobs.history_audit_stream(events, out)
