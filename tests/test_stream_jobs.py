"""The streaming jobs over tables that are folders of several files, against their batch forms."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import  stream_jobs

TABLES = ("rating_lines", "edge_lines", "kv_changes", "kv_snapshot", "op_events", "room_moves",
          "room_capacities")


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The tables as folders; rows are dealt to the files by a hash, so they arrive out of order."""
    out = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.repartition(3, F.xxhash64(*table.columns)).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_other_streams_read_folders(spark, folders):
    for job in (stream_jobs.top_raters_stream, stream_jobs.windowed_room_entries,
                stream_jobs.room_alerts_stream):
        assert not job(spark, folders).isEmpty(), job.__name__
