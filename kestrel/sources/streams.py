"""Streaming sources: tables and changelog topics read as streams.

Files are read with a fixed schema (taken from the table, or given), and
``maxFilesPerTrigger`` spreads a folder of files over several
micro-batches. A Kafka topic can be read the same way with
``kafka_changelog``; the record projection turns Kafka's binary key and
value into the changelog's string columns (the Kafka connector jar must be
on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir``.

    ``<name>.parquet`` is one file, or a folder of part files; new files in
    the folder keep the stream going.
    """
    base = data_dir.rstrip("/")
    if schema is None:
        schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.parquet")
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return folder_stream(spark, f"{base}/{name}.parquet", schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(base)


def folder_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a folder (one table)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def changelog_records(kafka_rows: DataFrame) -> DataFrame:
    """Project Kafka records to ``key, value, seq, offset``, keys and values as text.

    ``seq`` is the record's timestamp in microseconds, as offsets of two topics
    can't be compared; the offset orders records of one topic and time. A null value
    is a delete.
    """
    return kafka_rows.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                             F.unix_micros("timestamp").alias("seq"), "offset")


def kafka_changelog(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic as a changelog stream (needs the Kafka connector)."""
    rows = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return changelog_records(rows)
