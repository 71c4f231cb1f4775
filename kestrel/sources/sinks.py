"""Sinks: unquoted comma text, written tables and table versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.array_join(F.transform(col, lambda x: x.cast("string")), ",", ""),
                          F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` text column per row: the fields joined by ``sep``.

    Arrays are flattened into the line; nulls become empty fields so that
    positions are kept. Nothing is quoted or trimmed.
    """
    return df.select(F.concat_ws(sep, *[_as_text(df, c) for c in df.columns]).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
                    compression: str = "none") -> None:
    """Write ``df`` as unquoted delimited text lines to the folder ``path``.

    ``single_file`` gathers the lines into one part file; use it only for
    results known to be small. ``compression`` is that of Spark's text files,
    such as ``gzip``, which its readers undo by themselves.
    """
    lines = delimited_lines(df, sep)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path, compression=compression)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to ``path`` and return the written copy.

    Reading the written copy back cuts the lineage: later actions read the
    saved rows instead of recomputing them, which also keeps results of
    non-deterministic steps (random salts) fixed.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_changelog(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                    options: dict | None = None, trigger: dict | None = None):
    """Publish a stream of keyed records in append mode and resume from ``checkpoint``.

    ``fmt`` is a file format (written under the folder ``sink``) or
    ``kafka`` (``sink`` is the topic; the record's ``key`` and ``value`` are
    sent as strings; needs the Kafka connector). Returns the running query;
    with the default ``availableNow`` trigger it has finished.
    """
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt == "kafka":
        out = df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
        writer = (out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                  .format("kafka").option("topic", sink))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
    else:
        writer = writer.format(fmt).option("path", sink)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(**trigger)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    return query
