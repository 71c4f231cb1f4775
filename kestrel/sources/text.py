"""Text-file sources: rating matrices and edge lists as lines.

Lines are read with the plain text reader, never the CSV reader: the CSV
reader fixes the width, trims cells and interprets quotes, while these files
end a title at the first comma whatever the quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import has_table, read_table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as ``line_id, file_name, line``.

    ``line_id`` is unique and stable for a given set of input files; it is
    not dense. Keeps empty lines.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.input_file_name().alias("file_name"),
                    F.col("value").alias("line")))


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``seq, line``: numbered from 1 on, by file name, then by place in the file.

    Large files are read in parts by many tasks. Each task numbers the lines of its part, and
    a running sum of the parts' line counts says where each part begins. No line is sorted.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    parts = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count("id").alias("n"))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("file", "start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(begins, ["file", "start"]).select(
        (F.col("before") + F.col("id") - F.col("first") + 1).alias("seq"), "line")


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``line_id, line`` of a table of lines.

    This is ``<name>.parquet`` or, where there is none, the text files in the
    folder ``<name>``.
    """
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name, ["line_id", "line"])
    return read_lines(spark, f"{data_dir.rstrip('/')}/{name}").select("line_id", "line")


def read_rating_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Rating-matrix text files as ``line_id, title, cells``."""
    from kestrel.operators.ratings import parse_rating_lines
    return parse_rating_lines(read_lines(spark, path))


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Edge-list text files as parsed lines (see ``graph.parse_edge_lines``)."""
    from kestrel.operators.graph import parse_edge_lines
    return parse_edge_lines(read_lines(spark, path))


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Vertex labelling files, one ``vertex label`` pair per line: ``vertex, component``.

    Lines that are not two integers are dropped.
    """
    from kestrel.operators.graph import parse_edge_lines
    parsed = parse_edge_lines(read_lines(spark, path))
    return (parsed.where(F.col("status") == "edge")
            .select(F.col("src").alias("vertex"), F.col("dst").alias("component")))


def parse_changelog_lines(lines: DataFrame, value_type: str = "string",
                          line_col: str = "line") -> DataFrame:
    """``key,value`` text lines to ``key, raw, value``.

    The key ends at the first comma. ``raw`` is the value text; ``value`` is
    it cast to ``value_type`` (null when the cast fails, so check ``raw``
    before reading a null as a delete). Lines without a comma, or with an
    empty key, are dropped.
    """
    parts = F.split(F.col(line_col), ",", 2)
    raw = F.get(parts, 1)
    out = lines.select("*", F.get(parts, 0).alias("key"), raw.alias("raw"))
    out = out.withColumn("value", F.col("raw") if value_type == "string"
                         else F.col("raw").try_cast(value_type))
    return out.where(F.col("raw").isNotNull() & (F.col("key") != "")).drop(line_col)


def read_changelog(spark: SparkSession, path: str, value_type: str = "string",
                   stream: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """A changelog of ``key,value`` text lines, as a stream or a table."""
    if stream:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        lines = reader.load(path).select(F.col("value").alias("line"))
    else:
        lines = spark.read.text(path).select(F.col("value").alias("line"))
    return parse_changelog_lines(lines, value_type)
