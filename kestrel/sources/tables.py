"""Reading the raw input tables of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, keeping only ``columns``.

    Selecting the columns up front lets the scan read only those columns.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)
