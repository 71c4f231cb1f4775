"""Versioned tables and result logs kept in folders named by batch id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete versions under ``root`` (folders ``v=<id>``)."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    ids = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                ids.append(int(name[2:]))
    return sorted(ids)


def read_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version with an id below ``before`` (any, if None)."""
    ids = [i for i in committed_versions(spark, root) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v={ids[-1]}")


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={batch_id}")


def latest_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Current result of a result log: per key, the row of the highest batch id."""
    log = spark.read.parquet(root)
    cols = [c for c in log.columns if c not in keys and c != "v"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "v").alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def write_changes(rows: DataFrame, root: str, version: int, keys: list[str], whole_every: int = 20) -> None:
    """Add the changed rows of a keyed table, with one row for each key.

    After every ``whole_every`` versions the whole table is written once, so that
    reading it never takes more than so many versions.
    """
    spark = rows.sparkSession
    write_version(rows, f"{root}/changes", version)
    whole = [v for v in committed_versions(spark, f"{root}/whole") if v < version]
    since = [v for v in committed_versions(spark, f"{root}/changes") if v <= version and v > max(whole, default=-1)]
    if len(since) >= whole_every:
        write_version(current_rows(spark, root, keys, before=version + 1), f"{root}/whole", version)


def current_rows(spark: SparkSession, root: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The newest row of each key from the versions below ``before``; None without any version."""
    known = lambda kind: [v for v in committed_versions(spark, f"{root}/{kind}") if before is None or v < before]
    whole = known("whole")[-1:]
    changes = [v for v in known("changes") if not whole or v > whole[0]]
    parts = [(v, f"{root}/{kind}/v={v}") for kind, versions in (("whole", whole), ("changes", changes)) for v in versions]
    if not parts:
        return None
    rows = [spark.read.parquet(path).withColumn("v", F.lit(v)) for v, path in parts]
    if len(rows) == 1:
        return rows[0].drop("v")
    table = reduce(DataFrame.unionByName, rows)
    others = [c for c in table.columns if c not in (*keys, "v")]
    best = table.groupBy(*keys).agg(F.max_by(F.struct(*others), "v").alias("row"))
    return best.select(*keys, "row.*")


def run_stream(writer, checkpoint: str, trigger: dict | None = None):
    """Start a stream; without a trigger, wait until it has processed what is there."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(**trigger)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    return query


def write_log(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch of a result log (``v=<batch id>``, replaced on replay)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={batch_id}")
