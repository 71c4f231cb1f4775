"""Session helpers: building a session, and where jobs keep their files.

Jobs never pick a machine-local folder on a cluster. Intermediate tables and
job outputs go under the shared folder named by ``spark.checkpoint.dir``
(or the context's checkpoint directory). Only a ``local[...]`` session that
has neither gets a fresh temporary folder, so that tests and laptops work.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS = 500_000


def build_session(master: str = "local[*]", app_name: str = "kestrel",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` or the context's checkpoint directory. A
    local session without either gets a new temporary folder; any other
    session must be configured, because executors on other machines cannot
    see a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="kestrel-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder.

    ``spark.kestrel.outputDir`` overrides the parent folder.
    """
    parent = spark.conf.get("spark.kestrel.outputDir", None)
    if not parent:
        parent = checkpoint_dir(spark).rstrip("/") + "/kestrel-jobs"
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_for(spark: SparkSession, rows: int):
    """Within this block, a shuffle of ``rows`` rows leaves about ``TASK_ROWS`` to a task.

    A task's memory then depends on neither the size of the tables nor the session's number of
    shuffle partitions, which is kept where it is enough. Merging small partitions is
    off meanwhile, unless one task could take all rows: it goes by compressed bytes, and
    sorted ids take few of them. Files are read in as many parts for the same reason: beyond
    200 shuffle partitions, a task sorts all the rows it read before it hands them on. It holds
    for what runs within the block, not for tables that are only planned there.
    """
    partitions, merging = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    reads = "spark.sql.files.minPartitionNum"  # unset by default: one part for each core
    before = {partitions: spark.conf.get(partitions), merging: spark.conf.get(merging),
              reads: spark.conf.get(reads, None)}
    needed = -(-rows // TASK_ROWS)
    if needed > 1:
        spark.conf.set(partitions, str(max(needed, int(before[partitions]))))
        spark.conf.set(merging, "false")
        spark.conf.set(reads, str(max(needed, int(before[reads] or spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(df, name: str, rows: int = 0):
    """Write ``df`` as parquet under the shared checkpoint folder and read it back.

    Cuts the lineage of iterative jobs with one computation of ``df``. Returns
    the written copy and its path, so that the caller can remove the folder
    once a later round has replaced it. ``rows`` is about how many rows its
    largest shuffle moves (see ``shuffles_for``).
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/kestrel-rounds/{name}-{uuid.uuid4().hex[:12]}"
    with shuffles_for(spark, rows):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote itself (a replaced round's output)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
