import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="kestrel-test-ckpt-")
    session = (SparkSession.builder.master("local[*]")
               .appName("kestrel-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="kestrel-test-out-")


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                                 "line_id bigint, line string")
