import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ridgeline-test-"))
    sc.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="ridgeline-run-")


def lines_df(spark, texts, source_file="f.txt"):
    """A lines table built from literal text lines."""
    rows = [(i + 1, source_file, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id BIGINT, source_file STRING, line_no INT, line STRING")
