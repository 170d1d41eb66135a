import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("zonecast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        root = tempfile.mkdtemp(prefix="zonecast-tests-")
        session.sparkContext.setCheckpointDir(root)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_ROOT, "sf0.001")
