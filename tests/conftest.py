import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

from vendora.session import RECOMMENDED_CONF

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (SparkSession.builder.master("local[4]").appName("vendora-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def tmp_dir(scratch):
    return tempfile.mkdtemp(prefix="case-", dir=scratch)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")
