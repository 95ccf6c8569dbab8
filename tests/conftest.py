import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from edgetally.operators.joins import BROADCAST_LIMIT_SETTING
from edgetally.session import STARTUP_CONFIG
from edgetally.sinks.run_folder import RunFolder
from tests.support import settings

# Queries on small test data finish too quickly to benefit from the optimizing JIT compiler.
_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=STARTUP_CONFIG)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def folder(spark, tmp_path):
    return RunFolder(spark, str(tmp_path / "state"))


@pytest.fixture
def no_broadcasts(spark):
    thresholds = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test twice: with broadcast joins enabled, then disabled to force shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
