"""Fixtures. ``TEST_DATA_DIR`` must name the folder that holds the sample tables."""

import os

import pytest
from pyspark.sql import SparkSession

from citelapse.plans.settings import session_settings
from citelapse.plans.workspace import CHECKPOINT_SETTING, temporary_tables

pytest.register_assert_rewrite("tests.sql_check")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("citelapse tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a non-UTC zone to catch code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # On tiny inputs, compilation, page allocation and bookkeeping dominate the runtime.
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with temporary_tables(session):
        yield session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return data_folder("sf0.1")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so small inputs use the same code paths as large ones."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
