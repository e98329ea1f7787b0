"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tillbook.session import overriding

_TASK_ATTEMPTS = 2

# Startup overhead dominates on small data: code compilation, and the process Hadoop spawns for
# every local file and its checksum. These settings reduce it without affecting results.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.driver.memory": "4g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master(f"local[2,{_TASK_ATTEMPTS}]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=_FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Disable broadcasting so that size-aware operators use their large-table code path."""
    overrides = {
        "spark.tillbook.broadcast_bytes": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, overrides):
        yield


@pytest.fixture
def tiny_groups(spark):
    """Lower the group and Arrow batch size limits so that even small inputs are split."""
    overrides = {
        "spark.tillbook.group_rows": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with overriding(spark, overrides):
        yield


@pytest.fixture(params=["whole_groups", "split_groups"])
def any_group_limit(request):
    """Run a test both with and without group splitting."""
    if request.param == "split_groups":
        request.getfixturevalue("tiny_groups")
