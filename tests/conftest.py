import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_tables
from tests.support import Tables

# The tests run thousands of tiny queries. Without these settings, runtime is dominated by code
# compilation and the shell commands spawned for each local checkpoint file.
SMALL_QUERY_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def data_dir() -> Path:
    if not (path := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(path)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a fractional-hour UTC offset, which must not affect any result.

    Failed tasks and stages are retried, as they are on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,4]")
        .config(map=SMALL_QUERY_SPARK_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return Tables(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Dataset with enough rows to train models."""
    return Tables(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def large():
    """Dataset with thousands of active authors; a few hundred are too few to find ten clusters."""
    return Tables(data_dir() / "sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"))
