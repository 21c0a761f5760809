"""Spark session utilities for checkpoint paths and SQL configuration."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that every executor can reach."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="wordwash-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings within a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partition_settings(
    spark: SparkSession, min_partitions: int
) -> dict[str, str]:
    """Return the setting for ``min_partitions`` shuffle partitions, or one per core if higher.

    Intended for streaming state and co-partitioned joins, where Spark can't adapt the count.
    """
    return {
        "spark.sql.shuffle.partitions": str(
            max(min_partitions, spark.sparkContext.defaultParallelism)
        )
    }


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's config plus overrides, leaving the original unchanged."""
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    return isolated_session
