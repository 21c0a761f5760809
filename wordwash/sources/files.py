"""File utilities for any file system Spark is configured for: HDFS, object store or local disk."""

import uuid
from typing import NamedTuple, Self

from pyspark.sql import SparkSession


class FileStats(NamedTuple):
    """A table's data file count and total size in bytes."""

    files: int
    size: int


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_file_stats(spark: SparkSession, path: str) -> FileStats:
    """Return the file count and total size of a file or directory, including subdirectories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    num_markers = (
        0 if is_file(spark, path) else len(glob_paths(spark, f"{path}/_SUCCESS"))
    )
    return FileStats(summary.getFileCount() - num_markers, summary.getLength())


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Count the row groups in a Parquet file or directory. This reads every file's footer."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    file_statuses = fs.listFiles(hadoop_path, True)
    num_row_groups = 0
    while file_statuses.hasNext():
        file_path = file_statuses.next().getPath()
        if not file_path.getName().startswith(("_", ".")):
            num_row_groups += (
                reader.readFooter(fs.getConf(), file_path).getBlocks().size()
            )
    return num_row_groups


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class TempFolders:
    """Allocates unique directory paths and only ever deletes the ones it allocated.

    When used as a context manager, it deletes all of them on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for path in list(self._made):
            self.discard(path)

    def new(self, prefix: str) -> str:
        """Allocate a unique path that starts with ``prefix``."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def move(self, base_dir: str, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst`` within a directory allocated by this instance."""
        fs, src_path = _get_filesystem_and_path(self._spark, f"{base_dir}/{src}")
        _, dst_path = _get_filesystem_and_path(self._spark, f"{base_dir}/{dst}")
        if base_dir not in self._made or not fs.rename(src_path, dst_path):
            raise OSError(f"could not move {src} to {dst} in {base_dir}")

    def discard(self, path: str) -> None:
        """Delete a directory if this instance allocated it with :meth:`new`."""
        if path in self._made:
            self._made.remove(path)
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
