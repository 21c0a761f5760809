"""Helpers for controlling Spark's physical plan on large inputs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.session import checkpoint_root, new_shared_path, create_isolated_session
from wordwash.sources.files import TempFolders

Materializer = Callable[[DataFrame], DataFrame]

# Maximum Parquet size at which the smaller side of a join is broadcast.
MAX_BROADCAST_FILE_BYTES = 10 << 20

_FILE_BYTES_PER_BUCKET = 64 << 20


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once, in batch or streaming.

    Catalyst inlines a computed column into every filter it pushes down, which would clean a text
    twice. Producing the column with a generator blocks that predicate pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    The result is computed once however often it is used, survives executor loss, and has accurate
    size statistics for Spark's broadcast decisions.
    """
    return _through_files(rows, new_shared_path(rows.sparkSession, "stage"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    prefix = f"{checkpoint_root(spark)}/temporary-"
    with TempFolders(spark) as folders:
        yield lambda rows: _through_files(rows, folders.new(prefix))


def prepare_join_side(
    aggregated: DataFrame, set_aside: Materializer = materialize
) -> DataFrame:
    """Materialize the smaller side of a join and add a join strategy hint based on its size.

    A small table is broadcast. A large one uses a sort-merge join, where Spark can split skewed
    keys, which it can't do against an unmaterialized aggregation. The other side is never
    broadcast, because Spark badly underestimates the size of exploded rows.
    """
    materialized = set_aside(aggregated)
    can_broadcast = materialized_size_bytes(materialized) <= MAX_BROADCAST_FILE_BYTES
    return materialized.hint("broadcast" if can_broadcast else "merge")


def join_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    on: str | list[str],
    how: str = "inner",
    set_aside: Materializer = materialize,
) -> DataFrame:
    """Join rows with an aggregate, handling skewed join keys; see :func:`prepare_join_side`."""
    return rows.join(prepare_join_side(aggregated, set_aside), on, how)


class BucketedTable:
    """A table returned by :func:`materialize`, bucketed and sorted by ``key``, then checkpointed.

    Any number of batches can be joined with it without shuffling or sorting it again.
    """

    def __init__(self, stored: DataFrame, key: str):
        spark = stored.sparkSession
        min_buckets = materialized_size_bytes(stored) // _FILE_BYTES_PER_BUCKET
        self._key = key
        self._buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
        # Disable AQE, as an adaptive plan doesn't pass its output partitioning to the checkpoint.
        rows = read_in_session(
            create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"}),
            stored,
        )
        self._rows = (
            rows.repartition(self._buckets, key).sortWithinPartitions(key).checkpoint()
        )

    def unmatched(self, rows: DataFrame) -> DataFrame:
        """Anti-join rows against the table. Skewed keys aren't split, so aggregate by key first."""
        repartitioned = rows.repartition(self._buckets, self._key)
        return repartitioned.join(self._rows.hint("merge"), self._key, "anti")


def materialized_size_bytes(stored: DataFrame) -> int:
    """Return the total file size of a table returned by :func:`materialize`."""
    return int(str(stored._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def read_in_session(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """Read a table returned by :func:`materialize` in another Spark session."""
    return spark.read.schema(stored.schema).parquet(*stored.inputFiles())


def column(name: str) -> Column:
    """Return the top-level column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _through_files(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
