"""Helpers for building test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordwash.plans import sql
from wordwash.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 3)


class Tables:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    @classmethod
    def write(cls, data_dir: Path, **tables: list[tuple]) -> "Tables":
        """Write the given rows to Parquet. Unspecified tables are written empty."""
        for name, schema in SCHEMAS.items():
            pq.write_table(
                create_arrow_table(tables.get(name, []), schema),
                data_dir / f"{name}.parquet",
            )
        return cls(data_dir)

    def sql(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()

    def cleaned_words(self) -> dict[int, list[str]]:
        """Return cleaned words by post ID from the reference SQL, omitting posts with no words."""
        return dict(rows(self.sql(f"SELECT post_id, words FROM {sql.CLEANED_POSTS}")))


def create_arrow_table(data: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. Naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )


def create_df(spark, data: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(data, schema), schema)


def at_minute(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_record(
    offset: int, author, text, minutes: float = 0, partition: int = 0
) -> tuple:
    """Build a ``topic_records`` row containing a well-formed post."""
    payload = json.dumps({"author_id": author, "text": text}).encode()
    return (offset, partition, "posts", None, payload, at_minute(minutes), 0)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_rows_equal(result: DataFrame, expected: pa.Table | list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance."""
    if isinstance(expected, pa.Table):
        assert result.columns == expected.column_names
        expected = rows(expected)
    actual, expected = (
        sorted(side, key=_non_float_sort_key) for side in (rows(result), expected)
    )
    actual_counts, expected_counts = (
        Counter(map(_non_float_sort_key, side)) for side in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"extra: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"
    assert _float_values(actual) == pytest.approx(_float_values(expected), rel=1e-9)


def run_as_stream(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], work_dir: Path
):
    """Stream ``df`` through ``transform`` in two micro-batches and return the output."""
    spark = df.sparkSession
    df.repartition(2).write.parquet(f"{work_dir}/input")
    reader = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
    writer = transform(reader.parquet(f"{work_dir}/input")).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{work_dir}/output", checkpointLocation=f"{work_dir}/progress"
    ).awaitTermination()
    return spark.read.parquet(f"{work_dir}/output")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _float_values(table: list[tuple]) -> list[float]:
    return [value for row in table for value in row if isinstance(value, float)]
