"""Pass input columns through an operator without name collisions with its intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_in_struct(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns`` at the top level."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unwrap_struct(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_in_struct`, adding or replacing ``result_columns``."""
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
