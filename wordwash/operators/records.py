"""Convert between wire records and posts in batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordwash.functions.payloads import (
    POST_SCHEMA,
    is_valid_object,
    parse_payload,
    to_payload,
)
from wordwash.functions.text import is_blank, join_words
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.execution import column, evaluate_once

# Uniquely identifies a record. Rows with the same key are duplicate deliveries.
RECORD_KEY = ("topic_partition", "record_offset")


def decode(records: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Replace the JSON ``value`` of each record with the fields of ``schema``.

    Rows whose value is not a complete JSON object are kept, with null fields.
    """
    return _with_payload_fields(
        _with_parsed_payload(records, schema).drop("value"), schema
    ).drop("_payload")


def encode(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Serialize all columns into a JSON ``value``, also passing ``keep_cols`` through."""
    return df.select(
        *keep_cols, to_payload([column(name) for name in df.columns]).alias("value")
    )


def validate_records(records: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Decode and clean records, keeping invalid ones with their rejection reason in ``status``.

    ``text`` is the cleaned text if the status is 'ok', and null otherwise.
    """
    posts = cleaner.with_words(
        _with_payload_fields(_with_parsed_payload(records, POST_SCHEMA), POST_SCHEMA)
    )
    text = F.col("text")
    status = (
        F.when(F.col("value").isNull(), "no_value")
        .when(~is_valid_object(F.col("_payload")), "malformed")
        .when(text.isNull(), "no_text")
        .when(F.array_size("words") > 0, "ok")
        .when((text == "") | is_blank(text), "blank")
        .otherwise("no_words")
    )
    cleaned_text = F.when(F.array_size("words") > 0, join_words(F.col("words")))
    return posts.withColumns({"status": status, "text": cleaned_text}).drop(
        "_payload", "words"
    )


def _with_parsed_payload(records: DataFrame, schema: StructType) -> DataFrame:
    return evaluate_once(records, "_payload", parse_payload(F.col("value"), schema))


def _with_payload_fields(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    payload = F.col("_payload")
    return parsed_df.withColumns(
        {name: F.when(is_valid_object(payload), payload[name]) for name in schema.names}
    )
