"""Parse, serialize and inspect JSON message payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

POST_SCHEMA = StructType().add("author_id", StringType()).add("text", StringType())

_CORRUPT_RECORD_COLUMN = "_unparsed"
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def parse_payload(value: Column, schema: StructType = POST_SCHEMA) -> Column:
    """Parse JSON into a ``schema`` struct, reliable only where :func:`is_valid_object` is true."""
    read_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return F.from_json(value.cast("string"), read_schema, _READ_OPTIONS)


def is_valid_object(parsed: Column) -> Column:
    """Return whether the payload was a complete JSON object matching its schema; never null."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def to_payload(columns: Sequence[Column]) -> Column:
    """Serialize columns to a compact JSON object, omitting nulls and writing timestamps in UTC."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def payload_fields(value: Column) -> Column:
    """Return top-level JSON fields as ``array<struct<field, json_type>>``; null for non-objects."""
    fields = F.from_json(value.cast("string"), "map<string, variant>", _READ_OPTIONS)
    field_types = F.transform(
        F.map_entries(fields),
        lambda entry: F.struct(
            entry["key"].alias("field"), _json_type(entry["value"]).alias("json_type")
        ),
    )
    return F.array_distinct(field_types)


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Return a deterministic record ID that is stable across redeliveries."""
    return F.sha2(
        F.concat_ws("\x1f", topic, partition.cast("string"), offset.cast("string")), 256
    )


def _json_type(value: Column) -> Column:
    json_types = F.str_to_map(
        F.lit("VOID:null,STRING:string,BOOLEAN:boolean,ARRAY:array,OBJECT:object")
    )
    sql_type = F.coalesce(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )
    return F.coalesce(json_types[sql_type], F.lit("number"))
