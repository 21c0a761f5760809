"""Tests for decoding, encoding and topic health. The corrupted payloads are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, create_df, rows
from wordwash import Cleaner, decode, encode
from wordwash.operators import topic_health
from wordwash.operators.records import validate_records
from wordwash.operators.recovery import recover_posts
from wordwash.plans import records
from wordwash.sources.tables import read_table

PAYLOADS = {
    b'{"author_id":"a","text":"nice day"}': ("a", "nice day", "ok"),
    b'{"text":"\\u006eice \\"day\\"","more":1}': (None, 'nice "day"', "ok"),
    b'{"author_id":1,"text":{"key": [1, "two"]}}': ("1", '{"key":[1,"two"]}', "ok"),
    b'{"author_id":"a","text":"the it"}': ("a", "the it", "no_words"),
    b'{"author_id":"a","text":""}': ("a", "", "blank"),
    b'{"author_id":"a","Text":"misnamed"}': ("a", None, "no_text"),
    b"{}": (None, None, "no_text"),
    b'{"author_id":"a","text":"cut off"': (None, None, "malformed"),
    b'[{"author_id":"a","text":"in an array"}]': (None, None, "malformed"),
    b"null": (None, None, "malformed"),
    b"\xff\xfe": (None, None, "malformed"),
    b"": (None, None, "malformed"),
    None: (None, None, "no_value"),
}


@pytest.fixture
def payloads(spark):
    return create_df(spark, [(value,) for value in PAYLOADS], "value binary")


def test_decode_preserves_all_rows(payloads):
    assert rows(decode(payloads)) == [expected[:2] for expected in PAYLOADS.values()]


def test_validation_reports_status_and_preserves_raw_payload(payloads):
    actual = rows(validate_records(payloads, Cleaner()).select("value", "status"))
    assert actual == [(value, expected[2]) for value, expected in PAYLOADS.items()]


def test_recovery_finds_only_texts_that_decoding_misses(spark):
    expected_by_payload = {
        b'{"author_id":"a","text":"sound","body":"ignored"}': None,
        b'{"data":{"author_id":"a","text":"inner"}}': ("wrapped", "a", "inner"),
        b'{"Text":"first","body":"second"}': ("capitalised", None, "first"),
        b'["a","listed"]': ("array", "a", "listed"),
        b'{"author_id":"a","text":"two whole caf\xc3': ("cut_off", "a", "two whole "),
        b'{"author_id":"a","text":"brok': None,
        b'{"author_id":"a b"}': None,
        None: None,
    }
    schema = "topic_partition bigint, record_offset bigint, value binary"
    recovered_df = recover_posts(
        create_df(spark, [(0, 0, value) for value in expected_by_payload], schema)
    )
    assert_rows_equal(
        recovered_df.select("repair", "author_id", "text"),
        list(filter(None, expected_by_payload.values())),
    )


def test_decode_accepts_custom_schema(spark):
    payloads_df = create_df(
        spark, [(b'{"likes":3,"tags":["a"]}',), (b'{"likes":',)], "value binary"
    )
    decoded_df = decode(
        payloads_df, StructType.fromDDL("likes int, tags array<string>")
    )
    assert rows(decoded_df) == [(3, ("a",)), (None, None)]


def test_encode_preserves_column_order_and_omits_nulls(spark):
    df = create_df(
        spark,
        [(1, 'é/"\n\x01', datetime(2024, 2, 3, 4, 5, 6, 999_999)), (None, "", None)],
        "`a.b` int, text string, at timestamp",
    )
    assert rows(encode(df)) == [
        ('{"a.b":1,"text":"é/\\"\\n\\u0001","at":"2024-02-03T04:05:06.999Z"}',),
        ('{"text":""}',),
    ]


def test_encode_decode_round_trip(spark, odd):
    posts_df = read_table(spark, odd.path, "posts").select(
        "post_id", "author_id", "text"
    )
    assert_rows_equal(decode(encode(posts_df, "post_id")), rows(posts_df))


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (topic_health.offset_gaps, records.OFFSET_GAPS_SQL),
        (topic_health.topic_lateness, records.TOPIC_LATENESS_SQL),
    ],
    ids=["gaps", "lateness"],
)
def test_topic_health_matches_sql_with_many_blocks_per_partition(
    spark, odd, report, statement
):
    records_df = read_table(spark, odd.path, "topic_records")
    assert_rows_equal(report(records_df, block_bits=2), odd.sql(statement))
