"""Recover posts from records that don't match the post schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.operators.execution import evaluate_once
from wordwash.operators.records import RECORD_KEY, decode


class PayloadLayout(NamedTuple):
    """JSON paths to a post's author and text in a layout used by some producers."""

    name: str
    author_id: str
    text: str


# Add an entry when the payload field profile shows a new layout in use.
PAYLOAD_LAYOUTS = (
    PayloadLayout("wrapped", "$.data.author_id", "$.data.text"),
    PayloadLayout("capitalised", "$.author_id", "$.Text"),
    PayloadLayout("body", "$.author_id", "$.body"),
    PayloadLayout("array", "$[0]", "$[1]"),
)
_TRUNCATED_LAYOUT = PayloadLayout("cut_off", "$.author_id", "$.text")


def recover_posts(
    records: DataFrame, layouts: Sequence[PayloadLayout] = PAYLOAD_LAYOUTS
) -> DataFrame:
    """Return ``repair, author_id, text`` for records with a text that :func:`decode` misses.

    ``repair`` is the name of the first layout that yields a text. Invalid JSON is assumed to be
    truncated and is closed at its last space to avoid emitting a partial word or character.
    """
    payloads = records.select(
        *RECORD_KEY, "value", F.col("value").cast("string").alias("raw")
    )
    failed_df = (
        decode(payloads).filter(F.col("text").isNull()).select(*RECORD_KEY, "raw")
    )
    raw, parsed_json = F.col("raw"), F.col("whole")
    last_token = F.substring_index(raw, " ", -1)
    prefix = F.substring(
        raw.cast("binary"), 1, F.octet_length(raw) - F.octet_length(last_token)
    )
    repaired_json = F.try_parse_json(F.concat(prefix.cast("string"), F.lit('"}')))

    candidates = [_extract_post(parsed_json, layout) for layout in layouts]
    post = F.coalesce(
        *candidates,
        F.when(parsed_json.isNull(), _extract_post(repaired_json, _TRUNCATED_LAYOUT))
    )
    repaired_df = evaluate_once(
        evaluate_once(failed_df, "whole", F.try_parse_json(raw)), "post", post
    )
    return repaired_df.filter(F.col("post").isNotNull()).select(*RECORD_KEY, "post.*")


def _extract_post(payload: Column, layout: PayloadLayout) -> Column:
    author_id = F.try_variant_get(payload, layout.author_id, "string")
    text = F.try_variant_get(payload, layout.text, "string")
    fields = (
        F.lit(layout.name).alias("repair"),
        author_id.alias("author_id"),
        text.alias("text"),
    )
    return F.when(text.isNotNull(), F.struct(*fields))
