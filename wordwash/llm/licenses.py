"""Detect license notices in documents using only built-in Spark functions.

Texts are split into overlapping windows of word shingles. MinHash LSH retrieves candidate templates
for each window, and each candidate is verified by its exact shingle containment. Each template is
matched against windows two to five times its length. This gives a lower bound on its Jaccard
similarity with a matching window, which determines the number of bands.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.arrays import let
from wordwash.llm.license_templates import TEMPLATES
from wordwash.operators.execution import evaluate_once, prepare_join_side

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2


class WindowScale(NamedTuple):
    """Settings for windows of ``2 * stride`` shingles, of which at least ``needed`` must match."""

    stride: int
    needed: int
    bands: int


def bands_needed(similarity: float, false_negative_rate: float) -> int:
    """Return the LSH band count that meets ``false_negative_rate`` at this Jaccard similarity."""
    return max(
        1, math.ceil(math.log(false_negative_rate, 1 - similarity**ROWS_PER_BAND))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Return each document's best match per license: ``doc_id, license, containment, first_word``.

    ``templates`` are ``(license, text)`` pairs. A template matches if a window contains at least
    the fraction ``containment`` of its distinct shingles; LSH misses a match with probability at
    most ``false_negative_rate``. Words are case-insensitive runs of letters and digits.
    ``first_word`` is the zero-based offset of the first matching shingle; ties go to the earliest.

    Documents without a match, including those with null or empty text, produce no rows. Rows with
    the same ID, including null, count as one document. Other columns are ignored. Only matches are
    shuffled, provided the template band index is small enough to broadcast.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    templates_df = _prepare_templates(docs.sparkSession, templates, containment)
    # Safe to collect: these rows come from the caller's template list, not from the corpus.
    template_rows = templates_df.select(
        "license", "size", "needed", "stride", "hashes"
    ).collect()
    if not template_rows or any(template.size == 0 for template in template_rows):
        raise ValueError(
            f"there must be templates, each of {SHINGLE_WORDS} words or more"
        )
    scales = _compute_window_scales(template_rows, false_negative_rate)
    bands_by_stride = F.create_map(
        *(F.lit(n) for scale in scales for n in (scale.stride, scale.bands))
    )
    band_index = prepare_join_side(
        templates_df.select(
            "template",
            F.explode(_band_keys(bands_by_stride[F.col("stride")])).alias("band"),
        )
    )
    template_lookup = prepare_join_side(
        templates_df.select("template", "license", "size", "needed", "shingles")
    )

    template_hashes = sorted(
        {value for template in template_rows for value in template.hashes}
    )
    windows = _candidate_windows(docs, template_hashes, scales).withColumn(
        "held", _shingles(F.col("words"))
    )
    shared_shingles = F.array_intersect("held", "shingles")
    matches = (
        windows.withColumn("band", F.explode(_band_keys(F.col("bands"))))
        .join(band_index, "band")
        .join(template_lookup, "template")
        .filter(F.array_size(shared_shingles) >= F.col("needed"))
        .select(
            "doc_id",
            "license",
            (F.array_size(shared_shingles) / F.col("size")).alias("containment"),
            (F.col("start") + F.array_position("held", shared_shingles[0]) - 1).alias(
                "first_word"
            ),
        )
    )
    best_match = F.max(
        F.struct("containment", (-F.col("first_word")).alias("earliness"))
    )
    return matches.groupBy("doc_id", "license").agg(
        best_match["containment"].alias("containment"),
        (-best_match["earliness"]).alias("first_word"),
    )


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}\p{N}]+"), 0)


def _map_shingles(words: Column, combine) -> Column:
    num_shingles = F.greatest(F.array_size(words) - SHINGLE_WORDS + 1, F.lit(0))
    return F.transform(
        F.slice(words, 1, num_shingles),
        lambda word, i: combine(
            word, *(words[i + offset] for offset in range(1, SHINGLE_WORDS))
        ),
    )


def _shingles(words: Column) -> Column:
    return _map_shingles(words, lambda *parts: F.concat_ws(" ", *parts))


def _shingle_hashes(words: Column) -> Column:
    return _map_shingles(words, F.xxhash64)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], containment: float
) -> DataFrame:
    schema = pa.schema(
        {"template": pa.int32(), "license": pa.string(), "text": pa.string()}
    )
    rows = [
        dict(zip(schema.names, (template_id, *pair)))
        for template_id, pair in enumerate(templates)
    ]
    size = F.col("size")
    # A stride 25% longer than the template allows for words inserted into the notice.
    stride = F.pow(2, F.ceil(F.log2(size + F.shiftright(size, 2) - 0.25)))
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows, schema))
        .withColumn("shingles", F.array_distinct(let(_tokenize("text"), _shingles)))
        .withColumn("hashes", let(_tokenize("text"), _shingle_hashes))
        .withColumn("size", F.coalesce(F.array_size("shingles"), F.lit(0)))
        .withColumn("needed", F.ceil(size * containment - 1e-9))
        .withColumn("stride", stride.cast("int"))
    )


def _compute_window_scales(
    templates: Sequence, false_negative_rate: float
) -> list[WindowScale]:
    def build_scale(stride: int) -> WindowScale:
        stride_templates = [
            template for template in templates if template.stride == stride
        ]
        min_similarity = min(
            row.needed / (2 * stride + row.size - row.needed)
            for row in stride_templates
        )
        return WindowScale(
            stride,
            min(row.needed for row in stride_templates),
            bands_needed(min_similarity, false_negative_rate),
        )

    return [
        build_scale(stride)
        for stride in sorted({template.stride for template in templates})
    ]


def _candidate_windows(
    docs: DataFrame, template_hashes: list[int], scales: list[WindowScale]
) -> DataFrame:
    """Return ``doc_id, stride, bands, start, words, hashes`` for windows that could match.

    Windows are pruned before MinHashing. One with fewer than ``needed`` template shingles cannot
    match. One with none in its first half is redundant, as the next window contains all its hits.
    """
    hits = F.col("hits")

    def build_windows(scale: WindowScale) -> Column:
        def get_candidate_start(hit: Column, hit_index: Column) -> Column:
            start = hit - hit % scale.stride
            return F.when(
                F.get(hits, hit_index + scale.needed - 1) < start + 2 * scale.stride,
                start,
            )

        def extract_window(start: Column) -> Column:
            # Access words by index, because a slice would read the whole text again.
            end = F.least(
                start + 2 * scale.stride + SHINGLE_WORDS - 1, F.array_size("words")
            )
            words = F.transform(F.sequence(start, end - 1), lambda i: F.col("words")[i])
            return F.struct(
                F.lit(scale.stride).alias("stride"),
                F.lit(scale.bands).alias("bands"),
                start.alias("start"),
                words.alias("words"),
            )

        starts = F.array_distinct(
            F.array_compact(F.transform(hits, get_candidate_start))
        )
        return F.transform(starts, extract_window)

    def with_hits(words: Column) -> Column:
        positions = F.transform(
            _shingle_hashes(words),
            lambda value, i: F.when(value.isin(template_hashes), i),
        )
        return F.struct(words.alias("words"), F.array_compact(positions).alias("hits"))

    scanned_texts = F.array(let(_tokenize("text"), with_hits))
    texts_with_hits = F.filter(scanned_texts, lambda text: F.size(text["hits"]) > 0)
    windows = docs.select("doc_id", F.inline(texts_with_hits)).select(
        "doc_id", F.inline(F.concat(*map(build_windows, scales)))
    )
    return evaluate_once(windows, "hashes", _shingle_hashes(F.col("words")))


def _band_keys(num_bands: Column) -> Column:
    """Compute one LSH key per band from a row's ``hashes`` and ``stride``."""

    def hash_band(band: Column) -> Column:
        def compute_minhash(row: int) -> Column:
            seed = band * ROWS_PER_BAND + row
            return F.array_min(
                F.transform("hashes", lambda value: F.xxhash64(seed, value))
            )

        return F.xxhash64("stride", *map(compute_minhash, range(ROWS_PER_BAND)))

    return F.transform(F.sequence(F.lit(1), num_bands), hash_band)
