"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions.

A text's tokens are its lower-cased words; in scripts that put no spaces between words, each
character is a token. Every ``k`` consecutive tokens get a rolling hash, and of every ``window``
consecutive hashes the least is kept with its position. So two texts that share ``window + k - 1``
tokens share a fingerprint there, and shared runs of fewer than ``k`` tokens never count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwash.functions.arrays import let
from wordwash.operators.execution import (
    prepare_join_side,
    materialize,
    temporary_tables,
)

# Thai, Lao, and the CJK radicals, kana and ideographs.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
_TOKEN_PATTERN = rf"[^\x00-\x20{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"

# Appending to an array copies it, so the hash is rolled in runs of this many steps.
_RUN_LENGTH = 16
# Up to this k, writing out the k terms that the rolling leaves is quicker than even that.
_MAX_UNROLLED = 8


def winnow(text: Column | str, k: int = 4, window: int = 6) -> Column:
    """``array<struct<position, hash>>`` by rising position, which counts tokens from 0.

    Of equal hashes in a window the rightmost is kept. A text of fewer than ``k`` tokens has one
    hash, and fewer than ``window`` hashes are one window. Null or no tokens give an empty array.
    """
    if not 0 < k < 64 or window < 1:
        raise ValueError("k must be from 1 to 63, and window at least 1")
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )
    values = F.transform(tokens, lambda token: F.xxhash64(token))
    hashes = let(values, lambda bound: _rolling_hashes(bound, k))
    return let(hashes, lambda bound: _window_minima(bound, window))


def likeness(fingerprint: Column | str, other: Column | str) -> Column:
    """The Jaccard similarity of two fingerprints' hashes; 1 if both are empty, null for null."""
    own, others = (_to_column(each)["hash"] for each in (fingerprint, other))
    shared = F.array_intersect(own, others)
    either = F.array_union(own, others)
    both_empty = F.array_size(own) + F.array_size(others) == 0
    return F.when(both_empty, 1.0).otherwise(
        F.array_size(shared) / F.array_size(either)
    )


def format_fingerprint(fingerprint: Column | str) -> Column:
    """A fingerprint as ``position:hash`` in hexadecimal, separated by spaces."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return F.array_join(entries, " ")


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    into: str = "fingerprint",
    k: int = 4,
    window: int = 6,
) -> DataFrame:
    """Add or replace a column with :func:`winnow` of every row's text. Nothing is shuffled."""
    return docs.withColumn(into, winnow(text, k, window))


def shared_passages(docs: DataFrame, k: int = 4, window: int = 6) -> DataFrame:
    """Passages of ``doc_id, text`` whose fingerprints a document with a lesser id has too.

    Returns ``doc_id, first_token, last_token, fingerprints, source_doc_id, source_token``. Each
    fingerprint is matched with its first occurrence only, so a common passage gives one row per
    copy. Every shared run of ``window + k - 1`` tokens overlaps a row. Repeated rows count once,
    and rows without an id take no part.
    """
    with temporary_tables(docs.sparkSession) as set_aside:
        prints = set_aside(
            docs.select("doc_id", F.inline(winnow("text", k, window))).dropna()
        )
        source = F.struct(
            F.col("doc_id").alias("source_doc_id"), F.col("position").alias("origin")
        )
        seen = prints.groupBy("hash").agg(
            F.min(source).alias("at"), F.max("doc_id").alias("last")
        )
        shared = prepare_join_side(
            seen.filter("at.source_doc_id < last").select("hash", "at.*"), set_aside
        )

        alignment = ["doc_id", "source_doc_id", "shift"]
        along = Window.partitionBy(alignment).orderBy("position")
        is_apart = F.col("position") - F.lag("position").over(along) > window
        return materialize(
            prints.join(shared, "hash")
            .filter("source_doc_id < doc_id")
            .withColumn("shift", F.col("position") - F.col("origin"))
            .withColumn("is_apart", is_apart)
            .withColumn("passage", F.count_if("is_apart").over(along))
            .groupBy(*alignment, "passage")
            .agg(
                F.min("position").alias("first_token"),
                (F.max("position") + k - 1).alias("last_token"),
                F.count_distinct("position").alias("fingerprints"),
                F.min("origin").alias("source_token"),
            )
            .select(
                *("doc_id", "first_token", "last_token", "fingerprints"),
                *("source_doc_id", "source_token"),
            )
        )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _starts(values: Column, length: int, step: int = 1) -> Column:
    """Where runs of ``length`` values start, from 1. Fewer values are one run; none, no run."""
    last = F.greatest(F.array_size(values) - length + 1, F.lit(1))
    return F.slice(F.sequence(F.lit(1), last, F.lit(step)), 1, F.array_size(values))


def _rolling_hashes(values: Column, k: int) -> Column:
    """Cyclic polynomials (Cohen, 1997): rotate the hash, then swap one token for the next."""

    def written_out(_: Column, start: Column) -> Column:
        terms = (
            _rotate_left(values[start + step], k - 1 - step) for step in range(k - 1)
        )
        return reduce(
            lambda total, term: total.bitwiseXOR(term), terms, values[start + (k - 1)]
        )

    steps = F.greatest(F.array_size(values) - k, F.lit(0))
    all_swaps = F.zip_with(
        F.slice(values, 1, steps),
        F.slice(values, k + 1, steps),
        lambda leaving, entering: _rotate_left(leaving, k).bitwiseXOR(entering),
    )

    def rolled(previous: Column, swap: Column) -> Column:
        return _rotate_left(previous, 1).bitwiseXOR(swap)

    def run(swaps: Column, start: Column) -> Column:
        return F.aggregate(
            F.slice(swaps, start, _RUN_LENGTH - 1),
            F.array(
                F.aggregate(F.slice(values, start, k), F.lit(0).cast("long"), rolled)
            ),
            lambda hashes, swap: F.concat(
                hashes, F.array(rolled(F.element_at(hashes, -1), swap))
            ),
        )

    def runs(swaps: Column) -> Column:
        return F.flatten(
            F.transform(
                _starts(values, k, _RUN_LENGTH), lambda start: run(swaps, start)
            )
        )

    is_quicker = F.lit(k <= _MAX_UNROLLED) & (F.array_size(values) >= k)
    at_once = F.transform(_starts(values, k), written_out)
    return F.when(is_quicker, at_once).otherwise(let(all_swaps, runs))


def _window_minima(hashes: Column, window: int) -> Column:
    """Hashes are read where they lie; building an array for each window would cost far more."""

    def least(_: Column, start: Column) -> Column:
        held = [F.get(hashes, start + step) for step in range(window)]
        return F.least(*held) if window > 1 else held[0]

    def rightmost(value: Column, start: Column) -> Column:
        places = (start + step for step in range(window - 1, 0, -1))
        return F.coalesce(
            *(F.when(F.get(hashes, at) == value, at) for at in places), start
        )

    minima = F.transform(_starts(hashes, window), least)
    return F.transform(
        F.array_distinct(F.transform(minima, rightmost)),
        lambda position: F.struct(
            position.alias("position"), hashes[position].alias("hash")
        ),
    )
