"""Remove duplicate runs of lines after their first occurrence, using a suffix array of line ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwash.functions.arrays import let
from wordwash.llm.rows import unwrap_struct, wrap_in_struct
from wordwash.llm.suffix_array import longest_earlier_matches, build_suffix_array
from wordwash.operators.execution import (
    Materializer,
    prepare_join_side,
    materialize,
    temporary_tables,
)

_WHITESPACE_CHARS = " \t\r\f\v"
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50, min_docs: int = 3
) -> DataFrame:
    """Find the maximal runs of lines in ``doc_id, text`` that also occur earlier in the corpus.

    Returns ``doc_id, first_line, last_line, n_lines, n_chars, source_doc_id, source_line``. Line
    numbers are zero-based. The source is the start of an earlier occurrence, either in a document
    with a smaller id or earlier in the same document. A run must have at least ``min_lines`` lines.
    If each line appears in at least ``min_docs`` documents, the run is boilerplate and qualifies
    regardless of character count. Other runs need at least ``min_chars`` characters, since a short,
    rare line may be repeated by chance. Runs may overlap.

    Lines are trimmed before comparison. Blank lines are not counted and do not end a run. Rows
    with a null text or id are skipped. Duplicate rows are treated as one document, and different
    texts with the same id are ordered by their hash. Other columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as materializer:
        return materialize(
            _find_repeated_runs(
                docs, min_lines, min_chars, min_docs, materializer
            ).drop("text_hash")
        )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50, min_docs: int = 3
) -> DataFrame:
    """Remove the :func:`repeated_runs` from ``text``, and add or replace ``lines_removed``.

    Blank lines inside a run are removed with it. The first occurrence of every line is kept. All
    rows and columns are preserved: a fully duplicated text becomes empty, and null stays null.
    """
    with temporary_tables(docs.sparkSession) as materializer:
        runs = _find_repeated_runs(docs, min_lines, min_chars, min_docs, materializer)
        # Trim overlapping runs so that no line is listed twice.
        previous_last_line = F.lag("last_line").over(
            Window.partitionBy(_DOCUMENT_KEYS).orderBy("first_line")
        )
        line_numbers = F.sequence(
            F.greatest("first_line", previous_last_line + 1), "last_line"
        )
        removals = prepare_join_side(
            runs.withColumn("lines", line_numbers)
            .groupBy(_DOCUMENT_KEYS)
            .agg(F.flatten(F.collect_list("lines")).alias("removed"))
        )
    wrapped_docs = wrap_in_struct(
        docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    text = F.col("row.text")
    removed_lines = F.col("removed")
    return unwrap_struct(
        wrapped_docs.join(removals, _DOCUMENT_KEYS, "left"),
        text=F.when(removed_lines.isNull(), text).otherwise(
            _drop_lines(text, removed_lines)
        ),
        lines_removed=F.coalesce(F.array_size(removed_lines), F.lit(0)),
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def select_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), line_numbers
        )
        return F.transform(remaining_indices, lambda index: lines[index])

    return F.array_join(let(F.split(text, "\n"), select_remaining_lines), "\n")


def _find_repeated_runs(
    docs: DataFrame,
    min_lines: int,
    min_chars: int,
    min_docs: int,
    materializer: Materializer,
) -> DataFrame:
    lines = materializer(_find_candidate_spans(docs, min_docs, materializer))
    matches = longest_earlier_matches(
        *build_suffix_array(lines, materializer), materializer
    )
    end_lines = lines.selectExpr(
        "place AS last_place", "line AS last_line", "chars_through AS through"
    )
    source_lines = lines.selectExpr(
        "place AS source", "doc_id AS source_doc_id", "line AS source_line"
    )

    def with_char_counts(runs: DataFrame) -> DataFrame:
        runs_with_ends = runs.drop(*end_lines.columns).join(
            end_lines, F.expr("last_place = place + length - 1")
        )
        return runs_with_ends.withColumn(
            "n_chars", F.expr("through - chars_through + chars")
        )

    # Truncate a match shorter than min_chars to its leading boilerplate lines.
    is_short = F.col("n_chars") < min_chars
    boilerplate_length = F.least("length", "common_lines")
    # A run is maximal only if it extends past every preceding run.
    preceding_window = (
        Window.partitionBy("end")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.join(matches, "place")
        .transform(with_char_counts)
        .withColumn(
            "length", F.when(is_short, boilerplate_length).otherwise(F.col("length"))
        )
        .filter(F.col("length") >= max(min_lines, 1))
        .withColumn("reached", F.max(F.expr("place + length")).over(preceding_window))
        .filter("reached IS NULL OR reached < place + length")
        .transform(with_char_counts)
        .join(source_lines, "source")
        .selectExpr(
            *_DOCUMENT_KEYS,
            *("line AS first_line", "last_line", "length AS n_lines", "n_chars"),
            *("source_doc_id", "source_line"),
        )
    )


def _find_candidate_spans(
    docs: DataFrame, min_docs: int, materializer: Materializer
) -> DataFrame:
    """Build the suffix array input: spans of consecutive lines that each occur more than once.

    A repeated run cannot contain a unique line, so most lines are filtered out. ``common_lines``
    counts the consecutive lines, from the current one, that are each in at least ``min_docs``
    documents.
    """
    lines = materializer(_hash_lines(docs))
    hash_cols = ["hash", "second_hash"]
    line_ids = (
        lines.groupBy(hash_cols)
        .agg(
            F.count("*").alias("count"),
            (F.count_distinct(*_DOCUMENT_KEYS) < min_docs).alias("is_rare"),
        )
        .filter("count > 1")
        .repartitionByRange(*hash_cols)
        .sortWithinPartitions(hash_cols)
        .select(*hash_cols, "is_rare", F.monotonically_increasing_id().alias("symbol"))
    )
    repeated_lines = materializer(
        lines.join(prepare_join_side(line_ids, materializer), hash_cols).drop(
            *hash_cols
        )
    )
    indexed_lines = (
        repeated_lines.repartitionByRange(*_DOCUMENT_KEYS)
        .distinct()
        .sortWithinPartitions(*_DOCUMENT_KEYS, "position")
        .withColumn("place", F.monotonically_increasing_id())
    )
    span_window = Window.partitionBy(
        *_DOCUMENT_KEYS, F.col("place") - F.col("position")
    )
    span_end = F.max("place").over(span_window) + 1
    next_rare_index = F.min(F.expr("IF(is_rare, place, NULL)")).over(
        span_window.orderBy(F.desc("place"))
    )
    return indexed_lines.withColumns(
        {
            "start": F.min("place").over(span_window),
            "end": span_end,
            "common_lines": F.coalesce(next_rare_index, span_end) - F.col("place"),
            "chars_through": F.sum("chars").over(
                Window.partitionBy(_DOCUMENT_KEYS).orderBy("place")
            ),
        }
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each non-blank line; ``position`` counts only non-blank lines."""
    trimmed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, index: F.struct(
            index.alias("line"),
            F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("content"),
        ),
    )
    nonblank_lines = F.filter(trimmed_lines, lambda entry: entry["content"] != "")
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select(
            *_DOCUMENT_KEYS, F.posexplode(nonblank_lines).alias("position", "entry")
        )
        .select(
            *_DOCUMENT_KEYS,
            "position",
            "entry.line",
            F.length("entry.content").alias("chars"),
            F.xxhash64("entry.content").alias("hash"),
            F.xxhash64(F.lit("second"), "entry.content").alias("second_hash"),
        )
    )
