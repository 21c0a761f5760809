"""Suggest spelling corrections for unknown words at an edit distance of one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.operators.execution import join_aggregate, materialize

# Matches any single letter in a pattern. A space is safe because words never contain one.
_WILDCARD = " "


def spelling_suggestions(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Suggest the most frequent known word one edit away from each counted word not in the lexicon.

    Candidates come from an equi-join on patterns with at most one wildcard. A pattern matches at
    most one known word per letter of the alphabet, and every match is exactly one edit away, so no
    pairwise comparison is needed.
    """
    lexicon_flags = lexicon.select("word", F.lit(True).alias("listed"))
    words = materialize(counts.join(lexicon_flags, "word", "left"))
    known = words.filter(F.col("listed").isNotNull())
    max_length = known.agg(F.max(F.length("word"))).scalar()
    unknown = words.filter(
        F.col("listed").isNull() & (F.length("word") <= max_length + 1)
    )

    wildcard, empty = F.lit(_WILDCARD), F.lit("")
    transposed = F.reverse(F.substring("word", F.col("cut") + 1, 2))
    edits = [
        _splice(0, wildcard),
        _splice(1, wildcard),
        _splice(1, empty),
        _splice(2, transposed),
    ]
    targets = [_splice(1, wildcard), F.when(F.col("cut") == 0, F.col("word"))]
    suggestions = _explode_edit_patterns(known, targets).toDF(
        "suggestion", "suggestion_count", "pattern"
    )

    top_suggestion = F.min(F.struct(-F.col("suggestion_count"), "suggestion"))[
        "suggestion"
    ]
    return (
        join_aggregate(_explode_edit_patterns(unknown, edits), suggestions, "pattern")
        .groupBy("word", "count")
        .agg(
            top_suggestion.alias("suggestion"),
            F.max("suggestion_count").alias("suggestion_count"),
            F.count_distinct("suggestion").alias("candidates"),
        )
    )


def _explode_edit_patterns(words: DataFrame, patterns: list[Column]) -> DataFrame:
    """Return ``word, count, pattern`` for every ``cut`` position from 0 to the word's length."""
    # Repartition because even a single-file vocabulary yields enough patterns to use every core.
    words = words.repartition(
        words.sparkSession.sparkContext.defaultParallelism, "word"
    )
    splits = words.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("word"))))
    return splits.select(
        "word", "count", F.explode(F.array(*patterns)).alias("pattern")
    ).dropna()


def _splice(num_chars: int, replacement: Column) -> Column:
    """Replace ``num_chars`` characters of ``word`` after ``cut``; return null if too few remain."""
    offset = F.col("cut")
    return F.when(
        offset + num_chars <= F.length("word"),
        F.overlay("word", replacement, offset + 1, num_chars),
    )
