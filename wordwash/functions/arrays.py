"""Array functions that process each post's words within its row, avoiding a shuffle by post."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal, sent to the JVM in one call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers; see :func:`string_array`."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def is_among(word: Column, words: Iterable[str]) -> Column:
    """Check whether ``word`` is in ``words``. Spark compiles the list into a hash set."""
    return word.isin(sorted(set(words)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_tallies(words: Column) -> Column:
    """Count the occurrences of each distinct word, returning ``array<struct<word, count>>``."""

    def count_words(sorted_words: Column) -> Column:
        return _map_runs(
            sorted_words,
            lambda start, size: F.struct(
                sorted_words[start].alias("word"), size.alias("count")
            ),
        )

    unit_counts = F.transform(
        words, lambda word: F.struct(word.alias("word"), F.lit(1).alias("count"))
    )
    return F.when(
        _has_duplicates(words), let(F.sort_array(words), count_words)
    ).otherwise(unit_counts)


def word_positions(words: Column) -> Column:
    """Return each distinct word's 1-based positions as ``array<struct<word, positions>>``."""

    def collect_positions(sorted_entries: Column) -> Column:
        return _map_runs(
            sorted_entries["word"],
            lambda start, size: F.struct(
                sorted_entries[start]["word"].alias("word"),
                F.flatten(F.slice(sorted_entries, start + 1, size)["positions"]).alias(
                    "positions"
                ),
            ),
        )

    entries = F.transform(
        words,
        lambda word, index: F.struct(
            word.alias("word"), F.array(index + 1).alias("positions")
        ),
    )
    return F.when(
        _has_duplicates(words), let(F.sort_array(entries), collect_positions)
    ).otherwise(entries)


def adjacent_pairs(words: Column) -> Column:
    """Return the bigrams of a word array as ``array<struct<first_word, second_word>>``."""
    num_pairs = F.greatest(F.array_size(words) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(words, 1, num_pairs).alias("first_word"),
        F.slice(words, 2, num_pairs).alias("second_word"),
    )


def _has_duplicates(words: Column) -> Column:
    """Check for duplicate words. Most posts have none, so callers can skip sorting them."""
    return F.array_size(F.array_distinct(words)) < F.array_size(words)


def _map_runs(
    sorted_values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, size)`` to each run of equal values in a sorted array."""

    def find_run_ends(values: Column) -> Column:
        def mark_run_end(value: Column, index: Column) -> Column:
            return F.when(value == F.get(values, index + 1), 0).otherwise(index + 1)

        return F.array_remove(F.transform(values, mark_run_end), 0)

    def transform_runs(ends: Column) -> Column:
        def transform_run(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return func(start, end - start)

        return F.transform(ends, transform_run)

    return let(let(sorted_values, find_run_ends), transform_runs)
