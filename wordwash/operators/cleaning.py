"""Text cleaning for batch and streaming DataFrames. Only word counting requires a shuffle."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.functions.abbreviations import ABBREVIATIONS, Rule
from wordwash.functions.arrays import is_among
from wordwash.functions.cleaning import (
    clean_text,
    drop_stopwords,
    expand_words,
    expansion,
    lowercase_and_remove_urls,
    extract_remaining_words,
    remove_mentions,
    extract_clean_words,
)
from wordwash.functions.grammar import replace_words
from wordwash.functions.stopwords import ENGLISH_STOPWORDS
from wordwash.functions.text import is_single_word, join_words, split_runs
from wordwash.operators.execution import column, evaluate_once
from wordwash.operators.lookup import WordLookup

MAX_INLINE_STOPWORDS = 5_000
_WORDS = "_words"


class Cleaner:
    """Removes features, expands abbreviations and drops stopwords, in that order.

    ``stopwords`` is a collection of words or a DataFrame with a ``word`` column. A short list is
    inlined in the query; a larger DataFrame is applied as a :class:`WordLookup`.
    """

    def __init__(
        self,
        stopwords: Iterable[str] | DataFrame = ENGLISH_STOPWORDS,
        rules: Sequence[Rule] = ABBREVIATIONS,
    ):
        self.rules = tuple(rules)
        if isinstance(stopwords, DataFrame):
            self._stopwords = _load_stopwords(stopwords)
        else:
            self._stopwords = frozenset(stopwords)

    def clean(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Replace a column with its cleaned text and drop rows that have no words left."""
        if isinstance(self._stopwords, frozenset):
            clean_expr = _cached_column_expr(
                clean_text, text, self._stopwords, self.rules
            )
            cleaned = evaluate_once(rows, text, clean_expr)
        else:
            tokenized = self.with_words(rows, text, _WORDS)
            cleaned = tokenized.withColumn(text, join_words(F.col(_WORDS))).drop(_WORDS)
        return cleaned.filter(column(text) != "")

    def with_words(
        self, rows: DataFrame, text: str | Column = "text", into: str = "words"
    ) -> DataFrame:
        """Add an array column of cleaned words, null for null text. No rows are dropped."""
        text_expr = column(text) if isinstance(text, str) else text
        tokenized = rows.withColumn(into, extract_clean_words(text_expr))
        expanded = tokenized.withColumn(
            into, _cached_column_expr(expand_words, into, self.rules)
        )
        return self.without_stopwords(expanded, into)

    def each_word(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Return one row per cleaned word occurrence, replacing the text column with ``word``.

        This is a third faster than exploding :meth:`with_words`: whole-stage codegen compiles it
        into one loop, whereas higher-order array functions are interpreted.
        """
        return self._explode(
            rows.withColumn(text, lowercase_and_remove_urls(column(text))), text
        )

    def count_words(self, rows: DataFrame, *keys: str, text: str = "text") -> DataFrame:
        """Return ``word, count`` for a batch DataFrame's cleaned words, grouped by ``keys``.

        Space-delimited tokens are counted first, so each distinct token is cleaned once rather than
        at every occurrence. This pays off for low-cardinality keys, such as days.
        """
        tokens = F.explode(F.split(lowercase_and_remove_urls(column(text)), " ")).alias(
            _WORDS
        )
        token_counts = rows.select(*keys, tokens).groupBy(*keys, _WORDS).count()
        words = self._explode(token_counts, _WORDS)
        return words.groupBy(*keys, "word").agg(F.sum("count").alias("count"))

    def without_stopwords(self, rows: DataFrame, words: str = "words") -> DataFrame:
        """Remove stopwords from an array column of words."""
        if isinstance(self._stopwords, frozenset):
            return evaluate_once(
                rows, words, _cached_column_expr(drop_stopwords, words, self._stopwords)
            )
        non_stopwords = F.filter(
            column(words), lambda _, index: F.col("_stopped")[index].isNull()
        )
        flagged = self._stopwords.attach(rows, words, "_stopped")
        return evaluate_once(flagged, words, non_stopwords).drop("_stopped")

    def _explode(self, rows: DataFrame, normalized_col: str) -> DataFrame:
        words = (
            rows.withColumn(
                "_word", F.explode(extract_remaining_words(column(normalized_col)))
            )
            .drop(normalized_col)
            .withColumn(
                "word", F.explode(_cached_column_expr(expansion, "_word", self.rules))
            )
            .drop("_word")
        )
        if isinstance(self._stopwords, frozenset):
            return words.filter(~_cached_column_expr(is_among, "word", self._stopwords))
        return words.join(self._stopwords.entries, "word", "anti").select(words.columns)


def expand_slang(
    rows: DataFrame, slang_rules: DataFrame, text: str = "text"
) -> DataFrame:
    """Apply slang rules (``term``, ``expansion``) and count the replacements in ``replaced``.

    Run this before cleaning, which would destroy terms such as "gr8". URLs and mentions are
    removed first so that no part of them is matched as a term.
    """
    terms = slang_rules.filter(is_single_word(F.col("term")))
    slang_lookup = WordLookup(terms.selectExpr("term AS word", "expansion AS value"))
    tokens = split_runs(remove_mentions(lowercase_and_remove_urls(column(text))))
    with_expansions = slang_lookup.attach(
        evaluate_once(rows, "_runs", tokens), "_runs", "_expansions"
    )
    return with_expansions.withColumns(
        {
            text: F.array_join(replace_words(F.col("_runs"), F.col("_expansions")), ""),
            "replaced": F.array_size(F.array_compact("_expansions")).cast("long"),
        }
    ).drop("_runs", "_expansions")


def _load_stopwords(table: DataFrame) -> frozenset[str] | WordLookup:
    words = table.select("word").dropna()
    first_rows = words.take(MAX_INLINE_STOPWORDS + 1)
    if len(first_rows) <= MAX_INLINE_STOPWORDS:
        return frozenset(row.word for row in first_rows)
    return WordLookup(words.distinct().withColumn("value", F.lit(True)))


@lru_cache(maxsize=64)
def _cached_column_expr(
    function: Callable[..., Column], name: str, *settings: Hashable
) -> Column:
    """Build an expression on the named column. Cached, as that takes hundreds of JVM calls."""
    return function(column(name), *settings)
