"""Splitting, trimming and character checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordwash.functions.patterns import NOT_WORD_CHAR, WHITESPACE, WORD_CHAR


def split_words(text: Column) -> Column:
    """Split text on Unicode whitespace, dropping empty tokens."""
    return _split_on_whitespace(text, rf"[^ -~](?<={WHITESPACE})")


def split_at_ascii_space(text: Column) -> Column:
    """Split text on ASCII whitespace (not on no-break spaces), dropping empty tokens."""
    return _split_on_whitespace(text, r"[\t-\r]")


def split_runs(text: Column) -> Column:
    """Split text losslessly into alternating runs of word and non-word characters."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHAR}+|{NOT_WORD_CHAR}+"), 0)


def is_single_word(text: Column) -> Column:
    """Return whether the text is a single run of word characters."""
    return text.rlike(rf"\A{WORD_CHAR}+\z")


def join_words(words: Column) -> Column:
    """Join words with single spaces."""
    return F.array_join(words, " ")


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE}+|{WHITESPACE}(?<!{WHITESPACE}{{2}}){WHITESPACE}*+\z", ""
    )


def replace_suffix(word: Column, suffix: str, replacement: str) -> Column:
    """Replace the word's ``suffix``, or return null if the word doesn't end with it."""
    stem = F.left(word, F.length(word) - len(suffix))
    return F.when(word.endswith(suffix), F.concat(stem, F.lit(replacement)))


def strip_non_ascii(text: Column) -> Column:
    """Remove characters outside code points 1 to 126, including NUL and DEL."""
    return F.regexp_replace(text, r"[^\x01-\x7e]+", "")


def is_blank(text: Column) -> Column:
    """Return whether the text is non-empty and contains only whitespace."""
    return text.rlike(rf"\A{WHITESPACE}+\z")


def check_blanks(text: Column) -> Column:
    """Return :func:`is_blank` as the string ``'True'`` or ``'False'``."""
    return F.when(is_blank(text), "True").when(text.isNotNull(), "False")


def _split_on_whitespace(text: Column, whitespace_pattern: str) -> Column:
    """Normalize whitespace to spaces, then split into non-empty tokens.

    ``split`` recompiles its pattern for every row unless the pattern is a single character.
    """
    return F.array_remove(
        F.split(F.regexp_replace(text, whitespace_pattern, " "), " "), ""
    )
